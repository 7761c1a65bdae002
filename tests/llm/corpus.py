"""Small corpora for the tests.  All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    """Words from a fixed list in an order that depends on ``seed``, in lines of ten."""
    drawn = random.Random(seed).choices([f"{a}{b}" for a in "bdfgklmnprst" for b in (
        "ane", "ilo", "ure", "osk", "emp", "ird")], k=words)
    return "\n".join(" ".join(drawn[i:i + 10]) for i in range(0, words, 10))


def documents(spark, texts, extra: bool = False):
    """One document per text, dealt to three sources; ``extra`` adds columns with awkward names."""
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    if extra:
        for name in ("shard", "key", "size", "print", "target", "removed_lines", "toxicity", "score"):
            docs = docs.selectExpr("*", f"'x' AS {name}")
    return docs


def odd_documents(spark):
    """Nulls in every column, empty, blank and very long texts, copies and repeated rows."""
    rows = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\n \n", None, "a", 5),
            (3, prose(3, 50_000), "en", None, None), (4, prose(4), "de", "b", 1),
            (5, prose(4), "de", "b", 1), (5, prose(4), "de", "b", 1), (None, prose(6), "en", "a", 2)]
    return spark.createDataFrame(rows, DOCS).selectExpr("*", "'x' AS shard", "1 AS size",
                                                        "2 AS print", "3 AS removed_lines")
