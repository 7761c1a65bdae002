"""Groups of spelling variants: words that differ by one inserted, deleted or replaced letter.

Two words are one edit apart exactly if their common prefix and common suffix together reach the
length of the longer one less one.  One of the two then covers half of the shorter word.  Words
are therefore laid out in tiles that share a first or a last half, and within a tile blocks of
words are compared all at once, as matrices of code points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_TIMES = 3
#: A form is at least so many times as frequent as its variant.
FORM_TIMES = 2
#: Most words in a block; larger tiles are compared block by block, in separate tasks.
BLOCK_WORDS = 1024


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = Counter()
        for text in batch["text"]:
            # Bytes are lower-cased in A-Z only.
            found.update(RUN.findall((text or "").encode().lower().decode()))
        yield pd.DataFrame(list(found.items()), columns=["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n of the runs of letters in ``docs``, A-Z lower-cased, that are long and frequent."""
    return (docs.select("text").mapInPandas(_counted, "word string, n long")
            .where(F.length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TIMES))


def tiles(words: DataFrame) -> DataFrame:
    """``words`` under each tile that can hold words near them.

    A tile holds words of ``short`` letters, and of one more if ``longer`` is set, that share
    their first (``at_end`` false) or last half.
    """
    length = F.length("word")
    kinds = F.array(F.struct(length.alias("short"), F.lit(False).alias("longer")),
                    F.struct(length.alias("short"), F.lit(True).alias("longer")),
                    F.struct((length - 1).alias("short"), F.lit(True).alias("longer")))
    half = (F.col("short") / 2).cast("int")
    return (words.select("word", "n", F.inline(kinds)).where(F.col("short") >= MIN_LETTERS)
            .withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("half", F.when(F.col("at_end"), F.substring("word", -half, half))
                        .otherwise(F.substring("word", F.lit(1), half))))


def block_pairs(tiled: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Words of each tile with two words or more, dealt to pairs of blocks (first, second)."""
    tile = ["short", "longer", "at_end", "half"]
    sizes = tiled.groupBy(tile).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (tiled.join(sizes, tile).withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", other)
            .select(*tile, "word", "n", "own", F.least("own", "other").alias("first"),
                    F.greatest("own", "other").alias("second")))


def letters(words: list[str], width: int) -> np.ndarray:
    """One row of code points per word, padded with zeros to ``width``."""
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def common_letters(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points each row of ``left`` and of ``right`` have in common at the start."""
    alike = np.ones((len(left), len(right)), bool)
    shared = np.zeros(alike.shape, np.int32)
    for a, b in zip(left.T, right.T):
        alike &= a[:, None] == b[None, :]
        if not alike.any():
            break
        shared += alike
    return shared


def near_words(left: list[str], right: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words are one edit apart, and their common prefixes; ``width``: the longest word."""
    prefix = common_letters(letters(left, width), letters(right, width))
    suffix = common_letters(letters([w[::-1] for w in left], width),
                            letters([w[::-1] for w in right], width))
    longer = np.maximum.outer([len(w) for w in left], [len(w) for w in right])
    same = np.equal.outer(np.array(left, object), np.array(right, object)).astype(bool)
    return (prefix + suffix >= longer - 1) & ~same, prefix


def _compared(tile: tuple, rows: pd.DataFrame) -> list[tuple]:
    """word, number of near words, and the most frequent one with its n, within a pair of blocks."""
    short, longer, at_end, _, first, second = tile
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    length = rows["word"].str.len()
    if longer:  # words of one length meet those of the other
        sides = [(rows[length == short], rows[length > short])]
        if first != second:
            sides = [(a[a["own"] == x], b[b["own"] == y]) for a, b in sides
                     for x, y in ((first, second), (second, first))]
    elif first == second:
        sides = [(rows, rows)]
    else:
        sides = [(rows[rows["own"] == first], rows[rows["own"] == second])]
    found = []
    for left, right in sides:
        if left.empty or right.empty:
            continue
        # Blocks of very long words are cut further, so that a matrix stays small.
        step = max(1, (1 << 22) // (short + 1))
        for a in range(0, len(left), step):
            for b in range(0, len(right), step):
                l, r = left.iloc[a:a + step], right.iloc[b:b + step]
                near, prefix = near_words(list(l["word"]), list(r["word"]), short + longer)
                if at_end:  # pairs that share their first half as well meet in that tile
                    near &= prefix < short // 2
                found += _best(near, l, r)
                if left is not right:
                    found += _best(near.T, r, l)
    return found


def _best(near: np.ndarray, words: pd.DataFrame, others: pd.DataFrame) -> list[tuple]:
    counts = near.sum(axis=1)
    some = np.flatnonzero(counts)
    best = others.iloc[near[some].argmax(axis=1)]  # most frequent first, then in order
    return list(zip(words["word"].iloc[some], counts[some].tolist(), best["word"], best["n"]))


def _compared_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_compared`` of every pair of blocks in rows sorted by it."""
    keys = ["short", "longer", "at_end", "half", "first", "second"]
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch])
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1) if len(rows) else None
        if last is None:
            continue
        held = rows[last]
        yield _near_rows(rows[~last], keys)
    if held is not None:
        yield _near_rows(held, keys)


def _near_rows(rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    found = [x for tile, part in rows.groupby(keys, sort=False) if len(part) > 1
             for x in _compared(tile, part)]
    return pd.DataFrame(found, columns=["word", "n_near", "near", "near_n"])


def near_forms(words: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """word, n_near (how many words are near it), and the most frequent of them: near and near_n."""
    keys = ["short", "longer", "at_end", "half", "first", "second"]
    pairs = block_pairs(tiles(words), block).repartition(*keys).sortWithinPartitions(*keys)
    found = pairs.mapInPandas(_compared_tiles, "word string, n_near long, near string, near_n long")
    return (found.groupBy("word")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
            .select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with root, the word at the end of its chain of forms.

    Every step looks twice as far as the one before, and a form is at least twice as frequent as
    its variant, so that a handful of joins suffices.
    """
    roots = written(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(ahead, "root").select("word", F.col("next").alias("root"),
                                                         (F.col("next") != F.col("root"))
                                                         .alias("moved")), "word-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms.join(roots, "word")


def spelling_variants(docs: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word of ``docs``.

    form is the most frequent word one edit away, if it is at least twice as frequent, else null;
    among equals the first in code-point order.  root follows forms to the last one.  Null and
    empty texts hold no words.
    """
    words = written(word_counts(docs), "word-counts")
    found = F.col("near_n") >= FORM_TIMES * F.col("n")
    forms = written(words.join(near_forms(words, block), "word", "left").select(
        "word", F.when(found, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(found, F.col("near_n")).alias("form_n")), "word-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
