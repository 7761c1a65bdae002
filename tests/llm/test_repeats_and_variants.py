"""Repeated bytes, spelling variants and filter steps against brute-force versions."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest

from corpus import documents, odd_documents, prose
from reelhouse.llm import bwt_dedup, filter_audit, spelling

RNG = random.Random(5)


def _later_bytes(texts, width=bwt_dedup.WIDTH):
    """Positions covered by a string of ``width`` bytes that starts earlier, per text."""
    seen, covered = set(), []
    for text in texts:
        hit = set()
        for at in range(len(text) - width + 1):
            if text[at:at + width] in seen:
                hit.update(range(at, at + width))
            seen.add(text[at:at + width])
        covered.append(hit)
    return covered


def _repeating_texts():
    passage, menu = prose(1, 40), "menu " * 30
    texts = [prose(i, 80) for i in range(2, 12)]
    texts += [texts[0], texts[1][7:], prose(20) + passage, "é" + passage + prose(21), passage * 3,
              menu, menu + prose(22), "a" * 700, "ab" * 300, texts[3].replace("a", "e", 1), "", None]
    return texts + ["".join(RNG.choices("ab ", k=400)) * 2]


@pytest.mark.parametrize("most_strings", [1, bwt_dedup.MOST_STRINGS])
def test_repeated_bytes_match_brute_force(spark, most_strings):
    texts = _repeating_texts()
    want = _later_bytes([(t or "").encode() for t in texts])
    docs = documents(spark, texts).selectExpr("*", "1 AS start", "2 AS anchor", "3 AS kept")
    rows = bwt_dedup.drop_repeated_bytes(docs, most_strings).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data, gone = (texts[row.doc_id] or "").encode(), want[row.doc_id]
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert {i for span in row.removed for i in range(*span)} == gone


def test_merged_transforms_match_brute_force(monkeypatch):
    monkeypatch.setattr(bwt_dedup, "SHARD_BYTES", 600)
    base = bytes(RNG.choices(b"ab ", k=300))
    strings = [base[a:a + RNG.randint(100, 168)] for a in RNG.choices(range(130), k=60)] + [b"a" * 150]
    got = [set() for _ in strings]
    for string, first, last in zip(*bwt_dedup.repeated_windows(strings)):
        got[string].update(range(first, last + bwt_dedup.WIDTH))
    assert got == _later_bytes(strings)


def test_long_texts_are_anchored_in_blocks(monkeypatch, spark):
    monkeypatch.setattr(bwt_dedup, "BLOCK_BYTES", 1000)
    text = prose(8, 900).encode()
    rows = [(offset + at, n) for rows, offsets, parts in bwt_dedup._blocks([text, None, b"short"])
            for t, at, n, *_ in zip(*bwt_dedup.anchored_strings(parts)) for offset in [offsets[t]]]
    assert sorted(p for at, n in rows for p in range(at, at + n)) == list(range(len(text) - 99))


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    return any(short[i + (len(a) == len(b)):] == long[i + 1:] and short[:i] == long[:i]
               for i in range(len(long)))


@pytest.mark.parametrize("block", [3, 1024])
def test_spelling_variants_match_all_pairs(spark, block):
    words = ["".join(RNG.choices("abé", k=RNG.randint(4, 8))) for _ in range(250)] + ["A" * 3000]
    words += ["a" * 2999 + "b", "Straße", "strase", "strasse"]
    texts = [" ".join(RNG.choices(words, k=400)) for _ in range(8)] + [None, "", " ".join(words * 3)]
    counts = collections.Counter(
        w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").replace("A", "a")
                                             .replace("S", "s")))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = collections.defaultdict(list)
    for a, b in itertools.permutations(counts, 2):
        if _near(a, b):
            near[a].append(b)
    forms = {}
    for word, n in counts.items():
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
    want = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        want.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    rows = spelling.spelling_variants(documents(spark, texts, extra=True), block).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want
    assert any(form for form in forms.values())


def test_filter_steps_match_filters_applied_in_turn(spark):
    texts = [prose(i, n) for i, n in enumerate([20, 250, 250, 300, 250])]
    texts += [texts[1], texts[1], "word " * 300, "WORD " * 300, texts[2] + " $", None, "", texts[0]]
    labels = spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(0, len(texts), 2)],
                                   "doc_id long, quality int, toxic boolean"
                                   ).selectExpr("doc_id", "quality", "int(toxic) AS toxic")
    docs = documents(spark, texts, extra=True)
    rows = filter_audit.audit_filters(filter_audit.failure_masks(docs, labels)).collect()
    fails = {}
    for i, text in enumerate(t or "" for t in texts):
        words = text.split()
        fails[i] = {f for f, failed in zip("ABCDE", (
            len(words) < 200, len(set(words)) * 2 < len(words),
            sum(c.isupper() for c in text) * 50 > len(text), bool(re.search(r"[#$%&*|]", text)),
            text in [t or "" for t in texts[:i]])) if failed}
    assert len(rows) == 3 * 120 * 5
    removed_by = collections.Counter()
    for row in rows:
        part = [i for i in fails if f"s{i % 3}" == row.part]
        before = [i for i in part if not fails[i] & set(row.filter_order[:row.step - 1])]
        name = row.filter_order[row.step - 1]
        gone = [i for i in before if name in fails[i]]
        removed_by[row.part, name] += len(gone)
        assert (row.kept, row.removed) == (len(before) - len(gone), len(gone))
        assert row.redundant == sum(name in fails[i] for i in part) - len(gone)
        assert row.unique_fails == sum(fails[i] == {name} for i in part)
        assert row.good_lost == sum(i % 2 == 0 and i % 4 == 1 for i in gone)
        assert row.toxic_lost == sum(i % 6 == 0 for i in gone)
    assert all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in rows)


def test_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(5, None, 1), (5, 1, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        n = docs.count()
        assert bwt_dedup.drop_repeated_bytes(docs).count() == n
        parts = docs.selectExpr("coalesce(source, '')").distinct().count()
        masks = filter_audit.failure_masks(docs, labels)
        assert masks.count() == n and filter_audit.audit_filters(masks).count() == 600 * parts
        assert spelling.spelling_variants(docs).count() == 0  # their words have four letters


def test_rows_repeated_as_a_whole_are_one_document(spark):
    docs = documents(spark, [prose(1)])
    rows = bwt_dedup.drop_repeated_bytes(docs.union(docs)).collect()
    assert [len(r.removed) for r in rows] == [0, 0]
