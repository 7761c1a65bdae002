"""Find benchmark passages in a corpus even where some of their words were replaced.

Spaced seeds are windows of words of which a fixed mask ignores some positions.  A replaced
word spoils only the windows in which it is looked at, so a passage with scattered changes
still shares seeds with the benchmark.  Where a seed of a document is also one of a benchmark
item, both texts are laid over each other at that place and compared word by word.  The longest
stretch in which enough words agree decides, so parts of an item are found wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASKS = ("111011011", "110010100111")
WORDS = re.compile(r"\w+")
#: The fewest words that decide, and how many must agree for each that differs (four fifths).
LEAST_WORDS = 12
AGREEING = 4
#: Words of the benchmark that tasks hold at a time; a larger benchmark is searched in turns.
BLOCK_WORDS = 2_000_000


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit number per word of the lower-cased text."""
    words = WORDS.findall((text or "").lower())
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the looked-at words of every window under ``mask``."""
    count = max(0, len(words) - len(mask) + 1)
    total = np.full(count, len(mask), np.uint64)
    for place, looked_at in enumerate(mask):
        if looked_at == "1":
            total = (total ^ words[place:place + count]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
    return total


def longest_stretch(same: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch of which four fifths are true, (0, 0) if there is none.

    Differing words at its ends are left out as long as ``LEAST_WORDS`` words remain.
    """
    balance = np.concatenate([[0], np.cumsum(np.where(same, 1, -AGREEING))])
    # The best start for an end is the first place where the balance was no higher than there.
    starts = np.searchsorted(-np.minimum.accumulate(balance), -balance, "left")
    end = int(np.argmax(np.arange(len(balance)) - starts))
    start = int(starts[end])
    while end - start > LEAST_WORDS and not same[end - 1]:
        end -= 1
    while end - start > LEAST_WORDS and not same[start]:
        start += 1
    return (start, end) if end > start else (0, 0)


class Passages:
    """The seeds of some benchmark items, ready for lookup."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item for item, _ in items]
        self.words = [word_hashes(text) for _, text in items]
        shortest = min(map(len, MASKS))
        # Items too short for a mask are looked up whole.
        whole = {len(words) for words in self.words if 0 < len(words) < shortest}
        self.masks = [*MASKS, *("1" * length for length in sorted(whole))]
        found = [(hashes, np.full(len(hashes), n), np.arange(len(hashes)))
                 for n, words in enumerate(self.words)
                 for mask in (MASKS if len(words) >= shortest else ["1" * len(words)] if len(words) else [])
                 for hashes in [seeds(words, mask)]]
        found = found or [(np.empty(0, np.uint64), np.empty(0, int), np.empty(0, int))]
        hashes, item, at = map(np.concatenate, zip(*found))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.at = hashes[order], item[order], at[order]
        # One bit per possible ending of a hash tells most words of a corpus apart at once.
        self.ending = np.uint64((1 << max(16, len(hashes).bit_length() + 4)) - 1)
        self.known = np.zeros(int(self.ending) + 1, bool)
        self.known[self.hashes & self.ending] = True

    def overlaps(self, words: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """Items found in a document: where, how many words agree, and how many were compared."""
        places = set()
        for mask in self.masks:
            own = seeds(words, mask)
            at = np.flatnonzero(self.known[own & self.ending])
            first = np.searchsorted(self.hashes, own[at], "left")
            last = np.searchsorted(self.hashes, own[at], "right")
            for place, a, b in zip(at[last > first], first[last > first], last[last > first]):
                places.update((int(self.item[k]), int(place - self.at[k])) for k in range(a, b))
        best: dict[int, tuple[int, int, int]] = {}
        for n, start in sorted(places):
            passage = self.words[n]
            low, high = max(0, -start), min(len(passage), len(words) - start)
            same = passage[low:high] == words[start + low:start + high]
            first, last = longest_stretch(same)
            agree = int(same[first:last].sum())
            if (last - first >= min(LEAST_WORDS, len(passage))
                    and agree > best.get(n, (0, 0, 0))[1]):
                best[n] = (start + low + first, agree, last - first)
        return best


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item found in a document, once for each pair of them.

    Returns doc_id, item_id, start (word of the document at which the overlap begins), agree
    and compared (words).  An overlap is a stretch of at least 12 words (or the whole item) of
    which four fifths agree; the one with the most agreeing words is reported.  Words are runs of letters,
    digits and underscores; case does not matter.  Items shorter than the shortest mask (nine words)
    are found where all their words stand in a row, so an item that is a common phrase is found
    often.  Items without words, null texts among them, are never found.  Repeated rows are
    reported repeatedly.
    """
    found = None
    for items in _in_turns(benchmark):
        part = docs.select("doc_id", "text").mapInPandas(
            _search(items), "doc_id long, item_id long, start long, agree int, compared int")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item (see ``benchmark_overlaps``)."""
    for items in _in_turns(benchmark):
        docs = docs.where(~_holds_passage(items)("text"))
    return docs


def _in_turns(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items of ``benchmark`` in parts of about ``BLOCK_WORDS`` words, for use in tasks."""
    words = F.sum(F.coalesce(F.regexp_count("text", F.lit(r"\w+")), F.lit(0)))
    turns = (benchmark.agg(words).first()[0] or 0) // BLOCK_WORDS + 1
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns))
    for n in range(turns):
        rows = benchmark.where(turn == n).select("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast([tuple(row) for row in rows])


def _search(items: Broadcast):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        passages = Passages(items.value)
        for batch in batches:
            rows = [(doc, passages.ids[n], *where)
                    for doc, text in zip(batch["doc_id"], batch["text"])
                    for n, where in passages.overlaps(word_hashes(text)).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "agree", "compared"])
    return search


def _holds_passage(items: Broadcast):
    @F.pandas_udf("boolean")
    def holds(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        passages = Passages(items.value)
        for texts in batches:
            yield pd.Series([bool(passages.overlaps(word_hashes(t))) for t in texts], dtype=bool)
    return holds
