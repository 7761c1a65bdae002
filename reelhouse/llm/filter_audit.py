"""How quality filters interact: what each removes, in every order they could be applied in.

The filters a document fails form a mask.  Spark counts the documents of every part by mask; from
these few counts a decision diagram is built per part, one level for each filter, with a branch
for passing and one for failing it.  Swapping two neighbouring levels gives the next order, and the
path on which all filters pass shows what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from string import ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

#: A: short; B: repetitive; C: many capitals; D: holds symbols; E: repeats a text (bits 0 to 4).
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
CAPITALS = ascii_uppercase.encode()
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_mask(text: str | None) -> int:
    """The filters A to D that ``text`` fails, as bits 0 to 3; null counts as empty."""
    data = (text or "").encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text or "")) << 2
            | (len(data) != len(data.translate(None, SYMBOLS))) << 3)


def text_masks(text: Column) -> Column:
    """``text_mask`` of a text column."""
    @F.pandas_udf("int")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_mask(t) for t in texts], dtype="int32")
    return of(text)


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, good and toxic of every document.

    Of equal texts, the one with the smallest doc_id passes filter E; rows that repeat its doc_id
    pass too.  Documents without doc_id fail it if any document with one has their text.
    Documents without a label are neither good nor toxic.
    """
    text = F.coalesce("text", F.lit(""))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                          F.max(F.col("toxic") == 1).alias("toxic"))
    rows = written(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), text_masks(text).alias("mask"),
        F.xxhash64(text).alias("hash"), F.xxhash64(F.lit(1), text).alias("hash2"))
        .join(marked, "doc_id", "left"), "filter-masks")
    # Joined by text and doc_id, so that the copies of one text spread over all tasks.
    first = (rows.groupBy("hash", "hash2").agg(F.min("doc_id").alias("first"))
             .withColumnsRenamed({"hash": "of", "hash2": "of2"}))
    same = ((rows["hash"] == first["of"]) & (rows["hash2"] == first["of2"])
            & rows["doc_id"].eqNullSafe(first["first"]))
    repeated = F.isnull("of").cast("int") * (1 << FILTERS.index("E"))
    return rows.join(first, same, "left").select(
        "part", (F.col("mask") + repeated).alias("mask"), "good", "toxic")


def adjacent_swaps(size: int) -> Iterator[int]:
    """Places i whose swaps with i + 1, done in turn, lead through all orders of ``size`` things."""
    if size < 2:
        return
    inner, to_front = adjacent_swaps(size - 1), True
    while True:
        yield from reversed(range(size - 1)) if to_front else range(size - 1)
        place = next(inner, None)
        if place is None:
            return
        yield place + to_front
        to_front = not to_front


class Diagram:
    """Counts by failure mask as a decision diagram.

    A node is the pair of what follows when its level's filter passes and when it fails; below the
    last level stand tuples of counts.  Equal branches are one node and are handled once.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: str):
        width = len(next(iter(counts.values())))

        def branch(level: int, mask: int):
            if level == len(filters):
                return counts.get(mask, (0,) * width)
            return branch(level + 1, mask), branch(level + 1, mask | 1 << level)

        self.order = filters
        self.root = branch(0, 0)

        @cache
        def weight(node, levels: int) -> tuple[int, ...]:
            if not levels:
                return node
            return tuple(map(sum, zip(weight(node[0], levels - 1), weight(node[1], levels - 1))))
        self.weight = weight

    def swap(self, place: int) -> None:
        """Exchange the levels ``place`` and ``place`` + 1."""
        @cache
        def swapped(node, above: int):
            if above:
                return swapped(node[0], above - 1), swapped(node[1], above - 1)
            (both_pass, second_fails), (first_fails, both_fail) = node
            return (both_pass, first_fails), (second_fails, both_fail)
        self.root = swapped(self.root, place)
        order = self.order
        self.order = order[:place] + order[place + 1] + order[place] + order[place + 2:]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Filter, counts kept and counts removed along the path on which all filters pass."""
        node = self.root
        for left, name in zip(reversed(range(len(self.order))), self.order):
            yield name, self.weight(node[0], left), self.weight(node[1], left)
            node = node[0]


def part_steps(counts: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """Order, step and figures of every step in every order; ``counts``: all, good, toxic by mask."""
    diagram = Diagram(counts, filters)
    steps = []
    for place in [None, *adjacent_swaps(len(filters))]:
        if place is not None:
            diagram.swap(place)
        steps += [(diagram.order, at, *step) for at, step in enumerate(diagram.steps(), 1)]
    fails = {f: sum(n[0] for mask, n in counts.items() if mask >> i & 1)
             for i, f in enumerate(filters)}
    alone = {f: counts.get(1 << i, (0,))[0] for i, f in enumerate(filters)}
    shares = dict.fromkeys(filters, 0)
    for _, _, name, _, removed in steps:
        shares[name] += removed[0]
    return [(order, at, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1],
             removed[2], shares[name]) for order, at, name, kept, removed in steps]


def audit_filters(masks: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step.

    kept and removed count documents after and at the step; redundant, those that fail its filter
    but went earlier; unique_fails, those that fail no other filter; good_lost and toxic_lost, the
    removed ones so labelled; shapley, all that the filter removes over all orders.  A part is
    held as at most one row per mask, so its size does not matter.
    """
    counts = (masks.groupBy("part", "mask")
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"),
                   F.count_if("toxic").alias("toxic"))
              .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic"))
                                   .alias("counts")))

    def steps(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in STEPS.split(", ")]
        for batch in parts:
            for part, rows in zip(batch["part"], batch["counts"]):
                by_mask = {r["mask"]: (r["n"], r["good"], r["toxic"]) for r in rows}
                yield pd.DataFrame([(part, *row) for row in part_steps(by_mask)], columns=names)
    return counts.mapInPandas(steps, STEPS)
