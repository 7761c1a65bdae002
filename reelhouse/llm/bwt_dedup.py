"""Remove long byte strings that stand elsewhere already, found in merged Burrows-Wheeler transforms.

Sorting all suffixes of a corpus in one place is not possible, so the text is first cut into short
strings that meet where they could be equal.  Every window of ``WIDTH`` bytes has an anchor, the
least hash of the ``ANCHOR_BYTES`` byte strings in it; equal windows have equal anchors.  Windows
in a row with the same anchor form one string, and the strings of an anchor that occurs more than
once go to one task.

There the strings are dealt into small shards, the transform of each is built in the processor's
cache, and the transforms are merged without sorting their suffixes again: the interleave of the
shards is refined letter by letter, each round following every transform one letter back.  A
letter is a piece of ``PIECE`` bytes, and strings are read from every offset, so a few rounds
compare ``WIDTH`` bytes.  Neighbours that no round tells apart share a prefix of that length; they
are the repeated intervals, of which the earliest window stays.  Pieces and anchors are told
apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelhouse.llm.storage import written

WIDTH = 100
PIECE = 25
ANCHOR_BYTES = 32
#: Most windows in a string, which is then at most so many bytes longer than a window.
RUN = WIDTH - ANCHOR_BYTES + 1
#: Bytes hashed at once, merged at once, and held by one shard of a merge.
BLOCK_BYTES = 1 << 19
MERGE_BYTES = 1 << 20
SHARD_BYTES = 1 << 17
#: An anchor with more different strings is split into its single windows.
MOST_STRINGS = 1 << 13
ODD = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xBF58476D1CE4E5B9)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every place on (fewer at the end of ``data``)."""
    power, size, done, result = data.astype(np.uint64) + np.uint64(1), 1, 0, None

    def joined(left: np.ndarray, right: np.ndarray, gap: int) -> np.ndarray:
        both = left * ODD
        both[:len(both) - gap] += right[gap:]
        both ^= both >> np.uint64(31)
        return both * MIX
    while True:
        if width & size:
            result = power if result is None else joined(result, power, done)
            done += size
        if done == width:
            return result
        power = joined(power, power, size)
        size *= 2


def least_ahead(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of each value and the ``reach`` - 1 after it."""
    least, size = values.copy(), 1
    while size < reach:
        step = min(size, reach - size)
        least[:-step] = np.minimum(least[:-step], least[step:])
        size += step
    return least


def anchored_strings(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text number, start, windows, anchor of the strings that hold all windows of ``texts``.

    Then follow a hash of the whole string, and whether its anchor stands in it again, so that it
    may repeat itself.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - WIDTH + 1, 0)
    if not counts.any():
        return (np.empty(0, np.int64),) * 6
    hashes = rolling_hashes(data, ANCHOR_BYTES)
    anchors = least_ahead(hashes, RUN)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = starts[text] + at
    anchor = anchors[place]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    # Text that repeats itself within a few bytes keeps its anchor; such runs are cut.
    since = np.arange(len(new)) - np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    first = np.flatnonzero(since % RUN == 0)
    windows = np.diff(np.r_[first, len(new)])
    passed = ~new & np.r_[False, (hashes[place] == anchor)[:-1]]
    again = np.logical_or.reduceat(passed, first)
    # Three pieces from either end cover a string of up to six of them.
    content = windows.astype(np.uint64)
    for piece in range(3):
        for at_piece in (place[first] + piece * ANCHOR_BYTES,
                         place[first] + windows + WIDTH - 1 - (piece + 1) * ANCHOR_BYTES):
            content = (content ^ hashes[at_piece]) * ODD
            content ^= content >> np.uint64(31)
    return (text[first], at[first], windows, anchor[first].view(np.int64), content.view(np.int64),
            again)


def _blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Rows, offsets and bytes of all texts, in blocks of bounded size; long texts are cut."""
    rows, offsets, parts, size = [], [], [], 0
    for row, text in enumerate(texts):
        data = text or b""
        for at in range(0, max(len(data) - WIDTH + 1, 0), BLOCK_BYTES):
            part = data[at:at + BLOCK_BYTES + WIDTH - 1]
            rows.append(row)
            offsets.append(at)
            parts.append(part)
            size += len(part)
            if size >= BLOCK_BYTES:
                yield rows, offsets, parts
                rows, offsets, parts, size = [], [], [], 0
    if parts:
        yield rows, offsets, parts


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for rows, offsets, parts in _blocks(batch["data"]):
            text, at, windows, anchor, content, again = anchored_strings(parts)
            row = np.array(rows)[text]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[row], "hash": batch["hash"].to_numpy()[row],
                "anchor": anchor, "start": at + np.array(offsets)[text], "windows": windows,
                "content": content, "again": again})


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable sort order of small integers: numpy sorts values much faster than it finds an order."""
    bits = len(values).bit_length()
    packed = values << bits | np.arange(len(values))
    packed.sort()
    return packed & (1 << bits) - 1


class Suffixes:
    """All suffixes of some strings as rows of letters: letter, and the suffix one letter longer."""

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) for s in strings])
        counts = sizes - PIECE + 1
        hashes = rolling_hashes(np.frombuffer(b"".join(strings), np.uint8), PIECE)
        self.string = np.repeat(np.arange(len(strings)), counts)
        self.at = np.arange(len(self.string)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = np.repeat(np.cumsum(sizes) - sizes, counts) + self.at
        hashes = hashes[place]
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.letter = np.empty(len(order), np.int64)
        self.letter[order] = np.cumsum(np.r_[False, hashes[1:] != hashes[:-1]])
        #: The suffix that begins one letter earlier, or -1 at the start of a string.
        self.before = np.where(self.at >= PIECE, np.arange(len(self.at)) - PIECE, -1)
        self.last = self.at + PIECE > np.repeat(counts, counts) - 1
        self.complete = self.at + WIDTH <= np.repeat(sizes, counts)


def shard_order(suffixes: Suffixes, low: int, high: int) -> np.ndarray:
    """The suffixes from ``low`` to ``high`` sorted, letter by letter from the end of the strings."""
    order = np.arange(low, high)
    ends = order[suffixes.last[low:high]]
    for _ in range(int(suffixes.at[low:high].max()) // PIECE + 1):
        before = suffixes.before[order]
        emitted = np.concatenate([ends, before[before >= 0]])
        order = emitted[stable_order(suffixes.letter[emitted])]
    return order


def merged_intervals(suffixes: Suffixes, bounds: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in merged order, and how many letters each shares with the one before it.

    ``bounds`` are the limits of the shards.  Their transforms, the letters that precede their
    sorted suffixes, are all that the rounds look at; common prefixes are counted up to WIDTH.
    """
    shards = list(zip(bounds, bounds[1:]))
    order = np.concatenate([shard_order(suffixes, *shard) for shard in shards])
    sizes = [high - low for low, high in shards]
    before = suffixes.before[order]
    transform = np.where(before >= 0, suffixes.letter[before], -1)
    ends = np.flatnonzero(suffixes.last)
    end_shards = np.searchsorted(bounds, ends, side="right") - 1
    interleave = np.repeat(np.arange(len(shards)), sizes)
    group = np.zeros(len(order), np.int64)
    common = np.zeros(len(order), np.int64)
    for _ in range(WIDTH // PIECE):
        place = _places(interleave)
        letter = transform[place]
        inner = letter >= 0
        letters = np.concatenate([suffixes.letter[ends], letter[inner]])
        moved = stable_order(letters)
        letters = letters[moved]
        groups = np.concatenate([np.zeros(len(ends), np.int64), group[inner]])[moved]
        interleave = np.concatenate([end_shards, interleave[inner]])[moved]
        alike = np.r_[False, (letters[1:] == letters[:-1]) & (groups[1:] == groups[:-1])]
        common += alike
        group = np.cumsum(~alike)
    return order[_places(interleave)], common


def _places(interleave: np.ndarray) -> np.ndarray:
    """Where each slot of the interleave stands in the shards laid end to end."""
    places = np.empty(len(interleave), np.int64)
    places[stable_order(interleave)] = np.arange(len(interleave))
    return places


def repeated_windows(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, first and last start of the runs of windows that an earlier one equals."""
    suffixes = Suffixes(strings)
    limits = np.cumsum([len(s) - PIECE + 1 for s in strings])
    shards = np.flatnonzero(np.diff(limits // SHARD_BYTES, append=-1))
    order, common = merged_intervals(suffixes, [0, *limits[shards].tolist()])
    interval = np.flatnonzero(common < WIDTH // PIECE)
    earliest = np.repeat(np.minimum.reduceat(order, interval), np.diff(np.r_[interval, len(order)]))
    repeated = np.zeros(len(order), bool)
    repeated[order] = order > earliest
    repeated &= suffixes.complete
    first = np.flatnonzero(repeated & ~np.r_[False, repeated[:-1]])
    last = np.flatnonzero(repeated & ~np.r_[repeated[1:], False])
    return suffixes.string[first], suffixes.at[first], suffixes.at[last]


def _merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of bytes that repeat earlier ones, from strings sorted by anchor and place."""
    def ranges(rows: pd.DataFrame) -> pd.DataFrame:
        string, first, last = repeated_windows(list(rows["string"]))
        start = rows["start"].to_numpy()[string]
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[string],
                             "hash": rows["hash"].to_numpy()[string],
                             "start": start + first, "end": start + last + WIDTH})

    held, size = [], 0
    for batch in batches:
        if batch.empty:
            continue
        anchor = batch["anchor"].to_numpy()
        bytes_to = np.cumsum(batch["string"].str.len().to_numpy())
        low = taken = 0
        # Anchors are never divided between two merges.
        for new in np.flatnonzero(np.r_[bool(held) and held[-1]["anchor"].iloc[-1] != anchor[0],
                                        anchor[1:] != anchor[:-1]]):
            before = int(bytes_to[new - 1]) if new else 0
            if size + before - taken >= MERGE_BYTES:
                yield ranges(pd.concat([*held, batch.iloc[low:new]]))
                held, size, low, taken = [], 0, new, before
        held.append(batch.iloc[low:])
        size += int(bytes_to[-1]) - taken
    if held:
        yield ranges(pd.concat(held))


PLACE = ["doc_id", "hash", "start"]


def _different(strings: DataFrame) -> DataFrame:
    """Each different string of an anchor once, at its earliest place."""
    return (strings.groupBy("anchor", "content")
            .agg(F.min(F.struct(*PLACE)).alias("place"), F.first("windows").alias("windows"),
                 F.max("again").alias("again"))
            .select("anchor", "place.*", "windows", "again"))


def _without(strings: DataFrame, earliest: DataFrame) -> DataFrame:
    """Ranges of the ``strings`` that do not stand at one of the ``earliest`` places."""
    other = earliest.select(*(F.col(c).alias(f"_{c}") for c in PLACE))
    same = (F.col("start") == F.col("_start")) & (F.col("hash") == F.col("_hash")) \
        & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    return strings.join(other, same, "left_anti").select(
        *PLACE, (F.col("start") + F.col("windows") + WIDTH - 1).alias("end"))


def repeated_ranges(docs: DataFrame, most_strings: int = MOST_STRINGS) -> DataFrame:
    """doc_id, hash (of the text), start and end of byte ranges that repeat earlier bytes.

    Documents are ordered by doc_id, those without one first.  Ranges may overlap.
    """
    named = docs.select("doc_id", F.hash("text").alias("hash"),
                        F.col("text").cast("binary").alias("data"))
    strings = written(named.mapInPandas(
        _anchored, "doc_id long, hash int, anchor long, start int, windows int, content long, "
                   "again boolean"), "anchors")
    often = (strings.groupBy("anchor").agg(F.sum(1 + F.col("again").cast("int")).alias("n"))
             .where("n > 1").select("anchor"))
    shared = written(strings.join(often, "anchor").distinct(), "shared-anchors")
    different = written(_different(shared), "different-strings")

    # Only strings that could equal a part of another one, or of themselves, need their bytes.
    rivals = (different.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again"))
              .where("n > 1 or again").select("anchor", "n"))
    texts = named.withColumnsRenamed({"doc_id": "_doc_id", "hash": "_hash"})
    same = (F.col("hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id"))
    string = F.substring("data", F.col("start") + 1, F.col("windows") + WIDTH - 1)
    compared = written(different.join(rivals, "anchor").join(texts, same).select(
        "anchor", "n", *PLACE, string.alias("string")), "compared-strings")

    at = F.explode(F.sequence(F.lit(0), F.length("string") - WIDTH))
    window = F.substring("string", F.col("at") + 1, F.lit(WIDTH))
    single = compared.where(F.col("n") > most_strings).withColumn("at", at).select(
        "doc_id", "hash", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("windows"),
        F.lit(False).alias("again"), F.xxhash64(window).alias("anchor"),
        F.xxhash64(F.lit(1), window).alias("content"))

    merged = (compared.where(F.col("n") <= most_strings).repartition("anchor")
              .sortWithinPartitions("anchor", *PLACE)
              .mapInPandas(_merged, "doc_id long, hash int, start int, end int"))
    return (merged.union(_without(shared, different))
            .union(_without(single, _different(single))))


def _spans(ranges: DataFrame) -> DataFrame:
    """The ranges of each document joined where they overlap or touch, as an array."""
    by_place = Window.partitionBy("doc_id", "hash").orderBy("start", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("new").over(by_place))
            .groupBy("doc_id", "hash", "span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id", "hash")
            .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))


@F.pandas_udf(BinaryType())
def _cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """``data`` without the bytes from each start to its end; null stays null."""
    return pd.Series([None if d is None else b"".join(
        d[a:b] for a, b in zip([0, *e], [*s, len(d)])) for d, s, e in zip(data, starts, ends)],
        dtype=object)


def drop_repeated_bytes(docs: DataFrame, most_strings: int = MOST_STRINGS) -> DataFrame:
    """``docs`` with kept, the bytes of text that stay, and removed, the spans (start, end) that go.

    A byte goes if a string of ``WIDTH`` bytes that covers it also starts earlier: in a document of
    smaller doc_id, or earlier in the same one.  kept is binary, because a cut can divide a
    character.  Rows that repeat doc_id and text are one document.  Texts shorter than ``WIDTH``
    stay whole; null counts as empty.  Input columns named kept or removed are replaced.
    """
    spans = written(_spans(repeated_ranges(docs, most_strings)), "repeated-spans").select(
        F.col("doc_id").alias("__doc_id"), F.col("hash").alias("__hash"),
        F.col("removed").alias("__removed"))
    same = ((F.hash(docs["text"]) == F.col("__hash"))
            & docs["doc_id"].eqNullSafe(F.col("__doc_id")))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Whole texts do not pass through Python.
    cut = _cut(F.when(F.isnotnull("__removed"), data), F.col("__removed.start"),
               F.col("__removed.end"))
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    return docs.join(spans, same, "left").withColumns({
        "kept": F.coalesce(cut, data), "removed": F.coalesce("__removed", nothing),
    }).drop("__doc_id", "__hash", "__removed")
