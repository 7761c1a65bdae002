"""Near-duplicates by SimHash: fingerprints that differ in a few bits, found by equality joins.

A fingerprint is cut into two halves.  When two fingerprints differ in at most two bits, one of
the halves differs in at most one.  Each half is therefore filed 32 times, each time with
another bit masked out: halves that differ in one bit meet under the variant that masks it.
Fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import component_roots
from reelhouse.llm.storage import written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the shingles of ``text``: each bit is that of most shingle hashes (signed)."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    runs = zip(*(parts[i:] for i in range(words))) if len(parts) >= words else [parts]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(SEED)))
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[at:at + CHUNK], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of(text)


def masked_halves(prints: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint under 64 keys: which half, which bit is masked, and the other 31 bits."""
    bits = np.arange(32, dtype=np.uint64)
    clear = ~(np.uint64(1) << bits)
    for batch in prints:
        values = batch["print"].to_numpy(np.int64)
        for at in range(0, len(values), CHUNK):
            part = values[at:at + CHUNK]
            whole = part.view(np.uint64)
            for half, value in enumerate((whole >> np.uint64(32), whole & np.uint64(0xFFFFFFFF))):
                keys = (value[:, None] & clear) | ((bits + np.uint64(32 * half)) << np.uint64(32))
                yield pd.DataFrame({"key": keys.ravel().view(np.int64),
                                    "print": np.repeat(part, 32)})


def near_links(values: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that join all ``values`` reachable from each other in steps of ``most`` bits.

    Every value is compared with those not reached yet, so n values give at most n - 1 links
    however many of them are near each other.
    """
    links = []
    rest = values
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count(rest ^ value) <= most
            if near.any():
                found = rest[near]
                links += [(int(value), int(x)) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


def linked_in_buckets(most: int):
    """Function over rows sorted by key that links the fingerprints which share a key."""
    def link(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys = held = np.empty(0, np.int64)
        for batch in rows:
            keys = np.concatenate([held_keys, batch["key"].to_numpy(np.int64)])
            values = np.concatenate([held, batch["print"].to_numpy(np.int64)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield within(keys[:last], values[:last])
            held_keys, held = keys[last:], values[last:]
        yield within(held_keys, held)

    def within(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
        starts, ends = edges[:-1], edges[1:]
        shared = ends - starts > 1
        links = [x for a, b in zip(starts[shared], ends[shared])
                 for x in near_links(values[a:b].view(np.uint64), most)]
        found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})
    return link


def near_components(prints: DataFrame) -> DataFrame:
    """Different fingerprints (print) as print and root, equal for all that links connect."""
    keys = prints.mapInPandas(masked_halves, "key long, print long")
    links = (keys.repartition("key").sortWithinPartitions("key")
             .mapInPandas(linked_in_buckets(MAX_BITS), "a long, b long"))
    roots = component_roots(links).select(F.col("node").alias("print"), "root")
    return prints.join(roots, "print", "left").select("print", F.coalesce("root", "print")
                                                      .alias("root"))


def _groups(docs: DataFrame, words: int) -> tuple[DataFrame, DataFrame]:
    """Every document's doc_id and print; and of each print the root and first row of its group."""
    rows = written(docs.select(
        "doc_id", fingerprints(F.col("text"), words).alias("print"),
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id",
                 F.xxhash64("text").alias("text_hash")).alias("row")), "fingerprints")
    prints = written(rows.groupBy("print").agg(F.min("row").alias("row")), "prints")
    members = written(near_components(prints.select("print")), "near-groups").join(prints, "print")
    firsts = members.groupBy("root").agg(F.min("row").alias("first"))
    return rows, written(members.select("print", "root").join(firsts, "root"), "components")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id reachable through fingerprints that differ in at most
    two bits.  Documents without words, null text included, have fingerprint zero and are
    linked like any other.  Repeated rows are returned repeatedly; an empty table gives none.
    """
    rows, groups = _groups(docs, words)
    return rows.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest doc_id.

    Of rows that repeat this doc_id and text, one stays.  Documents without doc_id come last
    in their group.  All columns are kept as they are.
    """
    _, groups = _groups(docs, words)
    kept = groups.select("first.*").distinct()
    rows = docs.withColumn("__text_hash", F.xxhash64("text"))
    same = (rows["__text_hash"] == kept["text_hash"]) & rows["doc_id"].eqNullSafe(kept["doc_id"])
    return (rows.join(kept, same, "left_semi").dropDuplicates(["__text_hash", "doc_id"])
            .drop("__text_hash"))
