"""Joins on keys of which a few hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 32
#: A key with more rows than this is dealt into parts.
HOT_ROWS = 100_000


def join_in_parts(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner",
                  hot_rows: int = HOT_ROWS) -> DataFrame:
    """``rows.join(lookup, key, how)`` with the rows of hot keys dealt into parts by ``by``.

    A key that holds a third of all rows then occupies up to 32 tasks, whatever stands before or
    after the join.  Keys are counted first, and ``lookup`` is repeated for the hot ones only.
    ``how`` is ``inner`` or ``left``.
    """
    hot = (rows.groupBy(key).agg(F.count("*").alias("__n")).where(F.col("__n") > hot_rows)
           .select(key, F.lit(PARTS).alias("__parts")))
    parts = F.coalesce("__parts", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn(
        "__part", F.pmod(F.xxhash64(by), parts).cast("int")).drop("__parts")
    repeated = lookup.join(hot, key, "left").withColumn(
        "__part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("__parts")
    return dealt.join(repeated, [key, "__part"], how).drop("__part")
