"""Shuffles that keep the memory of one task small."""

from __future__ import annotations

from pyspark.sql import DataFrame


def in_parts(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt by ``by`` into all shuffle partitions of the session, none merged with another.

    Adaptive execution merges partitions up to a size measured as compressed, and the sorts and
    hash tables of the task that reads them need ten to twenty times as much memory.  With a given
    number of partitions it leaves them apart.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)
