"""Intermediate tables of multi-step jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.session import new_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs no recomputation, and Spark
    knows the table's true size when it chooses between a broadcast and a shuffled join.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
