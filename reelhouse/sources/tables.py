"""Reading the site's stored tables (Parquet, one folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
