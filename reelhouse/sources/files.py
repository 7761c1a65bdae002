"""File sources and sinks: delivered CSV and JSON Lines files, and Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_csv_strings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Header CSV files with every column as text; the first line of each file is its header.

    Empty fields are NULL, short lines are padded with NULL and extra fields are dropped.
    """
    return spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_csv_inferred(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0
                      ) -> DataFrame:
    """Header CSV files with column types inferred from the values.

    Inference is an extra pass over the input; on large inputs pass a ``sampling_ratio`` below
    1 so only that share is read to infer types (all rows are still loaded).
    """
    return spark.read.option("header", True).option("inferSchema", True) \
        .option("samplingRatio", sampling_ratio).csv(path)


def read_jsonl_inferred(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0
                        ) -> DataFrame:
    """JSON Lines with the schema taken from the union of keys seen (``sampling_ratio`` as
    for ``read_csv_inferred``)."""
    return spark.read.option("samplingRatio", sampling_ratio).json(path)


def number_split_lines(lines: DataFrame) -> DataFrame:
    """Number lines read by splits: ``(file, split, pos, line)`` to ``(file, line_no, line)``.

    ``split`` is the byte offset where the file split starts and ``pos`` increases with the
    reading order inside a task (``monotonically_increasing_id``).  A split is read by one
    task from start to end, so a line's number is the count of lines in earlier splits of its
    file, plus its rank in its own split.  Only one row per split is aggregated and joined
    back, so large files are read and numbered by many tasks.
    """
    splits = lines.groupBy("file", "split").agg(F.min("pos").alias("__first"),
                                                F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("file").orderBy("split")
                               .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("__before", F.coalesce(before, F.lit(0))) \
        .withColumnRenamed("file", "__file").withColumnRenamed("split", "__split")
    numbered = lines.join(splits, (lines["file"] == splits["__file"])
                          & (lines["split"] == splits["__split"]))
    line_no = F.col("__before") + F.col("pos") - F.col("__first") + 1
    return numbered.select("file", line_no.cast("long").alias("line_no"), "line")


def read_numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Text files as ``(file, line_no, line)``, split into many tasks like any text read.

    Lines end at ``\n`` only, so a carriage return stays part of its line, as in the file; a
    final newline does not start an extra line.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"))
    return number_split_lines(lines)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_replace(df: DataFrame, table: str) -> DataFrame:
    """Replace the staging table ``table`` with ``df``: a new version that readers take as the
    table (earlier loads stay as older versions; nothing is deleted).  Returns it, read back."""
    from reelhouse.sources.versions import write_version
    return write_version(df, table)
