"""Versioned tables: replace or rewrite a table without deleting anything.

A table is a folder of versions, ``<table>/version=<n>/attempt=<id>/``.  Every write goes to
a fresh attempt folder; Spark's committer leaves ``_SUCCESS`` in it only when the write job
finished.  Readers take, per version, the first complete attempt, and "the table" is its
latest version.  Nothing is ever overwritten or removed, so a job that dies halfway leaves at
most an incomplete attempt that readers ignore, and a replayed stream batch finds its
complete attempt and writes nothing again.  Old versions stay until an operator prunes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"
ATTEMPT = "attempt"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete_attempts(spark: SparkSession, table: str) -> dict[int, str]:
    """version -> path of its first complete attempt (by attempt name), for every version."""
    jvm, root, fs = _fs(spark, table)
    if not fs.exists(root):
        return {}
    found: dict[int, str] = {}
    for version_dir in fs.listStatus(root):
        name = version_dir.getPath().getName()
        if not (version_dir.isDirectory() and name.startswith(f"{VERSION}=")):
            continue
        version = int(name.split("=", 1)[1])
        attempts = sorted(
            (a.getPath().getName(), a.getPath().toString())
            for a in fs.listStatus(version_dir.getPath())
            if a.isDirectory() and a.getPath().getName().startswith(f"{ATTEMPT}=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            found[version] = attempts[0][1]
    return found


def versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` that have a complete attempt, ascending."""
    return sorted(_complete_attempts(spark, table))


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    found = [v for v in versions(spark, table) if before is None or v < before]
    return found[-1] if found else None


def version_path(spark: SparkSession, table: str, version: int) -> str | None:
    return _complete_attempts(spark, table).get(version)


def write_version(df: DataFrame, table: str, version: int | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``version`` of ``table`` (default: one above the latest) and return
    that version, read back.  When the version already has a complete attempt (a replayed
    batch), nothing is written and the stored rows are returned."""
    spark = df.sparkSession
    if version is None:
        latest = latest_version(spark, table)
        version = 0 if latest is None else latest + 1
    done = version_path(spark, table, version)
    if done is None:
        done = f"{table}/{VERSION}={version}/{ATTEMPT}={uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(done)
    return spark.read.parquet(done)


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(spark, table, version))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The latest version of ``table``."""
    return read_version(spark, table, latest_version(spark, table))


def read_all_versions(spark: SparkSession, table: str) -> DataFrame:
    """The rows of every version together (per-batch outputs of a stream)."""
    paths = [p for _, p in sorted(_complete_attempts(spark, table).items())]
    if not paths:
        raise FileNotFoundError(f"no complete version under {table}")
    return spark.read.parquet(*paths)
