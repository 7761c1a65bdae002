"""Exact deduplication of a growing corpus by a stream that remembers every text it has seen.

The stream keeps, per digest, how many documents had the text, which of them stays and where
that one is stored.  This state lives on disk (RocksDB) and never expires, so a copy is found
however late it arrives.  Restarted on the same folder, the stream reads only new files.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import written
from reelhouse.sources.versions import read_all_versions, write_version

STATE = "spark.sql.streaming.stateStore"
#: Keep state on disk, without reserving space ahead in each of its many small stores.
STATE_SETTINGS = {
    f"{STATE}.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{STATE}.rocksdb.allowFAllocate": "false",
}


def comparable(text: Column) -> Column:
    """Text as it is compared: A to Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    return F.sha2(F.encode(comparable(text), "UTF-8"), 256)


def remember_texts(spark: SparkSession, documents: str, folder: str) -> DataFrame:
    """Bring the state below ``folder`` up to date with the Parquet files of ``documents``.

    Returns all texts seen so far as digest, group_size, keep_id (the largest doc_id) and
    kept_in (the file that holds it).
    """
    schema = spark.read.parquet(documents).select("doc_id", "text").schema
    parent, _, name = documents.rstrip("/").rpartition("/")
    # As a pattern, the path may name a folder or a single file.
    seen = (spark.readStream.schema(schema).parquet(f"{parent}/{{{name}}}")
            .select(digest(F.col("text")).alias("digest"),
                    F.struct("doc_id", F.col("_metadata.file_path").alias("file")).alias("row"))
            .groupBy("digest").agg(F.count("*").alias("group_size"), F.max("row").alias("kept")))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        stream = (seen.writeStream.outputMode("update").trigger(availableNow=True)
                  .option("checkpointLocation", f"{folder}/state")
                  .foreachBatch(lambda rows, n: write_version(rows, f"{folder}/texts", n) and None)
                  .start())
        stream.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # A text's count only grows, so its latest row is the one with the largest.
    return (read_all_versions(spark, f"{folder}/texts")
            .groupBy("digest").agg(F.max(F.struct("group_size", "kept")).alias("last"))
            .select("digest", "last.group_size", F.col("last.kept.doc_id").alias("keep_id"),
                    F.col("last.kept.file").alias("kept_in")))


def exact_duplicates(spark: SparkSession, documents: str, folder: str) -> DataFrame:
    """Every row of the Parquet table ``documents`` and the row that stays for its text.

    Returns doc_id, keep_id (the largest doc_id with this text), group_size, kept,
    text_sha256 and kept_in (the file of the row that stays; null where the text is the only
    one of its kind).  The state below ``folder`` says which texts were seen more than once;
    those are compared in full, so equal digests of different texts would do no harm.  Null
    doc_ids stay only where a text has no other; rows that repeat a doc_id share its fate.
    """
    seen = written(remember_texts(spark, documents, folder), "seen-texts")
    docs = spark.read.parquet(documents).select(
        "doc_id", digest(F.col("text")).alias("digest"), comparable(F.col("text")).alias("full"))
    repeated = seen.where("group_size > 1").select("digest", "kept_in")
    groups = (docs.join(repeated, "digest").groupBy("digest", "kept_in", "full")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .withColumn("check", F.xxhash64("full")).drop("full"))
    rows = docs.select("doc_id", "digest", F.xxhash64("full").alias("check"))
    keep = F.when(F.isnull("group_size"), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(written(groups, "equal-texts"), ["digest", "check"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"),
        "kept_in")
