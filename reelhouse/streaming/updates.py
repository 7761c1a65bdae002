"""Streaming table maintenance: likes per time bucket, the valid user table, and the type-2
user dimension, each kept current as new data arrives.

Table-valued state is kept as versions (``reelhouse.sources.versions``): every micro-batch
writes the whole new table as the version named by its batch id, computed from the latest
version of an earlier batch.  A batch replayed after a failure finds its complete version
and writes nothing, so it is applied exactly once; readers take the latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions.scalars import floor_bucket
from reelhouse.operators.events import flatten_envelopes, likes
from reelhouse.functions.rules import user_flags
from reelhouse.operators.tables import upsert_in_order
from reelhouse.plans.history import scd2_apply
from reelhouse.plans.users import split_users
from reelhouse.schemas import EVENT_COLUMNS, RAW_EVENT_SCHEMA, USER_COLUMNS
from reelhouse.sources.versions import latest_version, read_version, write_version

# Spark's RocksDB-backed state store keeps large deduplication state on local disk instead of
# the executor heap, with changes checkpointed to the query's checkpoint folder.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_likes_per_bucket(spark: SparkSession, events_dir: str, out: str, checkpoint: str,
                            width: int = 1000, max_files: int | None = None,
                            available_now: bool = True, rocksdb: bool = True
                            ) -> StreamingQuery:
    """Keep the number of distinct likes per ``floor(timestamp / width)`` bucket.

    Raw event files (Parquet, the stored event schema) arrive in ``events_dir``.  Repeated
    events are counted once through streaming deduplication over all six fields; there is no
    watermark, so late events are always counted.  The deduplication state holds one entry
    per distinct like and lives in the checkpoint; with ``rocksdb`` (the default) the session
    uses the RocksDB state store, which the first run records in the checkpoint.  Each
    micro-batch writes the complete bucket table as a new version of ``out``.
    """
    if rocksdb:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(events_dir)
    like_events = likes(flatten_envelopes(raw), with_timestamp=True).dropDuplicates(EVENT_COLUMNS)
    counts = like_events.groupBy(floor_bucket("timestamp", width).alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("likes"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def stream_refresh_users(spark: SparkSession, users: DataFrame, codes: DataFrame,
                         deltas_dir: str, out: str, rejected_out: str, checkpoint: str,
                         max_files: int | None = None, available_now: bool = True
                         ) -> StreamingQuery:
    """Apply user delta deliveries as they arrive, keeping the valid user table at ``out``.

    Each delivery is one file in ``deltas_dir`` (Parquet, user columns plus ``delivery``),
    written whole before it becomes visible, so a delivery is applied only when complete.
    The deliveries of a micro-batch are applied in ascending name order as one plan
    (``upsert_in_order``): valid rows replace the rows of their ids, and the table is
    rewritten once per micro-batch rather than once per delivery.  Rejected delta rows are
    written as Parquet to ``rejected_out``.  Version -1 of the table is the valid snapshot.
    """
    schema = ", ".join(f"{c} {'BIGINT' if c == 'id' else 'STRING'}" for c in USER_COLUMNS) \
        + ", delivery STRING"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    deltas = reader.parquet(deltas_dir)
    if latest_version(spark, out) is None:
        valid, _ = split_users(users, codes, "standard")
        write_version(valid, out, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        names = sorted(r[0] for r in batch.select("delivery").distinct().collect()
                       if r[0] is not None)
        if not names:
            return
        current = read_version(spark, out, latest_version(spark, out, batch_id))
        flagged = user_flags(batch.where(F.col("delivery").isNotNull()), codes)
        valid = flagged.where("standard_ok").select(*USER_COLUMNS, "delivery")
        rejected = flagged.where(~F.col("standard_ok")).select(*USER_COLUMNS, "delivery") \
            .distinct()
        write_version(upsert_in_order(current, valid, "id", "delivery", names[-1]), out,
                      batch_id)
        write_version(rejected, rejected_out, batch_id)

    writer = deltas.writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now)


def stream_scd2_changes(spark: SparkSession, dim: DataFrame, changes_dir: str, out: str,
                        checkpoint: str, max_files: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Apply user change batches to the type-2 dimension as each batch file arrives.

    Each load batch is one Parquet file in ``changes_dir`` (the staged change columns with
    ``batch``), so a batch is applied whole.  The batches of one micro-batch are applied in
    load order as one plan (``scd2_apply(..., in_batch_order=True)``) and the dimension is
    written once per micro-batch.  Version -1 is the stored dimension; a replayed batch
    changes nothing because stored versions win.
    """
    schema = ", ".join(f"{c} {'BIGINT' if c == 'id' else 'STRING'}" for c in USER_COLUMNS) \
        + ", timestamp BIGINT, batch INT"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    changes = reader.parquet(changes_dir)
    if latest_version(spark, out) is None:
        write_version(dim, out, -1)

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = read_version(spark, out, latest_version(spark, out, batch_id))
        changes_in_order = batch.where(F.col("batch").isNotNull())
        write_version(scd2_apply(current, changes_in_order, in_batch_order=True), out,
                      batch_id)

    writer = changes.writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now)
