"""Keep the event stream as a table that activity reports read.

Events can arrive days late, so no watermark could close a visit or an hour without losing some.
The stream therefore only stores what arrives, and the reports work out their results from the
stored events: its state is the checkpoint's list of files, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelhouse.session import new_path, table_path

ARRIVAL_SCHEMA = ("arrived timestamp_ntz, user_id long, video_id long, event string, "
                  "timestamp long")


def store_arrivals(spark: SparkSession, arrivals: str, out: str, checkpoint: str,
                   max_files: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append the events of Parquet files that arrive at ``arrivals`` to the table at ``out``.

    Spark's file sink lists the files of every completed batch, and readers of ``out`` see only
    those: after a stop or a failure nothing is lost and nothing is stored twice.  Start the
    stream again with the same ``checkpoint`` to continue.
    """
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (reader.parquet(arrivals).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start(out)


def streamed_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table event_arrivals after it went through the stream."""
    out = new_path(spark, "arrivals")
    # As a pattern, the path may name a folder or a single file.
    table = table_path(tables_dir, "{event_arrivals}")
    store_arrivals(spark, table, f"{out}/events", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(ARRIVAL_SCHEMA).parquet(f"{out}/events")
