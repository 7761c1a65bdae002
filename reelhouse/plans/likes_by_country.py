"""Likes per day and country of the people who gave them, as they were at that moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.scalars import FIRST_SECOND, LAST_SECOND, epoch_to_datetime
from reelhouse.operators.asof import as_of_join
from reelhouse.operators.events import distinct_events
from reelhouse.plans.history import run_scd2_apply_batches, user_versions
from reelhouse.sources.tables import read_table


def likes_by_country(raw: DataFrame, dim_users: DataFrame) -> DataFrame:
    """day, country and likes, each distinct like counted once.

    The country is that of the liker's version in force at the time of the like; of several, the
    one that began last, then the one with the smallest key.  It is NULL when none was.
    """
    likes = (distinct_events(raw, by=["user_id", "timestamp"])
             .where((F.col("event") == "like")
                    & F.col("timestamp").between(FIRST_SECOND, LAST_SECOND))
             .groupBy("user_id", "timestamp").agg(F.count(F.lit(1)).alias("n")))
    placed = as_of_join(likes, user_versions(dim_users), "user_id", "timestamp", ["key", "country"])
    return placed.groupBy(F.to_date(epoch_to_datetime("timestamp")).alias("day"), "country") \
        .agg(F.sum("n").alias("likes"))


def run_likes_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over the user history with all change batches applied."""
    return likes_by_country(read_table(spark, tables_dir, "video_events"),
                            run_scd2_apply_batches(spark, tables_dir))
