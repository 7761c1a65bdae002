"""How late events reach the event stream, to choose the watermarks of streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalars import datetime_to_epoch
from reelhouse.sources.tables import read_table

LATE_SECONDS = 3600
DAY = 86400

#: The same report in DuckDB's SQL, with one window over the whole log.
LATE_EVENT_REPORT_SQL = """
WITH arrivals AS (
    SELECT arrived::DATE AS day, epoch(arrived)::BIGINT AS second, timestamp,
           coalesce(timestamp > 0 AND timestamp <= second, FALSE) AS usable
    FROM event_arrivals),
lags AS (
    SELECT day, usable, greatest(0, coalesce(max(timestamp) FILTER (usable) OVER (
        ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - timestamp) AS lag
    FROM arrivals),
reached AS (
    SELECT day, lag, count(*) OVER (PARTITION BY day ORDER BY lag) AS n,
           count(*) OVER (PARTITION BY day) AS total
    FROM lags WHERE usable)
SELECT day, count(*), count(*) FILTER (NOT usable), count(*) FILTER (usable AND lag > 3600),
       (SELECT min(lag) FROM reached WHERE reached.day = lags.day AND 100 * n >= 99 * total)
FROM lags GROUP BY day
"""


def seen_before(newest: DataFrame) -> DataFrame:
    """``newest`` (second, newest) with seen: the greatest newest of all earlier seconds.

    The running maximum is taken within each day and carried from day to day, so that a task holds
    one row per second of a day, or one per day, however many events there are.
    """
    day = F.floor(F.col("second") / DAY)
    within = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = newest.withColumn("day", day)
    days = (rows.groupBy("day").agg(F.max("newest").alias("newest"))
            .select("day", F.max("newest").over(before).alias("carried")))
    return (rows.withColumn("seen", F.max("newest").over(within)).join(days, "day")
            .select("second", F.greatest("seen", "carried").alias("seen")))


def late_event_report(arrivals: DataFrame, late: int = LATE_SECONDS) -> DataFrame:
    """Per day of arrival: events, wrong_clock, late_events and p99_lag.

    The lag of an event is how far the newest timestamp that arrived in an earlier second lies
    after its own, at least 0.  Events without a timestamp, or with one that is not above 0 or
    lies after their arrival, have a wrong clock; they have no lag and set none.
    """
    usable = (F.col("timestamp") > 0) & (F.col("timestamp") <= F.col("second"))
    # Events equal in both times are one row from here on, which shrinks a burst of arrivals.
    counts = (arrivals.select(datetime_to_epoch("arrived").alias("second"), "timestamp")
              .groupBy("second", F.when(usable, F.col("timestamp")).alias("timestamp"))
              .agg(F.count("*").alias("n")))
    newest = counts.where("timestamp is not null").groupBy("second").agg(
        F.max("timestamp").alias("newest"))
    every_second = counts.select("second").distinct().join(newest, "second", "left")
    lag = F.when(F.isnotnull("timestamp"),
                 F.greatest(F.coalesce("seen", "timestamp") - F.col("timestamp"), F.lit(0)))
    lags = (counts.join(seen_before(every_second), "second")
            .groupBy(F.date_add(F.lit("1970-01-01").cast("date"),
                                F.floor(F.col("second") / DAY).cast("int")).alias("day"),
                     lag.alias("lag")).agg(F.sum("n").alias("n")))
    by_lag = Window.partitionBy("day", F.isnull("lag"))
    reached = F.sum("n").over(by_lag.orderBy("lag"))
    enough = 100 * reached >= 99 * F.sum("n").over(by_lag)
    return (lags.withColumn("enough", enough & F.isnotnull("lag")).groupBy("day").agg(
        F.sum("n").alias("events"),
        F.coalesce(F.sum(F.when(F.isnull("lag"), F.col("n"))), F.lit(0)).alias("wrong_clock"),
        F.coalesce(F.sum(F.when(F.col("lag") > late, F.col("n"))), F.lit(0)).alias("late_events"),
        F.min(F.when(F.col("enough"), F.col("lag"))).alias("p99_lag")))


def run_late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_event_report(read_table(spark, tables_dir, "event_arrivals"))
