"""Who is active when: visits, weekly retention and trending videos, from events as they arrived.

An event counts when its timestamp is above 0 and not after its arrival; others come from devices
with a wrong clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalars import datetime_to_epoch, epoch_to_datetime
from reelhouse.operators.windows import running_max
from reelhouse.session import new_path
from reelhouse.sources.files import write_parquet
from reelhouse.sources.tables import read_table
from reelhouse.streaming.activity import streamed_arrivals

VISIT_GAP = 1800
HOUR, DAY = 3600, 86400
DAY_HOURS = 24
TOP = 10

#: The same visits in DuckDB's SQL, with one window over all events of a user.
USER_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, video_id, event, timestamp FROM event_arrivals
              WHERE user_id IS NOT NULL AND timestamp > 0 AND timestamp <= epoch(arrived)),
starts AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER one > 1800, TRUE) AS first
           FROM seen WINDOW one AS (PARTITION BY user_id ORDER BY timestamp)),
numbered AS (SELECT *, count(*) FILTER (first) OVER (
                 PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS n FROM starts)
SELECT user_id, TIMESTAMP '1970-01-01' + to_seconds(min(timestamp)),
       TIMESTAMP '1970-01-01' + to_seconds(max(timestamp)), count(*), count(DISTINCT video_id)
FROM numbered GROUP BY user_id, n
"""

#: The same retention from all active weeks joined with all cohorts.
USER_RETENTION_SQL = """
WITH weeks AS (SELECT DISTINCT user_id,
                   date_trunc('week', TIMESTAMP '1970-01-01' + to_seconds(timestamp))::DATE AS week
               FROM event_arrivals
               WHERE user_id IS NOT NULL AND timestamp > 0 AND timestamp <= epoch(arrived)),
cohorts AS (SELECT user_id, min(week) AS cohort FROM weeks GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT cohort, (week - cohort) // 7, count(*), count(*) / any_value(size)
FROM weeks JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY ALL
"""

#: The same lists from every hour joined with all likes of its two days.
TRENDING_VIDEOS_SQL = """
WITH likes AS (SELECT user_id, video_id, timestamp AS made, epoch(arrived) AS arrived
               FROM event_arrivals
               WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL
                 AND timestamp > 0 AND timestamp <= epoch(arrived)),
hours AS (SELECT unnest(range((SELECT min(made) // 3600 FROM likes),
                              (SELECT floor(max(epoch(arrived)) / 3600)::BIGINT FROM event_arrivals)))
                 * 3600 AS hour),
counts AS (SELECT hour, video_id,
                  count(DISTINCT user_id) FILTER (made >= hour - 86400) AS likers,
                  count(DISTINCT user_id) FILTER (made < hour - 86400) AS before
           FROM hours JOIN likes ON made < hour AND made >= hour - 172800 AND arrived < hour + 3600
           GROUP BY ALL)
SELECT TIMESTAMP '1970-01-01' + to_seconds(hour), row_number() OVER (
           PARTITION BY hour ORDER BY likers - before DESC, likers DESC, video_id) AS rank,
       video_id, likers, likers - before
FROM counts WHERE likers > before QUALIFY rank <= 10
"""


def activity(arrivals: DataFrame) -> DataFrame:
    """Events of known users with a right clock; ``received`` is their arrival in epoch seconds."""
    return (arrivals.withColumn("received", datetime_to_epoch("arrived"))
            .where((F.col("timestamp") > 0) & (F.col("timestamp") <= F.col("received"))
                   & F.col("user_id").isNotNull()))


def user_sessions(arrivals: DataFrame, gap: int = VISIT_GAP) -> DataFrame:
    """One row per visit: events of a user that follow each other within ``gap`` seconds.

    Events equal in user, video, type and time count once.  Visits are found on the different
    seconds of a user, in windows of a day, so that a user with very many events fills no task.
    """
    events = activity(arrivals).select("user_id", "video_id", "event", "timestamp").distinct()
    seconds = running_max(events.select("user_id", "timestamp").distinct(), "user_id", "timestamp",
                          F.col("timestamp"), "last", before=True)
    first = F.when(F.isnull("last") | (F.col("timestamp") - F.col("last") > gap), F.col("timestamp"))
    visits = running_max(seconds, "user_id", "timestamp", first, "visit").drop("last")
    return events.join(visits, ["user_id", "timestamp"]).groupBy("user_id", "visit").agg(
        F.max("timestamp").alias("end"), F.count("*").alias("events"),
        F.count_distinct("video_id").alias("videos")).select(
        "user_id", epoch_to_datetime("visit").alias("session_start"),
        epoch_to_datetime("end").alias("session_end"), "events", "videos")


def user_retention(arrivals: DataFrame) -> DataFrame:
    """Per cohort (users first active in the same week) how many were active in each later week.

    Weeks begin on Monday, 00:00 UTC.  Windows hold one row per week of a user or cohort.
    """
    week = F.floor((F.floor(F.col("timestamp") / DAY) + 3) / 7)  # 1970-01-01 was a Thursday
    weeks = activity(arrivals).select("user_id", week.alias("week")).distinct()
    counts = (weeks.withColumn("first", F.min("week").over(Window.partitionBy("user_id")))
              .groupBy("first", (F.col("week") - F.col("first")).cast("int").alias("week_no"))
              .agg(F.count("*").alias("active_users")))
    everyone = F.max(F.when(F.col("week_no") == 0, F.col("active_users"))).over(
        Window.partitionBy("first"))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("first") * 7 - 3).cast("int"))
    return counts.select(monday.alias("cohort"), "week_no", "active_users",
                         (F.col("active_users") / everyone).alias("retention"))


def _liker_steps(likes: DataFrame) -> DataFrame:
    """By how many the likers of a video's last day, and of the day before, change at each hour.

    A like of hour k counts in the lists of hours k + 1 to k + 24 and, as one of the day before, in
    the 24 after these; but in none that was published before it arrived.  A user's overlapping
    likes of a video are joined, so that the user counts once.
    """
    made, known = (F.floor(F.col(c) / HOUR) for c in ("timestamp", "received"))
    spans = F.array(*[F.struct(F.lit(day).alias("day"),
                               F.greatest(made + 1 + day * DAY_HOURS, known).alias("from"),
                               (made + (day + 1) * DAY_HOURS).alias("to")) for day in (0, 1)])
    spans = (likes.select("user_id", "video_id", F.inline(spans)).where(F.col("from") <= F.col("to"))
             .groupBy("user_id", "video_id", "day", "from").agg(F.max("to").alias("to")))
    earlier = (Window.partitionBy("user_id", "video_id", "day").orderBy("from")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.greatest("from", F.max("to").over(earlier) + 1)
    fresh = spans.withColumn("from", start).where(F.col("from") <= F.col("to"))
    turns = fresh.select("video_id", "day", F.inline(F.array(
        F.struct(F.col("from").alias("hour"), F.lit(1).alias("change")),
        F.struct((F.col("to") + 1).alias("hour"), F.lit(-1).alias("change")))))
    return turns.groupBy("video_id", "hour").agg(*[
        F.sum(F.when(F.col("day") == day, F.col("change")).otherwise(0)).alias(name)
        for day, name in enumerate(("likers", "before"))])


def trending_videos(arrivals: DataFrame, top: int = TOP) -> DataFrame:
    """For each full hour the ``top`` videos whose audience grew most within the last day.

    likers is the number of users who liked the video in the 24 hours before ``hour``, and rise by
    how many they exceed those of the 24 hours before.  A list appears one hour later, from the
    likes that have arrived by then, and is final.  Likers are kept as changes per hour: a window
    holds one row per hour of a video, however popular it is.
    """
    newest = arrivals.agg(F.max(datetime_to_epoch("arrived"))).first()[0]
    likes = activity(arrivals).where((F.col("event") == "like") & F.col("video_id").isNotNull())
    by_hour = Window.partitionBy("video_id").orderBy("hour")
    until_now = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = _liker_steps(likes).select(
        "video_id", "hour", (F.lead("hour").over(by_hour) - 1).alias("last"),
        *[F.sum(c).over(until_now).alias(c) for c in ("likers", "before")])
    last = F.least("last", F.lit((newest or 0) // HOUR - 1))
    rising = write_parquet(
        levels.withColumn("last", last)
        .where((F.col("likers") > F.col("before")) & (F.col("hour") <= F.col("last")))
        .select("hour", "last", "video_id", "likers",
                (F.col("likers") - F.col("before")).alias("rise")),
        new_path(arrivals.sparkSession, "rising-videos"))
    lists = rising.withColumn("hour", F.explode(F.sequence("hour", "last"))).drop("last")
    # Videos are counted per rise first, so that only those near the top of an hour are sorted.
    higher = (Window.partitionBy("hour").orderBy(F.desc("rise"))
              .rowsBetween(Window.unboundedPreceding, -1))
    least = (lists.groupBy("hour", "rise").agg(F.count("*").alias("videos"))
             .withColumn("higher", F.coalesce(F.sum("videos").over(higher), F.lit(0)))
             .where(F.col("higher") < top).groupBy("hour").agg(F.min("rise").alias("least")))
    lists = lists.join(F.broadcast(least), "hour").where("rise >= least").drop("least")
    order: list[Column] = [F.desc("rise"), F.desc("likers"), F.asc("video_id")]
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(*order))
    return lists.withColumn("rank", rank).where(F.col("rank") <= top).select(
        epoch_to_datetime(F.col("hour") * HOUR).alias("hour"), "rank", "video_id", "likers", "rise")


def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(streamed_arrivals(spark, tables_dir))


def run_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_retention(read_table(spark, tables_dir, "event_arrivals"))


def run_trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_videos(streamed_arrivals(spark, tables_dir))
