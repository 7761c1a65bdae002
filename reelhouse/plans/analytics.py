"""Engagement reports over the event log: likes over time, interest affinity, tag and
data-quality reports.

Functions take DataFrames; the ``run_*`` jobs read the stored tables from a folder.
Events are always unwrapped first; reports that speak of "distinct events" deduplicate whole
rows once, and filters on the event type sit below that deduplication so only the needed
events are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.scalars import epoch_to_datetime, floor_bucket, integer_text
from reelhouse.operators.joins import join_in_parts
from reelhouse.operators.events import (
    created, distinct_events, flatten_envelopes, likes, remove_author_likes,
    weighted_likes_without_author,
)
from reelhouse.operators.events import likes_without_author as _likes_without_author
from reelhouse.operators.tags import (
    tag_state, created_videos, video_tag_rows_weighted,
)
from reelhouse.operators.tags import video_tags_joined as _video_tags_joined
from reelhouse.operators.tags import video_tags_replay as _video_tags_replay
from reelhouse.schemas import EVENT_COLUMNS, USER_COLUMNS
from reelhouse.sources.tables import read_table


# ---------------------------------------------------------------------------------------------
# Event previews and counts


def event_types(raw: DataFrame) -> DataFrame:
    """Every distinct event type value, exactly as delivered (NULL is a value of its own)."""
    return flatten_envelopes(raw).select("event").distinct()


def likes_per_bucket(raw: DataFrame, width: int = 1000) -> DataFrame:
    """Distinct likes per ``floor(timestamp / width)`` bucket; empty buckets are omitted."""
    like_events = likes(distinct_events(raw), with_timestamp=True)
    return like_events.groupBy(floor_bucket("timestamp", width).alias("bucket")) \
        .agg(F.count(F.lit(1)).alias("likes"))


def first_likes(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest distinct likes by (timestamp, user_id, video_id), NULL ids last.

    ``orderBy`` + ``limit`` plans as a top-k per partition, never a full sort.
    """
    like_events = likes(distinct_events(raw), with_timestamp=True)
    return like_events.orderBy(F.col("timestamp").asc(), F.col("user_id").asc_nulls_last(),
                               F.col("video_id").asc_nulls_last()) \
        .limit(n).select("user_id", "video_id", "timestamp")


def likes_without_author(raw: DataFrame) -> DataFrame:
    """One (user_id, video_id) row per distinct like that is not by the video's author."""
    return _likes_without_author(distinct_events(raw))


def video_tags_joined(raw: DataFrame) -> DataFrame:
    return _video_tags_joined(distinct_events(raw))


def video_tags_replay(raw: DataFrame) -> DataFrame:
    return _video_tags_replay(distinct_events(raw))


# ---------------------------------------------------------------------------------------------
# Interest affinity


def interest_match(categories: Column, tags: Column, match: str = "substring") -> Column:
    """Whether a user's ';'-joined categories match a comma-joined tag string.

    ``substring``: some token (empty tokens kept, and an empty token matches anything) occurs
    in the tag string, case-sensitively.  ``exact``: some non-empty token equals one of the
    comma-separated tags.  NULL categories never match.
    """
    tokens = F.split(categories, ";")
    if match == "substring":
        hit = F.exists(tokens, lambda c: tags.contains(c))
    elif match == "exact":
        hit = F.arrays_overlap(F.array_remove(tokens, ""), F.split(tags, ","))
    else:
        raise ValueError(f"unknown match mode {match!r}")
    return categories.isNotNull() & F.coalesce(hit, F.lit(False))


def profiles(users: DataFrame, deltas: DataFrame) -> DataFrame:
    """Distinct user profiles of the snapshot and its delta; a changed user has two."""
    return users.select(*USER_COLUMNS).unionByName(deltas.select(*USER_COLUMNS)).distinct()


def category_affinity(raw: DataFrame, users: DataFrame, deltas: DataFrame,
                      match: str = "substring", tags: str = "joined",
                      profile_table: DataFrame | None = None) -> DataFrame:
    """Per user: liked videos of others that do (``count_same``) and do not (``count_diff``)
    match their interests.

    Every (like, profile, tag row) combination counts once, as the definition asks; to keep
    the joins small, likes are counted per (user, video), profiles per (id, categories) and tag
    rows per (video, tags) first, and the product of the three counts is summed.  ``tags``
    picks the tag rows: ``joined`` (one per creation and addition) or ``replay`` (the final
    set, one row per video).  ``profile_table`` replaces the union of snapshot and delta.
    """
    events = distinct_events(raw)
    liked = weighted_likes_without_author(events)
    prof = profile_table if profile_table is not None else profiles(users, deltas)
    prof_w = prof.where(F.col("id").isNotNull()).groupBy("id", "categories") \
        .agg(F.count(F.lit(1)).alias("k"))
    if tags == "joined":
        tag_rows = video_tag_rows_weighted(events)
    elif tags == "replay":
        tag_rows = _video_tags_replay(events).select(
            "video_id", F.array_join("tags", ",").alias("tags"), F.lit(1).cast("long").alias("m"))
    else:
        raise ValueError(f"unknown tags mode {tags!r}")
    interested = liked.join(prof_w, liked["user_id"] == prof_w["id"], "inner")
    joined = join_in_parts(interested, tag_rows, "video_id", by="user_id")
    weight = F.col("n") * F.col("k") * F.col("m")
    hit = interest_match(F.col("categories"), F.col("tags"), match)
    return joined.groupBy("user_id").agg(
        F.sum(F.when(hit, weight).otherwise(0)).cast("long").alias("count_same"),
        F.sum(F.when(hit, 0).otherwise(weight)).cast("long").alias("count_diff"))


# ---------------------------------------------------------------------------------------------
# Popularity and data quality


def _valid_like_pairs(events: DataFrame) -> DataFrame:
    return likes(events).where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull())


def approx_distinct_likers(raw: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of different users who liked each video (HyperLogLog++).

    Duplicates cannot change a distinct count, so the exact deduplication is skipped and the
    sketch is merged with partial aggregation: a viral video costs no single task more.  With
    ``rsd`` 0.02 each video's sketch holds 4096 registers and 95% of estimates fall within
    about 4% of the exact count.
    """
    pairs = _valid_like_pairs(flatten_envelopes(raw))
    return pairs.groupBy("video_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("likers"))


def top_liked_videos(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` videos liked by the most different users, ties broken by video id."""
    pairs = _valid_like_pairs(flatten_envelopes(raw)).select("video_id", "user_id").distinct()
    counts = pairs.groupBy("video_id").agg(F.count(F.lit(1)).alias("likers"))
    top = counts.orderBy(F.col("likers").desc(), F.col("video_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("likers").desc(), F.col("video_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "video_id", "likers")


def orphan_likes(raw: DataFrame) -> DataFrame:
    """Videos liked but never created, with their number of distinct like events."""
    events = distinct_events(raw).where(F.col("video_id").isNotNull()
                                        & F.col("event").isin("like", "created"))
    per_video = events.groupBy("video_id").agg(
        F.count_if(F.col("event") == "like").alias("likes"),
        F.count_if(F.col("event") == "created").alias("creations"))
    return per_video.where((F.col("likes") > 0) & (F.col("creations") == 0)) \
        .select("video_id", F.col("likes").cast("long"))


def unknown_references(raw: DataFrame, users: DataFrame, deltas: DataFrame,
                       videos: DataFrame) -> DataFrame:
    """How many distinct events name a user or a video that the user and video files lack.

    Events and files are grouped by id together.  Spark would move an anti join with the files
    below the counting, where all events of a popular video meet in one task.
    """
    def ids(table: DataFrame, check_name: str) -> DataFrame:
        return table.select(F.lit(check_name).alias("check_name"), "id", F.lit(0).alias("n"),
                            F.lit(True).alias("known"))

    named = distinct_events(raw, by=EVENT_COLUMNS).select(F.inline(F.array(
        F.struct(F.lit("unknown_user").alias("check_name"), F.col("user_id").alias("id")),
        F.struct(F.lit("unknown_video").alias("check_name"), F.col("video_id").alias("id")))))
    counts = (named.select("check_name", "id", F.lit(1).alias("n"), F.isnull("id").alias("known"))
              .unionByName(ids(users, "unknown_user")).unionByName(ids(deltas, "unknown_user"))
              .unionByName(ids(videos, "unknown_video"))
              .groupBy("check_name", "id")
              .agg(F.sum("n").alias("n"), F.bool_or("known").alias("known")).where(~F.col("known")))
    checks = ["unknown_user", "unknown_video"]
    return counts.agg(*[F.coalesce(F.sum(F.when(F.col("check_name") == c, F.col("n"))), F.lit(0))
                        .alias(c) for c in checks]).unpivot([], checks, "check_name", "events")


def event_duplicates(raw: DataFrame) -> DataFrame:
    """Events delivered more than once (inside envelopes too), with their number of copies."""
    return flatten_envelopes(raw).groupBy(*EVENT_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def tag_counts(raw: DataFrame) -> DataFrame:
    """How many created videos carry each tag after replaying tag events."""
    events = distinct_events(raw)
    present = tag_state(events).where("present").join(created_videos(events), "video_id",
                                                       "left_semi")
    return present.groupBy("tag").agg(F.count(F.lit(1)).alias("videos"))


def creator_conflicts(videos: DataFrame, raw: DataFrame) -> DataFrame:
    """Videos whose listed creator differs from the user named by its creation event."""
    listed = videos.where(F.col("id").isNotNull()) \
        .select(F.col("id").alias("video_id"),
                integer_text("creator_id").alias("listed_creator")) \
        .where(F.col("listed_creator").isNotNull()).distinct()
    authors = created(distinct_events(raw)) \
        .where(F.col("video_id").isNotNull() & F.col("user_id").isNotNull()) \
        .select("video_id", F.col("user_id").alias("event_creator")).distinct()
    return listed.join(authors, "video_id", "inner") \
        .where(F.col("listed_creator") != F.col("event_creator")) \
        .select("video_id", "listed_creator", "event_creator")


def approx_like_delay_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per created video: number of author-free likes and the approximate median and 90th
    percentile of seconds from its earliest creation to each like.

    ``percentile_approx`` keeps a mergeable quantile summary per video, so partial
    aggregation bounds the work of a viral video; with ``accuracy`` 10000 the returned rank is
    within n/10000 of the exact one.
    """
    events = distinct_events(raw)
    like_events = remove_author_likes(likes(events, with_timestamp=True)
                                      .where(F.col("video_id").isNotNull()), events)
    first_created = created(events) \
        .where(F.col("video_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy("video_id").agg(F.min("timestamp").alias("c"))
    # The creation time shifts all likes of a video alike, so it can be taken off afterwards.
    q = F.percentile_approx("timestamp", [0.5, 0.9], accuracy)
    return like_events.groupBy("video_id").agg(F.count(F.lit(1)).alias("likes"), q.alias("q")) \
        .join(first_created, "video_id", "inner") \
        .select("video_id", "likes", (F.col("q")[0] - F.col("c")).cast("long").alias("p50"),
                (F.col("q")[1] - F.col("c")).cast("long").alias("p90"))


def daily_engagement(raw: DataFrame) -> DataFrame:
    """Per UTC day of the event time: distinct likes, comments and creations, and the number
    of different users with any event that day.  Events without a usable time are left out.

    Days are taken from the zone-free time, so they are UTC days in any session time zone.
    Distinct users are counted exactly with a (day, user) grouping first, so a busy day is
    spread over many tasks before the per-day count.
    """
    events = distinct_events(raw) \
        .withColumn("day", F.to_date(epoch_to_datetime("timestamp"))) \
        .where(F.col("day").isNotNull())
    counts = events.groupBy("day").agg(
        F.count_if(F.col("event") == "like").alias("likes"),
        F.count_if(F.col("event") == "commented").alias("comments"),
        F.count_if(F.col("event") == "created").alias("creations"))
    users_per_day = events.where(F.col("user_id").isNotNull()).select("day", "user_id") \
        .distinct().groupBy("day").agg(F.count(F.lit(1)).alias("active_users"))
    return counts.join(users_per_day, "day", "left").select(
        "day", "likes", "comments", "creations",
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))


def creator_reach(raw: DataFrame) -> DataFrame:
    """Per creator (the user named by creation events): how many videos they created and how
    many different other users liked at least one of them."""
    events = distinct_events(raw)
    made = created(events).where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull()) \
        .select(F.col("user_id").alias("creator_id"), "video_id").distinct()
    videos = made.groupBy("creator_id").agg(F.count(F.lit(1)).alias("videos"))
    likers = likes(events).where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull()) \
        .select(F.col("user_id").alias("liker"), "video_id").distinct()
    reach = made.join(likers, "video_id").where(F.col("liker") != F.col("creator_id")) \
        .select("creator_id", "liker").distinct() \
        .groupBy("creator_id").agg(F.count(F.lit(1)).alias("likers"))
    return videos.join(reach, "creator_id", "left").select(
        "creator_id", F.col("videos").cast("long"),
        F.coalesce("likers", F.lit(0)).cast("long").alias("likers"))


# ---------------------------------------------------------------------------------------------
# Jobs over the stored tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_events")


def run_flatten_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_envelopes(_events(spark, tables_dir))


def run_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_types(_events(spark, tables_dir))


def run_likes_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return likes_per_bucket(_events(spark, tables_dir))


def run_first_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_likes(_events(spark, tables_dir))


def run_likes_without_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return likes_without_author(_events(spark, tables_dir))


def run_video_tags_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_tags_joined(_events(spark, tables_dir))


def run_video_tags_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_tags_replay(_events(spark, tables_dir))


def _affinity(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return category_affinity(_events(spark, tables_dir), read_table(spark, tables_dir, "users"),
                             read_table(spark, tables_dir, "user_deltas"), **options)


def run_category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _affinity(spark, tables_dir)


def run_category_affinity_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _affinity(spark, tables_dir, match="exact")


def run_category_affinity_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _affinity(spark, tables_dir, tags="replay")


def run_approx_distinct_likers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_likers(_events(spark, tables_dir))


def run_approx_like_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_like_delay_quantiles(_events(spark, tables_dir))


def run_top_liked_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_liked_videos(_events(spark, tables_dir))


def run_orphan_likes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_likes(_events(spark, tables_dir))


def run_unknown_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_references(_events(spark, tables_dir), read_table(spark, tables_dir, "users"),
                              read_table(spark, tables_dir, "user_deltas"),
                              read_table(spark, tables_dir, "videos"))


def run_event_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_duplicates(_events(spark, tables_dir))


def run_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_counts(_events(spark, tables_dir))


def run_daily_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_engagement(_events(spark, tables_dir))


def run_creator_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return creator_reach(_events(spark, tables_dir))


def run_creator_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return creator_conflicts(read_table(spark, tables_dir, "videos"), _events(spark, tables_dir))
