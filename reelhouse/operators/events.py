"""Event log operators: unwrap envelopes, deduplicate, select likes and creations.

Raw event rows either are one event or are an envelope whose ``events`` array holds the
events.  Unwrapping is one ``inline`` over a per-row array, so it runs inside the scan stage
with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.parts import in_parts
from reelhouse.schemas import EVENT_COLUMNS


def flatten_envelopes(raw: DataFrame) -> DataFrame:
    """One row per event: a plain row as stored, an envelope replaced by its children.

    One level only; an empty envelope yields nothing; the envelope's own fields are ignored;
    nothing is validated or deduplicated, and nested tags are kept.
    """
    self_event = F.array(F.struct(*[F.col(c) for c in EVENT_COLUMNS]))
    return raw.select(F.inline(F.coalesce(F.col("events"), self_event)))


def distinct_events(raw: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Flattened events with whole-row duplicates removed (NULL equals NULL, tags as lists).

    With ``by``, events equal in these columns meet in one task, and a later join on exactly them
    needs no further shuffle.  Tasks then stay small (``in_parts``), also those that read the table.
    """
    events = flatten_envelopes(raw)
    return (in_parts(events, *by) if by else events).distinct()


def likes(events: DataFrame, with_timestamp: bool = False) -> DataFrame:
    """Events whose type is exactly 'like' (case-sensitive, untrimmed)."""
    out = events.where(F.col("event") == "like")
    if with_timestamp:
        out = out.where(F.col("timestamp").isNotNull())
    return out


def created(events: DataFrame) -> DataFrame:
    """Events whose type is exactly 'created'."""
    return events.where(F.col("event") == "created")


def author_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, video_id) of creation events: who authored which video."""
    return created(events).select("user_id", "video_id") \
        .where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull()).distinct()


def remove_author_likes(like_events: DataFrame, events: DataFrame) -> DataFrame:
    """Drop likes whose (user_id, video_id) is an authorship pair; NULL ids never match."""
    return like_events.join(author_pairs(events), ["user_id", "video_id"], "left_anti")


def likes_without_author(events: DataFrame) -> DataFrame:
    """(user_id, video_id) of every distinct like that is not by the video's author."""
    return remove_author_likes(likes(events), events).select("user_id", "video_id")


def weighted_likes_without_author(events: DataFrame) -> DataFrame:
    """Author-free likes counted per (user_id, video_id) as ``n``.

    Carrying the count as a weight keeps later joins at one row per pair instead of one per
    like, which matters for popular videos.  Pairs with a NULL id cannot join later and are
    dropped here.
    """
    pairs = likes(events).select("user_id", "video_id") \
        .where(F.col("user_id").isNotNull() & F.col("video_id").isNotNull()) \
        .groupBy("user_id", "video_id").agg(F.count(F.lit(1)).alias("n"))
    return pairs.join(author_pairs(events), ["user_id", "video_id"], "left_anti")
