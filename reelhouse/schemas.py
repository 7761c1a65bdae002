"""Declared schemas and column lists of the site's entities."""

from __future__ import annotations

from pyspark.sql import types as T

USER_COLUMNS = ["id", "fname", "lname", "email", "country", "subscription", "categories"]
VIDEO_COLUMNS = ["id", "name", "url", "creation_timestamp", "creator_id", "private"]
EVENT_COLUMNS = ["user_id", "video_id", "event", "timestamp", "tags", "comment"]
DIM_USER_COLUMNS = ["key", "id", "fname", "lname", "email", "country", "is_active",
                    "effective_start", "effective_end"]
DIM_VIDEO_COLUMNS = ["id", "name", "url", "creation_timestamp", "creator_id", "creator_key",
                     "private"]

# The five event types a valid event may carry.
EVENT_TYPES = ["created", "like", "commented", "add_tags", "remove_tags"]

USER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fname", T.StringType()),
    T.StructField("lname", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("subscription", T.StringType()),
    T.StructField("categories", T.StringType()),
])

VIDEO_STRING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in VIDEO_COLUMNS])

EVENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("video_id", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("comment", T.StringType()),
])

RAW_EVENT_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [
    T.StructField("events", T.ArrayType(EVENT_SCHEMA)),
])
