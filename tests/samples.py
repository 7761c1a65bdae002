"""Small hand-built tables: a few users, videos and events with known results.

All names, e-mail addresses and comments here are made up for the tests.
"""

from __future__ import annotations

from reelhouse.schemas import EVENT_SCHEMA, RAW_EVENT_SCHEMA

USER_DDL = ("id BIGINT, fname STRING, lname STRING, email STRING, country STRING, "
            "subscription STRING, categories STRING")
VIDEO_DDL = ("id BIGINT, name STRING, url STRING, creation_timestamp STRING, "
             "creator_id STRING, private BIGINT")
CHANGE_DDL = USER_DDL + ", timestamp BIGINT, batch INT"
DIM_DDL = ("key STRING, id BIGINT, fname STRING, lname STRING, email STRING, country STRING, "
           "is_active BOOLEAN, effective_start TIMESTAMP_NTZ, effective_end TIMESTAMP_NTZ")

# Country codes for the tests: a handful of ISO codes, plus B and UK, without BH.
CODES = ["US", "CA", "UK", "B", "DE", "FR"]


def _user(i, country, sub, cats, fname=None, email=None):
    return (i, fname if fname is not None else f"Name{i}", f"Family{i}",
            email if email is not None else f"person{i}@example.com", country, sub, cats)


# One user without interests, one whose every rule fails and one of whom only the id is known.
BASE_USERS = [
    _user(31, "DE", "1", "chess;jazz"),
    _user(32, "FR", "0", "jazz;baking"),
    _user(33, "US", "1", "chess"),
    _user(34, "CA", "0", "gardens;baking"),
    _user(35, "US", "0", "gardens"),
    _user(36, "Narnia", "yes", "chess", email="none"),
    _user(37, "FR", "1", None),
    (38, None, None, None, None, None, None),
]

# Other interests, another address, and a new user.
DELTA_USERS = [
    _user(33, "US", "1", "jazz;gardens"),
    _user(35, "US", "0", "gardens", email="moved35@example.com"),
    _user(40, "DE", "1", "chess;jazz"),
]

VIDEOS = [
    (501, "Endgames", "https://clips.example.org/501", "1700000000", "31", 0),
    (502, "Rye bread", "https://clips.example.org/502", "1700050000", "34", 1),
    (503, "Unfinished", "", "soon", "nobody", None),
]


def _ev(user, video, event, ts, tags=None, comment=None):
    return (user, video, event, ts, tags, comment)


def _plain(user, video, event, ts, tags=None, comment=None):
    return (user, video, event, ts, tags, comment, None)


def _envelope(*children):
    return (None, None, None, None, None, None, list(children))


# Two videos.  One like comes before its video exists, one is by the author, one is of a video
# that nobody created; an envelope brings a like and a comment together.
RAW_EVENTS = [
    _plain(32, 502, "like", 1699999999),
    _plain(31, 501, "created", 1700000000, ["chess", "strategy"]),
    _plain(34, 502, "created", 1700050000, ["baking", "gardens"]),
    _plain(32, 501, "like", 1700100100),
    _envelope(_ev(33, 501, "like", 1700100900),
              _ev(33, 501, "commented", 1700100950, comment="Why not the rook, though?")),
    _plain(31, 501, "remove_tags", 1700150000, ["strategy"]),
    _plain(33, 502, "like", 1700200000),
    _plain(35, 502, "like", 1700200500),
    _plain(34, 502, "add_tags", 1700250000, ["jazz"]),
    _plain(34, 502, "like", 1700300000),
    _plain(31, 999, "like", 1700400000),
]


def raw_events(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else RAW_EVENTS, RAW_EVENT_SCHEMA)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def users(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else BASE_USERS, USER_DDL)


def deltas(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else DELTA_USERS, USER_DDL)


def codes(spark, values=None):
    return spark.createDataFrame([(c,) for c in (values or CODES)], "code STRING")


def videos(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else VIDEOS, VIDEO_DDL)


def changes(spark, rows):
    return spark.createDataFrame(rows, CHANGE_DDL)


def empty_dim(spark):
    return spark.createDataFrame([], DIM_DDL)
