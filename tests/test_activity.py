"""Visits, retention and trending videos against DuckDB, and on hand-worked rows."""

from __future__ import annotations

import datetime

import pytest

from compare import assert_same_rows, duck
from reelhouse.plans import activity
from reelhouse.streaming.activity import ARRIVAL_SCHEMA, store_arrivals

START = 1704067200  # Monday, 2024-01-01


def _arrivals(spark, rows):
    """(user, video, event, seconds after START, seconds until arrival) as arrivals."""
    at = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(at + datetime.timedelta(seconds=s + wait), u, v, e, START + s)
         for u, v, e, s, wait in rows], ARRIVAL_SCHEMA)


@pytest.mark.parametrize("job, sql", [
    (activity.run_user_sessions, activity.USER_SESSIONS_SQL),
    (activity.run_user_retention, activity.USER_RETENTION_SQL),
    (activity.run_trending_videos, activity.TRENDING_VIDEOS_SQL)])
def test_reports_equal_duckdb(spark, sf0001, odd, job, sql):
    for tables in (sf0001, odd):
        assert_same_rows(job(spark, tables), duck(tables), sql)


def test_a_late_event_joins_two_visits(spark):
    rows = [(1, 5, "like", 0, 0), (1, 6, "like", 3600, 0), (1, 6, "like", 3600, 9),
            (1, None, "created", 1800, 90000), (2, 5, "like", 0, 0), (2, 5, "like", 1801, 0),
            (3, 5, "like", 86390, 0), (3, 5, "like", 86410, 0)]  # the last one's visit passes midnight
    got = sorted((r.user_id, r.session_start.hour, (r.session_end - r.session_start).seconds,
                  r.events, r.videos) for r in activity.user_sessions(_arrivals(spark, rows)).collect())
    assert got == [(1, 0, 3600, 3, 2), (2, 0, 0, 1, 1), (2, 0, 0, 1, 1), (3, 23, 20, 2, 1)]


def test_published_lists_ignore_later_arrivals(spark):
    rows = [(1, 5, "like", 100, 0), (2, 5, "like", 200, 3 * 3600), (2, 5, "like", 90000, 0),
            (9, 9, "commented", 5 * 3600, 0)]
    lists = {r.hour: (r.rank, r.video_id, r.likers, r.rise)
             for r in activity.trending_videos(_arrivals(spark, rows)).collect()}
    hours = [datetime.datetime(2024, 1, 1, h) for h in (1, 2, 3, 23)]
    assert [lists[h][2] for h in hours] == [1, 1, 2, 2]


def test_a_restarted_stream_stores_every_event_once(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    for turn in range(3):
        _arrivals(spark, [(turn, 5, "like", 0, 0)] * 2).coalesce(1).write.mode("append").parquet(landing)
        store_arrivals(spark, landing, out, checkpoint).awaitTermination()
    assert sorted(r.user_id for r in spark.read.parquet(out).collect()) == [0, 0, 1, 1, 2, 2]
