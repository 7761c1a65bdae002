"""Shuffles whose tasks stay small, and the reports that rely on them."""

from __future__ import annotations

import pytest

import samples as S
from reelhouse.operators.parts import in_parts
from reelhouse.plans.analytics import unknown_references


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(name, before)


def test_parts_are_not_merged(spark, large_tables):
    assert in_parts(spark.range(100), "id").rdd.getNumPartitions() == large_tables


def test_unknown_references_count_before_they_look_up(spark, large_tables):
    # Video 77 is missing and popular; a join on the video would bring all its events to one task.
    raw = S.raw_events(spark, [S._plain(n % 5, 77, "like", n) for n in range(50)]
                       + [S._plain(1, 77, "like", 1), S._plain(None, None, "like", 1)])
    users = S.users(spark).limit(0)
    known = users.unionByName(spark.createDataFrame([(n,) for n in (0, 1, 2, None)], "id long"),
                              allowMissingColumns=True)
    found = unknown_references(raw, known, users, S.videos(spark).limit(0))
    assert {tuple(r) for r in found.collect()} == {("unknown_user", 20), ("unknown_video", 50)}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    nothing = unknown_references(raw.limit(0), users, users, S.videos(spark).limit(0))
    assert {tuple(r) for r in nothing.collect()} == {("unknown_user", 0), ("unknown_video", 0)}
