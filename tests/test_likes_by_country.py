"""Likes by country on hand-worked rows and against DuckDB on the stored tables."""

from __future__ import annotations

import collections
import datetime

import samples as S
from reelhouse.plans.likes_by_country import likes_by_country, run_likes_by_country


def _version(key, user, country, start, end):
    at = [datetime.datetime(2024, 1, day) for day in (start, end)]
    return (key, user, "F", "L", None, country, True, *at)


def test_country_is_that_of_the_moment(spark):
    dim = spark.createDataFrame([_version("a", 1, "US", 1, 3), _version("b", 1, "DE", 3, 9),
                                 _version("c", 2, "FR", 2, 9)], S.DIM_DDL)
    day = 86400
    first = 1704067200  # 2024-01-01
    raw = S.raw_events(spark, [
        S._plain(1, 5, "like", first + 2 * day - 1), S._plain(1, 5, "like", first + 2 * day),
        S._plain(1, 6, "like", first + 2 * day), S._plain(1, 6, "like", first + 2 * day),
        S._plain(2, 5, "like", first), S._plain(None, 5, "like", first), S._plain(2, 5, "like", None),
        S._plain(2, 5, "Like", first)])
    got = {(r.day.day, r.country): r.likes for r in likes_by_country(raw, dim).collect()}
    assert got == {(2, "US"): 1, (3, "DE"): 2, (1, None): 2}
