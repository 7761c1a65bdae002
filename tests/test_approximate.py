"""Approximate reports against exact values computed by DuckDB."""

from __future__ import annotations

import math

from reelhouse.plans import analytics as A
from reelhouse.plans import equivalent_sql as Q

from compare import duck

_EXACT_LIKERS = "WITH " + Q._EV + """
SELECT video_id, count(DISTINCT user_id) FROM ev
WHERE event = 'like' AND user_id IS NOT NULL AND video_id IS NOT NULL GROUP BY video_id"""

_DELAYS = "WITH " + Q._LIKES_WO.replace("SELECT l.user_id, l.video_id FROM ev l",
                                        'SELECT l.user_id, l.video_id, l."timestamp" FROM ev l') \
    + """
SELECT l.video_id, list(l."timestamp" - c.c ORDER BY l."timestamp" - c.c)
FROM likes_wo l JOIN (SELECT video_id, min("timestamp") AS c FROM ev
                      WHERE event = 'created' AND video_id IS NOT NULL
                        AND "timestamp" IS NOT NULL GROUP BY video_id) c
  ON l.video_id = c.video_id
WHERE l."timestamp" IS NOT NULL
GROUP BY l.video_id"""


def test_distinct_likers_within_tolerance(spark, sf001):
    exact = dict(duck(sf001).execute(_EXACT_LIKERS).fetchall())
    got = dict(A.run_approx_distinct_likers(spark, sf001).collect())
    assert set(got) == set(exact)
    ok = sum(abs(got[v] - n) <= 0.05 * n + 1 for v, n in exact.items())
    assert ok >= 0.95 * len(exact) and min(got.values()) >= 1


def test_delay_quantiles_rank_within_tolerance(spark, sf001):
    exact = dict(duck(sf001).execute(_DELAYS).fetchall())
    got = {r.video_id: r for r in A.run_approx_like_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(exact)
    for video, delays in exact.items():
        row = got[video]
        n = len(delays)
        assert row.likes == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
