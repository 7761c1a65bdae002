"""Event reports and interest affinity against independent DuckDB statements of each."""

from __future__ import annotations

import pytest

from reelhouse.plans import analytics as A
from reelhouse.plans import equivalent_sql as Q

from compare import assert_same_rows, duck

REPORTS = [
    ("flatten_envelopes", A.run_flatten_envelopes),
    ("event_types", A.run_event_types),
    ("likes_per_bucket", A.run_likes_per_bucket),
    ("first_likes", A.run_first_likes),
    ("likes_without_author", A.run_likes_without_author),
    ("video_tags_joined", A.run_video_tags_joined),
    ("video_tags_replay", A.run_video_tags_replay),
    ("category_affinity", A.run_category_affinity),
    ("category_affinity_exact", A.run_category_affinity_exact),
    ("category_affinity_replay", A.run_category_affinity_replay),
    ("top_liked_videos", A.run_top_liked_videos),
    ("orphan_likes", A.run_orphan_likes),
    ("unknown_references", A.run_unknown_references),
    ("event_duplicates", A.run_event_duplicates),
    ("tag_counts", A.run_tag_counts),
    ("creator_conflicts", A.run_creator_conflicts),
    ("daily_engagement", A.run_daily_engagement),
    ("creator_reach", A.run_creator_reach),
]


@pytest.mark.parametrize("name,job", REPORTS, ids=[r[0] for r in REPORTS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, job):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), getattr(Q, name))
