"""The interest-to-like model: exact examples, and held-out accuracy where interests decide."""

from __future__ import annotations

import samples as S
from reelhouse.plans import equivalent_sql as Q
from reelhouse.plans import model as M

from compare import duck

_PAIRS = "WITH " + Q._EV + """
SELECT count(*), avg(liked::DOUBLE) FROM (
    SELECT user_id, video_id, bool_or(event = 'like') AS liked FROM ev
    WHERE event IN ('like', 'commented') AND user_id IS NOT NULL AND video_id IS NOT NULL
    GROUP BY user_id, video_id)"""


def test_examples_are_the_distinct_interactions(spark, sf001):
    from reelhouse.sources.tables import read_table
    ex = M.interaction_examples(read_table(spark, sf001, "video_events"),
                                read_table(spark, sf001, "users"),
                                read_table(spark, sf001, "user_deltas"))
    n, rate = duck(sf001).execute(_PAIRS).fetchall()[0]
    got = ex.agg({"label": "avg", "*": "count"}).collect()[0]
    assert got["count(1)"] == n and abs(got["avg(label)"] - rate) < 1e-9


def test_held_out_users_are_predicted_when_interests_decide(spark):
    # Made-up site: every user likes the videos tagged with their interest and only comments
    # on the others, so a useful model must rank held-out likes first.
    topics = ["cats", "cars", "food", "golf"]
    users, raw = [], []
    for v in range(40):
        raw.append(S._plain(1000 + v, v, "created", 1, [topics[v % 4]]))
    for u in range(200):
        interest = topics[u % 4]
        users.append(S._user(u, "US", "1", interest))
        for v in range(u % 7, 40, 7):
            kind = "like" if topics[v % 4] == interest else "commented"
            raw.append(S._plain(u, v, kind, 10 + v))
    figures = dict(M.interest_like_model(S.raw_events(spark, raw), S.users(spark, users),
                                         S.deltas(spark, [])).collect())
    assert figures["examples_held_out"] > 0
    assert figures["auc_held_out"] > 0.95 and figures["auc_baseline_held_out"] > 0.95
