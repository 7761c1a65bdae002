"""Properties over generated small tables (hypothesis)."""

from __future__ import annotations

import collections

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.tables import upsert_by_key, upsert_in_order

import samples as S

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.one_of(st.none(), st.integers(0, 4))
small_text = st.sampled_from(["a", "b", None])
rows = st.tuples(ids, small_text)


def _users(spark, pairs):
    return spark.createDataFrame(
        [(i, n, "L", "e@example.com", "US", "1", c) for i, (n, c) in pairs],
        S.USER_DDL)


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


@SETTINGS
@given(base=st.lists(st.tuples(ids, st.tuples(small_text, small_text)), max_size=6),
       steps=st.lists(st.lists(st.tuples(ids, st.tuples(small_text, small_text)), max_size=4),
                      min_size=1, max_size=3))
def test_upsert_in_order_equals_step_by_step(spark, base, steps):
    current = _users(spark, base)
    for rows_ in steps:
        current = upsert_by_key(current, _users(spark, rows_), "id")
    tagged = [(i, n, "L", "e@example.com", "US", "1", c, f"d{k}")
              for k, rows_ in enumerate(steps) for i, (n, c) in rows_]
    deltas = spark.createDataFrame(tagged, S.USER_DDL + ", delivery STRING")
    at_once = upsert_in_order(_users(spark, base), deltas, "id", "delivery",
                              f"d{len(steps) - 1}")
    assert _bag(at_once) == _bag(current)


changes = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 6),
                             st.sampled_from(["x", "y"])), min_size=1, max_size=8)


def _changes(spark, rows_, batch):
    return S.changes(spark, [(i, "F", name, f"u{i}@example.com", "US", "1", "a",
                              100 * ts, batch) for i, ts, name in rows_])


def _pairwise_full_outer(left, right):
    """Row-pair full outer join on the first field, NULL matching NULL, keeping the right row."""
    out = []
    for r in right:
        matches = [lrow for lrow in left if lrow[0] == r[0]]
        out += [r] * max(len(matches), 1)
    right_keys = {r[0] for r in right}
    out += [lrow for lrow in left if lrow[0] not in right_keys]
    return collections.Counter(out)


@SETTINGS
@given(left=st.lists(st.tuples(ids, small_text), max_size=8),
       right=st.lists(st.tuples(ids, small_text), max_size=6))
def test_full_outer_prefer_right_equals_pairwise_join(spark, left, right):
    from reelhouse.operators.tables import full_outer_prefer_right
    ddl = "id BIGINT, v STRING"
    got = full_outer_prefer_right(spark.createDataFrame(left, ddl),
                                  spark.createDataFrame(right, ddl), "id")
    assert _bag(got) == _pairwise_full_outer(left, right)
