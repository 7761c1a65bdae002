"""Known results on the small sample tables, one edge case per semantic decision."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

import samples as S
from reelhouse.functions import rules as R
from reelhouse.operators.events import flatten_envelopes
from reelhouse.plans import analytics as A
from reelhouse.plans import events as E


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_flatten_gives_every_event(spark):
    flat = flatten_envelopes(S.raw_events(spark))
    counts = dict(rows(flat.groupBy("event").count()))
    assert flat.count() == 12
    assert counts == {"like": 7, "commented": 1, "created": 2, "add_tags": 1, "remove_tags": 1}
    assert E.validate_events_standard(S.raw_events(spark)).count() == 12


def test_likes_per_bucket(spark):
    got = dict(rows(A.likes_per_bucket(S.raw_events(spark))))
    assert got == {1699999: 1, 1700100: 2, 1700200: 2, 1700300: 1, 1700400: 1}


def test_negative_timestamp_bucket(spark):
    raw = S.raw_events(spark, [S._plain(1, 5, "like", -1)])
    assert rows(A.likes_per_bucket(raw)) == [(-1, 1)]


def test_video_tags_joined_and_replay(spark):
    joined = dict(rows(A.video_tags_joined(S.raw_events(spark))))
    assert joined == {501: "chess,strategy,", 502: "baking,gardens,jazz"}
    replay = {k: list(v) for k, v in rows(A.video_tags_replay(S.raw_events(spark)))}
    assert replay == {501: ["chess"], 502: ["baking", "gardens", "jazz"]}


def test_only_the_authors_like_is_removed(spark):
    got = rows(A.likes_without_author(S.raw_events(spark)))
    assert len(got) == 6 and (34, 502) not in got


def test_category_affinity_sample(spark):
    got = rows(A.category_affinity(S.raw_events(spark), S.users(spark), S.deltas(spark)),
               "user_id")
    assert got == [(32, 1, 1), (33, 2, 2), (35, 2, 0)]
    for options in ({"match": "exact"}, {"tags": "replay"}):
        assert rows(A.category_affinity(S.raw_events(spark), S.users(spark), S.deltas(spark),
                                        **options), "user_id") == got


def _affinity(spark, raw_rows, user_rows, **options):
    return rows(A.category_affinity(S.raw_events(spark, raw_rows), S.users(spark, user_rows),
                                    S.deltas(spark, []), **options), "user_id")


def test_substring_versus_exact_match(spark):
    raw = [S._plain(1, 10, "created", 5, ["cold"]), S._plain(2, 10, "like", 6)]
    user = [S._user(2, "US", "1", "old")]
    assert _affinity(spark, raw, user) == [(2, 1, 0)]
    assert _affinity(spark, raw, user, match="exact") == [(2, 0, 1)]


def test_repeated_tag_additions_multiply_only_when_joined(spark):
    raw = [S._plain(1, 10, "created", 5, ["a"]), S._plain(1, 10, "add_tags", 6, ["b"]),
           S._plain(1, 10, "add_tags", 7, ["c"]), S._plain(2, 10, "like", 8)]
    user = [S._user(2, "US", "1", "a")]
    assert _affinity(spark, raw, user) == [(2, 2, 0)]
    assert _affinity(spark, raw, user, tags="replay") == [(2, 1, 0)]


def test_null_categories_count_as_different(spark):
    raw = [S._plain(1, 10, "created", 5, ["a"]), S._plain(2, 10, "like", 8)]
    assert _affinity(spark, raw, [S._user(2, "US", "1", None)]) == [(2, 0, 1)]


def test_empty_token_matches_anything(spark):
    raw = [S._plain(1, 10, "created", 5, ["a"]), S._plain(2, 10, "like", 8)]
    assert _affinity(spark, raw, [S._user(2, "US", "1", "zzz;")]) == [(2, 1, 0)]


def test_author_like_is_dropped(spark):
    raw = [S._plain(1, 10, "created", 5, ["a"]), S._plain(1, 10, "like", 8),
           S._plain(None, 10, "like", 9)]
    assert rows(A.likes_without_author(S.raw_events(spark, raw))) == [(None, 10)]


def test_envelope_children_keep_tags_and_empty_envelope_is_nothing(spark):
    raw = [S._envelope(S._ev(1, 2, "add_tags", 3, ["x", "y"])), S._envelope(),
           (5, 6, "like", 7, None, None, None)]
    got = rows(flatten_envelopes(S.raw_events(spark, raw)), "user_id")
    assert got == [(1, 2, "add_tags", 3, ["x", "y"], None), (5, 6, "like", 7, None, None)]


def test_unknown_event_type_rejected(spark):
    raw = [S._plain(1, 2, "tags", 3), S._plain(1, 2, "Like", 3), S._plain(1, 2, "like", 3)]
    assert rows(E.validate_events_standard(S.raw_events(spark, raw))) == \
        [(1, 2, "like", 3, None, None)]


def test_email_modes(spark):
    # Made-up addresses for the rule checks.
    df = spark.createDataFrame([("see a@b.com now",), ("a@localhost",), ("a@b.com\n",),
                                ("é8@b.com",)], "email STRING")
    got = rows(df.select("email", R.email_search("email"), R.email_full("email"),
                         R.email_loose("email")))
    assert got == [("see a@b.com now", True, False, True), ("a@localhost", False, False, True),
                   ("a@b.com\n", True, False, True), ("é8@b.com", False, False, True)]


def test_country_codes_case_sensitive(spark):
    df = spark.createDataFrame([(c,) for c in ["BH", "B", "UK", "us", None]], "country STRING")
    got = dict(rows(R.with_country_flag(df, S.codes(spark))))
    assert got == {"BH": False, "B": True, "UK": True, "us": False, None: False}


def test_url_rules(spark):
    df = spark.createDataFrame([("httpx",), ("https://my-site.com",), ("HTTPS://a.com",),
                                ("https://www-site.com",)], "url STRING")
    got = rows(df.select("url", R.rule_url_prefix("url"), R.rule_url_pattern("url")))
    assert got == [("httpx", True, False), ("https://my-site.com", True, False),
                   ("HTTPS://a.com", False, False), ("https://www-site.com", True, True)]


def _epoch_history(dim, user_id):
    out = dim.where(F.col("id") == user_id).select(
        (F.col("effective_start") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        .cast("long").alias("s"),
        (F.col("effective_end") - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
        .cast("long").alias("e"), "key")
    return [(s, e) for s, e, _ in rows(out, "s")], [k for _, _, k in rows(out, "s")]


OPEN = 4133395800


def _change(i, ts, batch, lname="L"):
    return (i, "F", lname, f"u{i}@example.com", "US", "1", "a", ts, batch)


def test_strict_event_lines(spark):
    # Made-up delivered lines: one per JSON shape the strict check must handle.
    lines = [
        '{"user_id": 1, "video_id": 2, "event": "like", "timestamp": 3}',
        '{"user_id": "1", "video_id": 2, "event": "like", "timestamp": 3}',
        '{"user_id": 1.0, "video_id": 2, "event": "like", "timestamp": 3}',
        '{"user_id": true, "video_id": 2, "event": "like", "timestamp": 3}',
        '{"video_id": 2, "event": "like", "timestamp": 3}',
        '{"events": [{"user_id": 1, "video_id": 2, "event": "like", "timestamp": 3}, 5]}',
        '{"events": []}',
        '{"events": null, "user_id": 4, "video_id": 2, "event": "like", "timestamp": 3}\r',
        '{"user_id": 1, "vi',
        '',
    ]
    df = spark.createDataFrame([("landing/events/e.jsonl", i + 1, l) for i, l in enumerate(lines)],
                               "file STRING, line_no BIGINT, line STRING")
    valid, rejected = E.validate_event_lines_strict(df)
    assert sorted((r.line_no, r.child_no, r.user_id) for r in valid.collect()) == \
        [(1, 0, 1), (6, 1, 1), (8, 0, 4)]
    assert sorted((r.line_no, r.child_no) for r in rejected.collect()) == \
        [(2, 0), (3, 0), (4, 0), (5, 0), (6, 2), (9, 0), (10, 0)]
    shapes = {r.line_no: (r.is_object, r.has_events, r.children)
              for r in E.event_line_shapes(df).collect()}
    assert shapes[6] == (True, True, 2) and shapes[7] == (True, True, 0)
    assert shapes[8] == (True, True, None) and shapes[9] == (False, False, None)


def test_except_variants(spark):
    from reelhouse.operators.tables import except_distinct, except_keep_duplicates
    a = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y"), (3, "y")],
                              "k INT, v STRING")
    b = spark.createDataFrame([(1, None), (2, "z")], "k INT, v STRING")
    assert sorted(map(tuple, except_keep_duplicates(a, b).collect())) == \
        [(2, "x"), (3, "y"), (3, "y")]
    assert sorted(map(tuple, except_distinct(a, b).collect())) == [(2, "x"), (3, "y")]


def test_floor_bucket_is_exact_for_any_long(spark):
    from reelhouse.functions.scalars import floor_bucket
    values = [-1, 0, 999, 1000, 99999999999, 9223372036854775807, -9223372036854775808]
    df = spark.createDataFrame([(v,) for v in values], "t BIGINT")
    got = [r[0] for r in df.select(floor_bucket("t", 1000)).collect()]
    assert got == [v // 1000 for v in values]


def test_full_outer_repeats_past_one_chunk(spark):
    from reelhouse.operators import tables as T
    left = spark.range(T.REPEAT_CHUNK + 5).selectExpr("1L AS id", "id AS v")
    right = spark.createDataFrame([(1, 100), (1, 200)], "id BIGINT, v BIGINT")
    out = T.full_outer_prefer_right(left, right, "id")
    assert out.count() == 2 * (T.REPEAT_CHUNK + 5)
    assert sorted(r[0] for r in out.groupBy("v").count().select("count").collect()) == \
        [T.REPEAT_CHUNK + 5] * 2


def test_integer_text_takes_whole_values_only(spark):
    from reelhouse.functions.scalars import integer_text
    df = spark.createDataFrame([(" 12 ",), ("123\n",), ("12.0",), ("+7",)], "t STRING")
    assert [r[0] for r in df.select(integer_text("t")).collect()] == [12, None, None, 7]


def test_whole_numbers_are_told_exactly(spark):
    df = spark.createDataFrame([("12",), ("12.0",), ("12.0000000001",), ("x",)], "t STRING")
    assert [r[0] for r in df.select(R.flag(R.rule_integral("t"))).collect()] == \
        [True, True, False, False]


def test_extreme_epochs_give_null(spark):
    from reelhouse.functions.scalars import epoch_to_datetime, epoch_to_timestamp
    df = spark.createDataFrame([(-2 ** 63,), (2 ** 63 - 1,)], "t BIGINT")
    assert [tuple(r) for r in df.select(epoch_to_datetime("t"), epoch_to_timestamp("t")).collect()] \
        == [(None, None)] * 2


def test_a_line_is_one_json_object(spark):
    from reelhouse.functions.json_lines import parse_object
    # Made-up lines: two objects, trailing text, white space at the end.
    lines = ['{"a":1}{"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', '{"a":1}\t', "[1]", None]
    df = spark.createDataFrame([(x,) for x in lines], "t STRING")
    assert [r[0] for r in df.select(parse_object(F.col("t")).isNotNull()).collect()] == \
        [False, False, False, True, False, False]
