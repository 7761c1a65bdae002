"""Line-level event jobs against a brute-force Python reading of the same lines."""

from __future__ import annotations

import collections
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from reelhouse.functions.json_lines import parse_object
from reelhouse.plans import events as E

from compare import multiset

TYPES = {"created", "like", "commented", "add_tags", "remove_tags"}


def _lines(tables):
    con = duckdb.connect()
    rows = con.execute("SELECT file, line_no, line FROM "
                       f"read_parquet('{tables}/landing_lines.parquet')").fetchall()
    return [(f, n, l[:-1] if l.endswith("\r") else l) for f, n, l in rows
            if re.search(r"(^|/)events/[^/]*$", f)]


def _obj(text):
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _int(v):
    return v if type(v) is int and -2**63 <= v < 2**63 else None


def _str(v):
    return v if isinstance(v, str) else None


def _tags(v):
    if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
        return tuple(v)
    return None


def brute_shapes(tables):
    out = []
    for f, n, l in _lines(tables):
        o = _obj(l)
        has = o is not None and "events" in o
        children = len(o["events"]) if o is not None and isinstance(o.get("events"), list) else None
        out.append((f, n, o is not None, has, children))
    return collections.Counter(out)


def brute_strict(tables):
    out = []
    for f, n, l in _lines(tables):
        o = _obj(l)
        if o is None:
            continue
        items = list(enumerate(o["events"], 1)) if isinstance(o.get("events"), list) else [(0, o)]
        for i, e in items:
            if not isinstance(e, dict):
                continue
            row = (f, n, i, _int(e.get("user_id")), _int(e.get("video_id")), _str(e.get("event")),
                   _int(e.get("timestamp")), _tags(e.get("tags")), _str(e.get("comment")))
            if None not in (row[3], row[4], row[6]) and row[5] in TYPES:
                out.append(row)
    return collections.Counter(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_shapes_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    assert multiset(E.run_event_line_shapes(spark, tables).collect()) == brute_shapes(tables)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_strict_lines_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    got = multiset(E.run_validate_event_lines_strict(spark, tables).collect())
    want = brute_strict(tables)
    assert got == want, (list((want - got).items())[:3], list((got - want).items())[:3])


def test_only_lines_of_one_object_are_events(spark):
    lines = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, '{"a":1}] }': False,
             '{"a":1}],{"b":2}': False, '{"a":1}] junk {"x":1}': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, '{"a":1}}': False, '{"a":1},"b":{"c":2}': False,
             '{"a":1}} junk {"x":1}': False, "[1]": False, "5": False, "": False, '{"a"': False}
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    got = rows.select("line", parse_object(F.col("line")).isNotNull()).collect()
    assert dict(map(tuple, got)) == lines


@pytest.mark.parametrize("name", ["event_line_shapes", "validate_event_lines_strict"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_jobs_match_duckdb_json(spark, request, which, name):
    from reelhouse.plans import equivalent_sql as Q
    from compare import assert_same_rows, duck
    tables = request.getfixturevalue(which)
    job = getattr(E, f"run_{name}")
    assert_same_rows(job(spark, tables), duck(tables), getattr(Q, name))
