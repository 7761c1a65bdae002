"""Deliveries taken into the warehouse, on small files made up for the test."""

from __future__ import annotations

import collections
import csv
import json
import re
import shutil

import duckdb
import pytest

import samples as S
from compare import multiset
from reelhouse.plans.deliveries import landing_to_warehouse, run_unreadable_lines
from reelhouse.sources.versions import read_latest, versions

HEADER = "id,fname,lname,email,country,subscription,categories"
FILES = {
    "users/a.csv": [HEADER, "1,Ann,Lee,a@example.com,US,1,sport", "x,Bad,Id,b@example.com,US,1,art",
                    "2,Bo,Ray,b@example.com,DE,0,art\r"],
    "users/b.csv": [HEADER, "1,Ann,Lee,a@example.com,FR,1,sport", "3,short"],
    "users/c.csv": ["id,other", "4,Cy,Fox,c@example.com,US,1,art"],
    "videos/v.csv": ["id,name,url,creation_timestamp,creator_id,private",
                     "7.0,First,http://example.com/7,1700000000,1,0",
                     "8,Second,http://example.com/8,1700000000,9,1", "9,cut"],
    "events/e.jsonl": ['{"user_id":1}', '{"user_id":'],
}


@pytest.fixture
def area(tmp_path):
    for name, lines in FILES.items():
        file = tmp_path / "delivered" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines) + "\n", newline="")
    shutil.copytree(tmp_path / "delivered", tmp_path / "landing")
    return tmp_path


def _load(spark, area, load):
    dim = spark.createDataFrame([], S.DIM_DDL)
    return landing_to_warehouse(dim, f"{area}/landing", f"{area}/warehouse", f"{area}/archive{load}",
                                load, 1000, base=f"{area}/landing")


def test_files_reach_the_warehouse_once(spark, area):
    rows = _load(spark, area, 1).collect()
    users = read_latest(spark, f"{area}/warehouse/dim_users")
    keys = {r.key for r in users.where("id = 1").collect()}
    assert len(keys) == 2 and users.count() == 3  # Ann's profile of each file, and Bo's
    assert sorted((r.id, r.creator_key in keys) for r in rows) == [(7, True), (7, True), (8, False)]
    assert sorted(r.country for r in users.where("id = 1").collect()) == ["FR", "US"]
    aside = read_latest(spark, f"{area}/warehouse/staging/unreadable").collect()
    assert sorted((r.file, r.line_no, r.reason) for r in aside) == [
        ("events/e.jsonl", 2, "json"), ("users/a.csv", 3, "id"), ("users/b.csv", 3, "fields"),
        ("users/c.csv", 1, "header"), ("users/c.csv", 2, "header"), ("videos/v.csv", 4, "fields")]
    assert not [f for f in (area / "landing").rglob("*") if f.is_file() and f.suffix != ".crc"]

    # A repeated call finds every step done; the same files as a new load change nothing.
    assert multiset(_load(spark, area, 1).collect()) == multiset(rows)
    shutil.copytree(area / "delivered", area / "landing", dirs_exist_ok=True)
    assert multiset(_load(spark, area, 2).collect()) == multiset(rows)
    assert versions(spark, f"{area}/warehouse/dim_users") == [1, 2]
    assert multiset(read_latest(spark, f"{area}/warehouse/dim_users").collect()) == \
        multiset(users.collect())


def _reason(kind, line, first, foreign):
    if kind == "users":
        if foreign or first:
            return "header" if foreign else None
        (fields,) = csv.reader([line])
        if len(fields) != 7:
            return "fields"
        return None if re.fullmatch(r" *[+-]?\d+ *|", fields[0]) else "id"
    if kind == "videos":
        return None if first or line.count(",") == 5 else "fields"
    try:
        return None if isinstance(json.loads(line), dict) else "json"
    except ValueError:
        return "json"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_unreadable_lines_match_python(spark, request, which):
    tables = request.getfixturevalue(which)
    stored = duckdb.sql("SELECT file, line_no, line FROM "
                        f"'{tables}/landing_lines.parquet' ORDER BY ALL").fetchall()
    parts = [(f, n, i, part.removesuffix("\r")) for f, n, line in stored
             for i, part in enumerate(line.split("\n"))]
    foreign = {f for f, n, i, part in parts if (n, i) == (1, 0) and part != HEADER}
    want = collections.Counter()
    for f, n, i, part in parts:
        reason = _reason(f.split("/")[-2], part, (n, i) == (1, 0), f in foreign)
        if part.strip() and reason:
            want[f, n, part, reason] += 1
    got = multiset(run_unreadable_lines(spark, tables).collect())
    assert want and got == want, (list((want - got).items())[:3], list((got - want).items())[:3])
