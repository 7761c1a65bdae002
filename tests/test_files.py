"""File readers and file streams over small files the tests write themselves.

All names, addresses and values in these files are made up for the tests.
"""

from __future__ import annotations

import os
import time
from reelhouse.sources.files import read_numbered_lines

HEADER = "id,fname,lname,email,country,subscription,categories"


def _write(path, lines, crlf=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


def test_numbered_lines_round_trip(spark, tmp_path):
    lines = ["first", "", "third, with comma", "  spaced  ", "last"]
    _write(str(tmp_path / "a.txt"), lines)
    _write(str(tmp_path / "b.txt"), ["only"], crlf=True)
    got = sorted((os.path.basename(r.file), r.line_no, r.line)
                 for r in read_numbered_lines(spark, str(tmp_path)).collect())
    want = sorted([("a.txt", i + 1, l) for i, l in enumerate(lines)] + [("b.txt", 1, "only\r")])
    assert got == want


def _arrive(path, lines, stamp):
    _write(path, lines)
    os.utime(path, (stamp, stamp))


def test_numbered_lines_across_many_splits(spark, tmp_path):
    import random
    rng = random.Random(7)
    want = []
    for k in range(4):
        lines = [("x" * rng.randint(0, 90)) + ("\r" if rng.random() < 0.2 else "")
                 for _ in range(rng.randint(1, 300))]
        _write(str(tmp_path / f"f{k}.txt"), lines)
        want += [(f"f{k}.txt", i + 1, line) for i, line in enumerate(lines)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        got = sorted((os.path.basename(r.file), r.line_no, r.line)
                     for r in read_numbered_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(want)
