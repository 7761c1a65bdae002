"""The command-line runner."""

from __future__ import annotations

from reelhouse.__main__ import main


def test_a_job_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "likes")
    assert main(["likes_per_bucket", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["bucket", "likes"]
