"""A popular key is joined in several tasks, with the same result as a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_in_parts


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they run on large tables: no broadcast, no merging of small partitions."""
    names = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("hot_rows", [100, 1000])
def test_only_hot_keys_fill_several_tasks(spark, shuffled_joins, how, hot_rows):
    rows = spark.range(500).select(F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 9).alias("k"),
                                   "id")
    lookup = spark.createDataFrame([(7, "a"), (7, "b"), (3, "c")], "k long, v string")
    joined = join_in_parts(rows, lookup, "k", by="id", how=how, hot_rows=hot_rows)
    got = joined.select("k", "id", "v")
    want = rows.join(lookup, "k", how).select("k", "id", "v")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    tasks = dict(map(tuple, joined.withColumn("task", F.spark_partition_id())
                     .groupBy("k").agg(F.count_distinct("task")).collect()))
    assert tasks[3] == 1 and (tasks[7] > 1) == (hot_rows == 100)
