"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.storage import written


def _contracted(links: DataFrame, keep_root: bool) -> DataFrame:
    """Every neighbour b of a node a linked to the smallest node around a instead."""
    least = written(links.groupBy("a").agg(F.min("b").alias("least"))
                    .select("a", F.least("a", "least").alias("least")), "least-neighbours")
    joined = links.join(least, "a")
    if keep_root:  # a itself has only smaller neighbours here and follows its least one
        moved = joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return moved.union(least.select("a", F.col("least").alias("b"))).distinct()
    return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``links`` (a, b) as node and root, the smallest node of its component.

    Alternates two contractions, both plain joins on a written table: links of each node to its
    larger neighbours move to its smallest neighbour, then those to its smaller ones do.  The
    graph becomes a star around each root after a number of steps that grows with the
    logarithm of its size.  Nodes without links are not returned.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    mark = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    before = links.agg(*mark).first()
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = written(_contracted(both, keep_root=False), "large-stars")
        links = written(_contracted(stars, keep_root=True), "small-stars")
        after = links.agg(*mark).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
