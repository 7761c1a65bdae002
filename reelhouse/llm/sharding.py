"""Shards of near-equal bytes whose documents resemble each other, cut by a K-d tree.

The tree splits the corpus at weighted medians, each time along the metadata dimension that is
widest within the node, until every leaf holds its share of the bytes.  All medians of one
level are found together from histograms, so the number of jobs grows with the depth of the
tree and not with the number of shards.  The tree is built over cells, sums of documents with
like metadata, so that only they and not the documents are read again at every level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

BINS = 4096
ROWS_PER_BUCKET = 100_000
#: A cell holds about this part of a shard's bytes at most, which bounds how uneven shards are.
CELLS_PER_SHARD = 256


def nulls_first(column: Column) -> Column:
    """Strings in the same order as ``column``, with a string before all others for null."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def with_ranks(items: DataFrame, name: str) -> DataFrame:
    """``items`` with the strings of column ``name`` replaced by their places in sorted order.

    Equal strings share a place.  Each task sorts a range of the different strings and begins
    where the ranges before it end.
    """
    values = written(items.select(name).distinct(), "rank-values")
    parts = written(values.repartitionByRange(values.count() // ROWS_PER_BUCKET + 1, name)
                    .withColumn("__part", F.spark_partition_id()), "rank-parts")
    ends = F.sum("count").over(Window.orderBy("__part"))
    starts = parts.groupBy("__part").count().select("__part", (ends - F.col("count")).alias("__start"))
    within = F.row_number().over(Window.partitionBy("__part").orderBy(name))
    ranks = parts.withColumn("__row", within).join(starts, "__part").select(
        name, (F.col("__start") + F.col("__row")).cast("double").alias("__rank"))
    return items.join(ranks, name).withColumn(name, F.col("__rank")).drop("__rank")


def kd_leaves(items: DataFrame, dimensions: list[str], leaves: int) -> DataFrame:
    """``items`` (key, weight, dimensions as doubles) as key and leaf, leaves 0 to ``leaves`` - 1.

    A node with n leaves to fill is cut where n // 2 of them are full.  Rows with equal values
    in the cut dimension are separated by a hash of their key, so one value that holds most of
    the corpus is divided like any other.  An item is never divided.
    """
    spread = items.agg(*[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).first()
    nodes = items.select("*", F.lit(0).alias("node"), F.lit(leaves).alias("share"),
                         (F.xxhash64("key", F.lit("order")) / 2.0 ** 64 + 0.5).alias("tie"))
    for level in range((leaves - 1).bit_length()):
        widths = [F.struct(((F.max(d) - F.min(d)) / (spread[d] or 1.0)).alias("width"),
                           F.lit(i).alias("dimension"), F.min(d).alias("low"),
                           F.max(d).alias("high")) for i, d in enumerate(dimensions)]
        boxes = (nodes.where("share > 1").groupBy("node")
                 .agg(F.max("share").alias("share"), F.sum("weight").alias("total"),
                      F.array_max(F.array(*widths)).alias("widest"))
                 .select("node", (F.col("total") * F.floor(F.col("share") / 2)
                                  / F.col("share")).alias("goal"), "widest.*"))
        boxes = written(boxes, "kd-boxes")
        value = F.element_at(F.array(*dimensions), F.col("dimension") + 1)
        placed = nodes.join(boxes, "node", "left").withColumn("bin", F.coalesce(F.floor(
            (value - F.col("low")) / F.nullif(F.col("high") - F.col("low"), F.lit(0.0)) * BINS)
            .cast("int"), F.lit(0)))
        counts = (placed.where("share > 1").groupBy("node", "goal", "bin")
                  .agg(F.sum("weight").alias("weight")))
        # The bin in which the median lies; the rows of that bin are told apart by their tie.
        running = F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
        cut = (counts.withColumn("before", running - F.col("weight"))
               .where("before <= goal").groupBy("node")
               .agg(F.max("bin").alias("cut_bin"), F.max_by("before", "bin").alias("before")))
        cut = written(cut, "kd-bins")
        fine = (placed.join(cut, "node").where("bin = cut_bin")
                .groupBy("node", "goal", "cut_bin", "before",
                         F.floor(F.col("tie") * BINS * 16).cast("int").alias("tie_bin"))
                .agg(F.sum("weight").alias("weight")))
        running = F.sum("weight").over(Window.partitionBy("node").orderBy("tie_bin"))
        ties = (fine.withColumn("middle", F.col("before") + running - F.col("weight") / 2)
                .groupBy("node", "cut_bin")
                .agg(F.coalesce(F.max(F.when(F.col("middle") < F.col("goal"),
                                             F.col("tie_bin"))), F.lit(-1)).alias("cut_tie")))
        ties = written(ties, "kd-cuts")
        left = (F.col("bin") < F.col("cut_bin")) | (
            (F.col("bin") == F.col("cut_bin"))
            & (F.floor(F.col("tie") * BINS * 16) <= F.col("cut_tie")))
        half = F.floor(F.col("share") / 2).cast("int")
        whole = F.col("share") == 1
        # A node is named by its first leaf.
        nodes = written(placed.join(ties, "node", "left").select(
            *items.columns, "tie",
            F.when(whole | left, F.col("node")).otherwise(F.col("node") + half).alias("node"),
            F.when(whole, 1).when(left, half).otherwise(F.col("share") - half).alias("share")),
            f"kd-level-{level}")
    return nodes.select("key", F.col("node").alias("leaf"))


def numbered(df: DataFrame, group: str, key: Column, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, as column ``name``.

    Rows are dealt into buckets by ``key`` and numbered within them; each bucket starts where
    the one before it ends.  So no task sorts a whole group.  ``df`` should be a stored table,
    because it is read twice.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.withColumns({"__key": key, "__bucket": F.pmod(key, F.lit(buckets))})
    ends = F.sum("count").over(Window.partitionBy(group).orderBy("__bucket"))
    starts = (dealt.groupBy(group, "__bucket").count()
              .select(group, "__bucket", (ends - F.col("count")).alias("__start")))
    within = F.row_number().over(Window.partitionBy(group, "__bucket").orderBy("__key"))
    return (dealt.withColumn("__row", within).join(starts, [group, "__bucket"])
            .withColumn(name, F.col("__start") + F.col("__row") - 1)
            .drop("__key", "__bucket", "__start", "__row"))


def text_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 and an 8-byte length."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def with_cells(items: DataFrame, dimensions: list[str], most: float) -> DataFrame:
    """``items`` with the column cell, equal for some that agree in all ``dimensions``.

    Where items that agree weigh more than ``most`` together, a hash of their keys deals them
    into as many cells as they need.
    """
    parts = written(items.groupBy(*dimensions).agg(
        F.ceil(F.sum("weight") / most).alias("parts")), "shard-groups")
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.col("parts"))
    return items.join(parts, dimensions).select("*", F.xxhash64(*dimensions, part).alias("cell"))


def _text_group() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def text_shards(docs: DataFrame, shards: int | None, target_bytes: int | None) -> DataFrame:
    """The shard of every text, which is named by its hash: __group and shard."""
    size = text_size(F.col("text"))
    dimensions = ["length", "source", "lang"]
    items = written(docs.select(
        _text_group().alias("key"), size.alias("weight"),
        F.round(F.log2(size.cast("double")) * 4).alias("length"),
        nulls_first(F.col("source")).alias("source"), nulls_first(F.col("lang")).alias("lang"))
        .groupBy("key").agg(F.sum("weight").alias("weight"),
                            *[F.min(d).alias(d) for d in dimensions]), "shard-items")
    total = items.agg(F.sum("weight")).first()[0] or 0
    if shards is None:
        shards = max(1, -(-total // target_bytes))
    items = written(with_cells(items, dimensions, max(1.0, total / shards / CELLS_PER_SHARD)),
                    "shard-cell-items")
    cells = written(items.groupBy(F.col("cell").alias("key")).agg(
        F.sum("weight").alias("weight"), *[F.min(d).alias(d) for d in dimensions]), "shard-cells")
    for name in ("source", "lang"):
        cells = with_ranks(cells, name)
    cells = written(cells, "shard-ranked-cells")
    leaves = kd_leaves(cells, dimensions, shards).withColumnRenamed("key", "cell")
    return items.join(leaves, "cell").select(F.col("key").alias("__group"),
                                             F.col("leaf").alias("shard"))


def shard_documents(docs: DataFrame, shards: int | None = None,
                    target_bytes: int | None = None) -> DataFrame:
    """``docs`` with the column shard, from 0.

    Give the number of ``shards``, or ``target_bytes`` and as many shards are made as the
    corpus needs.  The dimensions are text length, source and language.  Documents with equal
    text share a shard, so that copies never straddle, say, training and validation shards;
    null text counts as empty.  An input column named shard is replaced.  An empty table gives
    an empty table.
    """
    return (docs.drop("shard").withColumn("__group", _text_group())
            .join(text_shards(docs, shards, target_bytes), "__group").drop("__group"))


def shard_index(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    slot is the document's place in its shard.  law names what the layout keeps equal: the
    bytes of the shards.  grown_shard is null, because one shard more moves every cut.
    """
    rows = docs.select("doc_id", text_size(F.col("text")).alias("size"),
                       F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                       _text_group().alias("__group"))
    placed = written(rows.join(text_shards(docs, shards, None), "__group").drop("__group"),
                     "shard-index")
    return (numbered(placed, "shard", F.xxhash64("doc_id", "text_crc32", "size"), "slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
