"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage reads what the one before it has written, so a failed run can resume at its last
complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.decontamination import drop_contaminated
from reelhouse.llm.mixing import mix
from reelhouse.llm.sharding import shard_documents
from reelhouse.llm.simhash_dedup import drop_near_duplicates
from reelhouse.llm.storage import written
from reelhouse.llm.toxicity import drop_toxic
from reelhouse.sources.tables import read_table

SHARD_BYTES = 64 << 20


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, until each source has its share of the words."""
    return mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return shard_documents(docs, target_bytes=SHARD_BYTES)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_texts),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result has the column shard."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
