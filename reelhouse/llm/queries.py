"""Corpus jobs over stored tables: each takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (bwt_dedup, decontamination, exact_dedup, filter_audit, html_tree,
                           line_dedup, mixing, sharding, simhash_dedup, toxicity, url_filter, warc)
from reelhouse.session import new_path, table_path
from reelhouse.sources.tables import read_table

SHARDS = 24
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"),
             ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "net", "/fr/")]


def shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document."""
    return sharding.shard_index(read_table(spark, tables_dir, "documents"), SHARDS)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = html_tree.extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and closeness of the match."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays for each text, from a stream with fresh state."""
    return exact_dedup.exact_duplicates(spark, table_path(tables_dir, "documents"),
                                        new_path(spark, "exact-dedup"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    docs = line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "text", "removed_lines")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model trained on those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", toxicity.held_out().alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the mix of sources."""
    return mixing.mixture(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or else by its likeness to judged ones."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC files and return what the files hold."""
    folder = new_path(spark, "warc")
    manifest = warc.write_warc(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(manifest, folder).drop("url", "html")


def filter_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(filter_audit.failure_masks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))


def bytes_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier bytes, and a digest of what is left."""
    docs = bwt_dedup.drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    length = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.select("doc_id", length.alias("n_bytes"),
                       (length - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
