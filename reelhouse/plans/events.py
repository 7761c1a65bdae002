"""Event validation: the standard type check over stored events, the strict line-level
check of delivered JSON Lines files, and the line shape report.

Line-level jobs take a lines DataFrame ``(file, line_no, line)`` — the landing area as
stored, or files read with ``reelhouse.sources.files.read_numbered_lines`` — so the same
code serves batch loads and file streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.json_lines import (
    event_struct, events_array, has_key, is_object, parse_object,
)
from reelhouse.functions.rules import rule_event_type
from reelhouse.operators.events import flatten_envelopes
from reelhouse.functions.lines import file_kind, strip_cr
from reelhouse.schemas import EVENT_COLUMNS
from reelhouse.session import new_path
from reelhouse.sources.tables import read_table
from reelhouse.sources.versions import write_version

LINE_EVENT_COLUMNS = ["file", "line_no", "child_no"] + EVENT_COLUMNS


def validate_events_standard(raw: DataFrame) -> DataFrame:
    """Flattened events whose type is one of the five known types; repeats stay."""
    return flatten_envelopes(raw).where(F.coalesce(rule_event_type("event"), F.lit(False)))


def event_lines(lines: DataFrame) -> DataFrame:
    """Lines of event files, one trailing carriage return removed."""
    return lines.where(file_kind() == "events") \
        .select("file", "line_no", strip_cr().alias("line"))


def event_line_shapes(lines: DataFrame) -> DataFrame:
    """Per event line: a single JSON object?  With an ``events`` key?  How many children?"""
    parsed = event_lines(lines).withColumn("v", parse_object(F.col("line")))
    obj = parsed["v"].isNotNull()
    children = events_array(F.col("v"))
    return parsed.select(
        "file", "line_no", obj.alias("is_object"),
        (obj & F.coalesce(has_key(F.col("v"), "events"), F.lit(False))).alias("has_events"),
        F.when(obj, F.size(children)).cast("int").alias("children"))


def line_events(lines: DataFrame) -> DataFrame:
    """Every candidate event of every event line, with its validity.

    A line that is not one JSON object gives one invalid row (child_no 0).  An object whose
    ``events`` key holds an array gives one row per element (child_no 1, 2, …; an empty array
    gives none); any other object is itself the event (child_no 0).  A child that is not an
    object is invalid.  Valid events have JSON-integer ids and time and a known type.
    """
    parsed = event_lines(lines).withColumn("v", parse_object(F.col("line")))
    children = events_array(F.col("v"))
    own = F.array(F.struct(F.lit(0).alias("child_no"), F.col("v").alias("e")))
    nested = F.transform(children, lambda e, i: F.struct((i + 1).alias("child_no"),
                                                         e.alias("e")))
    items = F.when(F.col("v").isNull(), own).when(children.isNotNull(), nested).otherwise(own)
    exploded = parsed.select("file", "line_no", F.inline(items))
    ev = F.when(is_object(F.col("e")), event_struct(F.col("e")))
    typed = exploded.select("file", "line_no", F.col("child_no").cast("int"), ev.alias("ev"))
    valid = F.col("ev").isNotNull() & F.col("ev.user_id").isNotNull() \
        & F.col("ev.video_id").isNotNull() & F.col("ev.timestamp").isNotNull() \
        & F.coalesce(rule_event_type(F.col("ev.event")), F.lit(False))
    return typed.select("file", "line_no", "child_no",
                        *[F.col(f"ev.{c}").alias(c) for c in EVENT_COLUMNS],
                        valid.alias("valid"))


def validate_event_lines_strict(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events and the rejected lines or children, both keyed by file and line_no."""
    checked = line_events(lines)
    valid = checked.where("valid").select(*LINE_EVENT_COLUMNS)
    rejected = checked.where(~F.col("valid")).select("file", "line_no", "child_no")
    return valid, rejected


def run_validate_events_standard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events written as Parquet as the new version of the output table (replacing the
    earlier output for readers), and read back."""
    out = new_path(spark, "events-valid")
    return write_version(validate_events_standard(read_table(spark, tables_dir, "video_events")),
                         out)


def write_checked_lines(checked: DataFrame, path: str) -> DataFrame:
    """Write checked events once, partitioned by ``outcome`` ('valid' / 'rejected'), and
    return the valid events read back (partition pruning reads only their files).

    Rejected rows keep file, line_no and child_no for the quarantine."""
    outcome = F.when(F.col("valid"), "valid").otherwise("rejected").alias("outcome")
    checked.select(*LINE_EVENT_COLUMNS, outcome).write.mode("errorifexists") \
        .partitionBy("outcome").parquet(path)
    return checked.sparkSession.read.parquet(path).where(F.col("outcome") == "valid") \
        .select(*LINE_EVENT_COLUMNS)


def run_event_line_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_line_shapes(read_table(spark, tables_dir, "landing_lines"))


def run_validate_event_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "landing_lines")
    return write_checked_lines(line_events(lines), new_path(spark, "event-lines"))
