"""From delivered files to the warehouse: stage, set unreadable lines aside, update, archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.json_lines import parse_object
from reelhouse.functions.lines import file_kind, quoted_field_count, strip_cr
from reelhouse.functions.rules import rule_integral
from reelhouse.functions.scalars import integer_text
from reelhouse.operators.tables import null_safe_match
from reelhouse.plans.history import scd2_apply
from reelhouse.plans.warehouse import video_dimension_rows
from reelhouse.schemas import DIM_VIDEO_COLUMNS, USER_COLUMNS, VIDEO_COLUMNS
from reelhouse.sources.files import read_numbered_lines
from reelhouse.sources.landing import (
    USER_HEADER, USER_STRING_DDL, StagingGateError, archive_files, read_event_jsonl_declared,
    read_user_csv_declared, relative_file,
)
from reelhouse.sources.tables import read_table
from reelhouse.sources.versions import latest_version, read_all_versions, read_version, write_version

KINDS = ("users", "videos", "events")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Delivered lines (file, line_no, line) that no reader can use, with the first reason.

    ``header``: any line of a users file whose first line is not the expected header.
    ``fields``: a line of another length than its header.  ``id``: a user id that is no 64-bit
    integer.  ``json``: a line of an events file that is not exactly one JSON object.  Blank lines
    are left out, a line that holds newlines counts as several, and repeats are kept.
    """
    parts = (lines.where(file_kind() != "")
             .select("file", "line_no", F.posexplode(F.split("line", "\n")).alias("part", "line"))
             .select("file", "line_no", strip_cr().alias("line"), file_kind().alias("kind"),
                     ((F.col("line_no") == 1) & (F.col("part") == 0)).alias("first")))
    foreign = (parts.where((F.col("kind") == "users") & F.col("first")
                           & (F.col("line") != USER_HEADER))
               .select("file", F.lit(True).alias("foreign")).distinct())
    user_id = F.from_csv("line", USER_STRING_DDL)["id"]
    users = (F.when(F.col("foreign"), "header").when(F.col("first"), None)
             .when(quoted_field_count(F.col("line")) != len(USER_COLUMNS), "fields")
             .when(user_id.isNotNull() & integer_text(user_id).isNull(), "id"))
    videos = F.when(~F.col("first") & (F.size(F.split("line", ",")) != len(VIDEO_COLUMNS)), "fields")
    events = F.when(parse_object(F.col("line")).isNull(), "json")
    reason = (F.when(F.col("kind") == "users", users).when(F.col("kind") == "videos", videos)
              .otherwise(events))
    return (parts.where(F.col("line").rlike(r"\S")).join(foreign, "file", "left")
            .select("file", "line_no", "line", reason.alias("reason")).where("reason is not null"))


def whole_number(text: Column) -> Column:
    """'12' or '12.0' as a 64-bit integer, anything else as NULL."""
    return F.when(rule_integral(text), text.try_cast("decimal(38,9)").try_cast("long"))


def video_rows(lines: DataFrame) -> DataFrame:
    """Rows of delivered video files: the lines after each header that have six fields."""
    fields = F.split(strip_cr(), ",")
    rows = (lines.where((file_kind() == "videos") & (F.col("line_no") > 1))
            .select("file", fields.alias("f")).where(F.size("f") == len(VIDEO_COLUMNS))
            .select("file", *[F.nullif(F.col("f")[i], F.lit("")).alias(c)
                              for i, c in enumerate(VIDEO_COLUMNS)]))
    return rows.withColumns({c: whole_number(F.col(c)) for c in ("id", "private")})


def _gate(**staged: DataFrame) -> None:
    empty = [name for name, table in staged.items() if table.isEmpty()]
    if empty:
        raise StagingGateError(f"empty staging load: {', '.join(empty)}")


def landing_to_warehouse(dim_users: DataFrame, landing: str, warehouse: str, archive: str,
                         load: int, loaded_at: int, base: str | None = None) -> DataFrame:
    """Take all files of the ``landing`` folder into the ``warehouse``; return its videos.

    Steps: stage users, videos and events; set unreadable lines aside; stop with
    ``StagingGateError`` if there are no users or no videos; update the user history; add the
    videos that are new, with the keys of their creators; move the files to ``archive``.

    ``load`` numbers the delivery.  Every step stores its result under this number once it is
    complete, so calling the job again after a failure goes on behind the last complete step.
    Delivering the same files again, as another load, changes neither dimension.  The k-th users
    file by name holds the profiles as of epoch second ``loaded_at`` + k.  ``dim_users`` is the
    history to start from when the warehouse has none.
    """
    spark = dim_users.sparkSession

    def step(name: str, rows: DataFrame) -> DataFrame:
        return write_version(rows, f"{warehouse}/{name}", load)

    lines = read_numbered_lines(spark, [f"{landing}/{kind}" for kind in KINDS]).select(
        relative_file("file", base).alias("file"), "line_no", "line")
    files = step("staging/files", lines.select("file").distinct())
    lines = lines.join(files, "file", "left_semi")  # later arrivals wait for the next load
    users = step("staging/users", read_user_csv_declared(spark, f"{landing}/users", base)[0]
                 .join(files, "file", "left_semi"))
    videos = step("staging/videos", video_rows(lines))
    step("staging/events", read_event_jsonl_declared(spark, f"{landing}/events", base)[0]
         .join(files, "file", "left_semi"))
    step("staging/unreadable", unreadable_lines(lines))
    _gate(users=users, videos=videos)

    place = F.row_number().over(Window.orderBy("file"))  # one row per file
    moments = files.where(file_kind() == "users").select("file", (place + loaded_at)
                                                         .cast("long").alias("timestamp"))
    last = latest_version(spark, f"{warehouse}/dim_users", before=load)
    stored = dim_users if last is None else read_version(spark, f"{warehouse}/dim_users", last)
    users_now = step("dim_users", scd2_apply(stored, users.join(moments, "file")))

    rows = video_dimension_rows(videos, users_now)
    if latest_version(spark, f"{warehouse}/dim_videos", before=load) is not None:
        known = read_all_versions(spark, f"{warehouse}/dim_videos")
        rows = rows.join(known, null_safe_match(rows, known, DIM_VIDEO_COLUMNS), "left_anti")
    step("dim_videos", rows)
    archive_files(spark, landing, files, archive, base)
    return read_all_versions(spark, f"{warehouse}/dim_videos")


def run_unreadable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unreadable_lines(read_table(spark, tables_dir, "landing_lines"))
