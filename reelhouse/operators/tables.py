"""Whole-table changes expressed as new DataFrames: set operations, keyed upserts, and the
DELETE / UPDATE / MERGE effects a warehouse would apply in place.

Plain Parquet tables cannot be changed in place, so each operator returns the changed table
and callers write it to a new location.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Concatenate and drop exact copies (NULL equals NULL).  Not an upsert."""
    return a.unionByName(b).distinct()


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that do not occur in ``b``; NULLs compare equal."""
    return a.subtract(b)


def null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda x, y: x & y, [left[c].eqNullSafe(right[c]) for c in cols])


def except_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Drop every row of ``a`` that occurs in ``b``; the other rows keep their repeats."""
    keys = b.distinct()
    return a.join(keys, null_safe_match(a, keys, a.columns), "left_anti")


def upsert_by_key(base: DataFrame, delta: DataFrame, key: str = "id") -> DataFrame:
    """Whole-row upsert: each delta row replaces every base row with its key.

    The result is the distinct base rows whose key equals no delta key (a NULL key never
    matches, so such rows stay) followed by every delta row with its repeats; NULLs in the
    delta are kept, not coalesced.  Applying the same delta twice gives the same rows.
    """
    delta_keys = delta.select(key).where(F.col(key).isNotNull()).distinct()
    kept = base.join(delta_keys, key, "left_anti").distinct()
    return kept.unionByName(delta.select(*base.columns))


# Largest number of copies of one row generated from a single array.
REPEAT_CHUNK = 10000


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Each row as many times as its column ``copies`` says (at least once).

    Copies are generated in chunks of at most ``REPEAT_CHUNK`` so no row ever expands into one
    huge array.
    """
    chunked = df.withColumn("__chunk", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(copies) - 1) / REPEAT_CHUNK).cast("long"))))
    in_chunk = F.least(F.lit(REPEAT_CHUNK).cast("long"),
                       F.col(copies) - F.col("__chunk") * REPEAT_CHUNK)
    return chunked.select(
        *df.columns, F.explode(F.array_repeat(F.lit(1), in_chunk.cast("int"))).alias("__one")
    ).drop("__one")


def full_outer_prefer_right(left: DataFrame, right: DataFrame, key: str = "id") -> DataFrame:
    """Full outer join on ``key`` (NULL is a key value like any other) keeping the right row.

    Each pair of a left and a right row with one key gives the right row, so repeated keys
    multiply; a key on one side only gives that side's rows.  Instead of joining row to row,
    the left side is counted per key and each right row is repeated that many times, which
    keeps a hot key to one aggregated row on the build side.
    """
    counts = left.groupBy(key).agg(F.count(F.lit(1)).alias("__n")) \
        .withColumnRenamed(key, "__key")
    right_rows = right.join(counts, right[key].eqNullSafe(counts["__key"]), "left") \
        .withColumn("__copies", F.coalesce(F.col("__n"), F.lit(1)))
    repeated = repeat_rows(right_rows, "__copies").select(*right.columns)
    right_keys = right.select(F.col(key).alias("__key")).distinct()
    left_only = left.join(right_keys, left[key].eqNullSafe(right_keys["__key"]), "left_anti")
    return repeated.unionByName(left_only.select(*right.columns))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is TRUE; rows where it is NULL stay, as in SQL DELETE."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond: Column, values: dict[str, Column]) -> DataFrame:
    """Assign ``values`` on rows where ``cond`` is TRUE."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()})


def update_from(df: DataFrame, source: DataFrame, on: list[str], values: dict[str, str]
                ) -> DataFrame:
    """Assign columns from the matching ``source`` row, even when its value is NULL.

    ``values`` maps a target column to a source column.  The source must have at most one
    row per key; a second match would be ambiguous.
    """
    src = source.select(*on, *[F.col(s).alias(f"__src_{t}") for t, s in values.items()]) \
        .withColumn("__matched", F.lit(True))
    joined = df.join(src, on, "left")
    out = joined.withColumns({
        t: F.when(F.col("__matched"), F.col(f"__src_{t}")).otherwise(F.col(t)) for t in values})
    return out.select(*df.columns)


def merge_into(target: DataFrame, source: DataFrame, on: list[str], update: dict[str, str],
               insert_defaults: dict[str, Column] | None = None) -> DataFrame:
    """MERGE: matched target rows get ``update`` from the source; unmatched source rows
    (NULL keys included) are inserted; nothing is deleted."""
    updated = update_from(target, source.where(reduce(
        lambda x, y: x & y, [F.col(c).isNotNull() for c in on])), on, update)
    matched_keys = target.select(*on).distinct()
    inserts = source.join(matched_keys, on, "left_anti")
    if insert_defaults:
        inserts = inserts.withColumns(insert_defaults)
    return updated.unionByName(inserts.select(*target.columns))


def upsert_in_order(base: DataFrame, deltas: DataFrame, key: str, order: str,
                    last: str | int) -> DataFrame:
    """Apply several deltas, in ascending ``order``, as one plan.

    The result equals applying ``upsert_by_key`` once per ``order`` value in turn, where
    ``last`` is the final value of the sequence (a step whose rows were all filtered out still
    counts, because every step deduplicates the table):

    * an id of the last step takes that step's rows, repeats kept;
    * an id whose latest step came earlier takes that step's distinct rows;
    * untouched ids keep their distinct base rows;
    * NULL ids never match, so they accumulate: the distinct NULL-id rows of the base and of
      the earlier steps, plus the last step's NULL-id rows with repeats.

    One aggregate per id replaces one full-table rewrite per step.
    """
    cols = base.columns
    keyed = deltas.where(F.col(key).isNotNull())
    latest = keyed.groupBy(key).agg(F.max(order).alias("__latest"))
    at_last = keyed.where(F.col(order) == F.lit(last)).select(*cols)
    earlier = keyed.join(latest, key) \
        .where((F.col(order) == F.col("__latest")) & (F.col("__latest") != F.lit(last))) \
        .select(*cols).distinct()
    untouched = base.where(F.col(key).isNotNull()) \
        .join(latest.select(key), key, "left_anti").select(*cols).distinct()
    unkeyed = deltas.where(F.col(key).isNull())
    null_rows = base.where(F.col(key).isNull()).select(*cols) \
        .unionByName(unkeyed.where(F.col(order) != F.lit(last)).select(*cols)).distinct()
    null_last = unkeyed.where(F.col(order) == F.lit(last)).select(*cols)
    return at_last.unionByName(earlier).unionByName(untouched).unionByName(null_rows) \
        .unionByName(null_last)


def upsert_steps(base: DataFrame, deltas: DataFrame, steps: DataFrame, key: str, order: str
                 ) -> DataFrame:
    """The table before and after each of several deltas, with every row stored once per stay.

    The deltas are applied in ascending ``order`` as ``upsert_by_key`` would; ``steps`` holds every
    ``order`` value, also of deltas without rows.  ``since`` is the step that brought a row (NULL:
    it is in the base), ``until`` the step that took it away (NULL: none did) and ``copies`` how
    often it is there; ``table_after`` picks the rows of one step.  The result grows with the rows
    that the deltas bring, not with the size of the table times the number of steps.
    """
    cols = base.columns
    none = F.lit(None).cast(steps.schema[order].dataType)
    in_order = F.asc_nulls_first("since")
    rows = (base.withColumn("since", none)
            .unionByName(deltas.where(F.col(order).isNotNull())
                         .select(*cols, F.col(order).alias("since")))
            .groupBy(*cols, "since").agg(F.count("*").alias("n")))
    # A row with a NULL key is never replaced: it stays from its first step on.
    nth = F.row_number().over(Window.partitionBy(*cols).orderBy(in_order))
    rows = rows.withColumn("stay", F.when(F.col(key).isNotNull() | (nth == 1), 1).otherwise(0))

    replaced = (rows.where(F.col(key).isNotNull()).select(F.col(key).alias("__key"), "since")
                .distinct().withColumn("replaced", F.lead("since").over(
                    Window.partitionBy("__key").orderBy(in_order)))
                .withColumnRenamed("since", "__since"))
    # One row per step: every step drops the repeats of the rows that were there before it.
    following = (steps.select(F.col(order).alias("__step")).where(F.col("__step").isNotNull())
                 .unionByName(steps.sparkSession.range(1).select(none.alias("__step"))).distinct()
                 .withColumn("following", F.lead("__step").over(
                     Window.orderBy(F.asc_nulls_first("__step")))))
    placed = (rows.join(replaced, (F.col(key) == F.col("__key"))
                        & F.col("since").eqNullSafe(F.col("__since")), "left")
              .join(following, F.col("since").eqNullSafe(F.col("__step"))))
    stays = F.array(F.struct(F.col("replaced").alias("until"), F.col("stay").alias("copies")),
                    F.struct(F.col("following").alias("until"),
                             (F.col("n") - F.col("stay")).alias("copies")))
    return placed.select(*cols, "since", F.inline(stays)).where(F.col("copies") > 0)


def table_after(stays: DataFrame, step: str | int | None = None) -> DataFrame:
    """The table after one step of ``upsert_steps``; without ``step``, after the last one."""
    there = F.col("until").isNull()
    if step is not None:
        there = (F.coalesce(F.col("since") <= step, F.lit(True))
                 & F.coalesce(F.col("until") > step, F.lit(True)))
    return repeat_rows(stays.where(there), "copies").drop("since", "until", "copies")
