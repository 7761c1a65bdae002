"""Remove passages of three lines or more that stand elsewhere in the corpus already.

Every three consecutive lines form a window, so windows overlap.  Of equal windows the first
stays, by doc_id and place; the others mark the lines they cover.  Overlapping marks add up to
passages of any length, and the marked lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

LINES = 3
#: Documents with repeats are marked in a bitmap of so many bits (8 MB), which every task holds.
MARKS = 1 << 26


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_windows(docs: DataFrame, lines: int = LINES) -> DataFrame:
    """doc, at and window of every run of ``lines`` lines that holds more than white space.

    window is a 128-bit hash of the trimmed lines; doc tells documents apart (see ``_named``).
    """
    trimmed = docs.select("doc", F.transform(text_lines(F.col("text")), lambda x: F.trim(x)).alias("lines"))
    starts = F.when(F.size("lines") >= lines, F.sequence(F.lit(1), F.size("lines") - lines + 1))
    run = F.slice("lines", F.col("at"), lines)
    return (trimmed.select("doc", "lines", F.explode(starts).alias("at"))
            .where(F.concat_ws("", run) != "")
            .select("doc", "at", F.struct(F.xxhash64(run), F.xxhash64(F.lit(1), run))
                    .alias("window")))


def _named(docs: DataFrame) -> DataFrame:
    """doc and text: rows that repeat a doc_id with another text are documents of their own."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc"), "text")


def repeated_lines(docs: DataFrame, lines: int = LINES) -> DataFrame:
    """doc and spans (start and end line, from 0) that repeat an earlier passage, merged."""
    windows = line_windows(_named(docs), lines)
    first = written(windows.groupBy("window").agg(F.min(F.struct("doc", "at")).alias("first"),
                                                  F.count("*").alias("times"))
                    .where("times > 1").select("window", "first"), "repeated-windows")
    later = windows.join(first, "window").where(F.struct("doc", "at") != F.col("first"))
    by_place = Window.partitionBy("doc").orderBy("at")
    apart = F.col("at") - F.lag("at", 1, -lines).over(by_place) > lines
    return (later.withColumn("apart", apart.cast("int"))
            .withColumn("span", F.sum("apart").over(by_place))
            .groupBy("doc", "span").agg((F.min("at") - 1).alias("start"),
                                        (F.max("at") + lines - 2).alias("end"))
            .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def _with_marks(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with __marked, which is false only where ``spans`` surely lacks the document."""
    mark = F.pmod(F.xxhash64("__doc"), F.lit(MARKS))
    part, at = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    bitmap = spans.groupBy(part.alias("__part")).agg(F.bitmap_construct_agg(at).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (docs.withColumn("__part", part).join(F.broadcast(bitmap), "__part", "left")
            .withColumn("__marked", F.coalesce(
                F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1, F.lit(False)))
            .drop("__part", "__bits"))


def drop_repeated_lines(docs: DataFrame, lines: int = LINES) -> DataFrame:
    """``docs`` with repeated passages cut out of text, and removed_lines, how many lines went.

    Every line of the corpus stays at least once.  Documents of fewer than ``lines`` lines are
    left as they are, as are null and blank texts.  Where a row is repeated as a whole, all of
    its copies are one document.  An input column named removed_lines is replaced.
    """
    spans = written(repeated_lines(docs, lines), "repeated-lines").select(
        F.col("doc").alias("__doc"), F.col("spans").alias("__spans"))
    name = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    stays = F.filter(text_lines(F.col("text")), lambda _, at: ~F.exists(
        "__spans", lambda span: at.between(span["start"], span["end"])))
    removed = F.aggregate("__spans", F.lit(0), lambda n, span: n + span["end"] - span["start"] + 1)
    # Only texts that may hold repeats are shuffled to meet their spans.
    marked = _with_marks(docs.withColumn("__doc", name), spans)
    cut = marked.where("__marked").join(spans, "__doc", "left").withColumns({
        "text": F.when(F.isnull("__spans"), F.col("text")).otherwise(F.array_join(stays, "\n")),
        "removed_lines": F.coalesce(removed, F.lit(0)),
    })
    whole = marked.where("not __marked").withColumn("removed_lines", F.lit(0))
    return (cut.drop("__doc", "__spans", "__marked")
            .unionByName(whole.drop("__doc", "__marked")))
