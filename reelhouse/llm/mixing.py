"""Mix sources to target shares by weighted sampling without replacement.

A source whose target exceeds its size is repeated whole as often as it fits; the rest of the
target is filled by Efraimidis-Spirakis sampling: every document draws an exponential key
scaled by its quality, and documents are taken in the order of their keys until the rest is
used up.  Better documents tend to have smaller keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "!#$%&*+/<=>@[]^_`{|}~"
WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
ROWS_PER_BUCKET = 50_000


def word_count(text: Column) -> Column:
    """Number of words in ``text``, split at ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Quality weight from 1 to 4: lower the more of the text consists of symbols."""
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(4 - 3 * F.least(10 * share, F.lit(1.0)), F.lit(1.0))


def sampling_key(quality: Column, seed: int) -> Column:
    """Exponential key of a row, the same in every run; ``quality`` is 1 or more."""
    uniform = (F.xxhash64(F.lit(seed), "doc_id", "text").cast("double") / 2.0 ** 64 + 0.5)
    return -F.log(F.greatest(uniform, F.lit(2.0 ** -64))) / quality


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with target, the words to take from each source.

    Sources in code point order, null last, get the ``weights`` in turn and share the total
    size by them.  No target exceeds ``most_epochs`` times its source; what lies above is
    shared among the others, again by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
               .withColumn("most", F.col("source_size") * most_epochs)
               .withColumn("full_at", F.col("most") / F.col("weight")))
    # Words per unit of weight if just the sources that fill up before this one are full: it
    # rises up to the level at which the targets add up, and falls from there.
    before = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (weighed.withColumn("level", level)
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "target"))


def sampling_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                  most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Per source of ``sized`` (source, size, key): source_size, target and what to take.

    Every document is taken ``epochs`` times, and once more if its key is at most last_key
    or equals extra_key (null: none).  Only the bucket of keys in which the target is reached is sorted, so no task
    orders a whole source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                        F.count("*").alias("rows"))
    plan = written(source_targets(sizes, weights, most_epochs).join(
        sizes.select(F.col("source").alias("of"), "rows"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumn("buckets", F.ceil(F.col("rows") / ROWS_PER_BUCKET)).drop("of", "rows"), "mix")
    goals = plan.select(F.col("source").alias("of"), "rest", "buckets")
    # exp(-key) lies between 0 and 1; the smallest keys are in bucket 0.
    dealt = (sized.join(goals, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("bucket", F.floor((1 - F.exp(-F.col("key"))) * F.col("buckets"))))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
    reached = written(dealt.groupBy("of", "rest", "bucket").agg(F.sum("size").alias("size"))
                      .withColumn("before", running - F.col("size")).where("before <= rest")
                      .groupBy("of").agg(F.max("bucket").alias("at"),
                                         F.max_by("before", "bucket").alias("before"))
                      .withColumnRenamed("of", "name"), "mix-buckets")
    # Take documents while they fit; the space that then is left goes to the one that fits best.
    by_source = Window.partitionBy("of")
    upto = F.col("before") + F.sum("size").over(by_source.orderBy("key"))
    gap = F.col("rest") - F.max("filled").over(by_source)
    miss = F.abs(F.col("size") - gap)
    last = (dealt.join(reached, F.col("of").eqNullSafe(F.col("name"))
                       & (F.col("bucket") == F.col("at")))
            .groupBy("of", "rest", "before", "key").agg(F.sum("size").alias("size"))
            .withColumn("upto", upto).withColumn("fits", F.col("upto") <= F.col("rest"))
            .withColumn("filled", F.when(F.col("fits"), F.col("upto")).otherwise(F.col("before")))
            .withColumn("miss", F.when(~F.col("fits") & (miss < gap), miss))
            .groupBy("of").agg(F.max(F.when(F.col("fits"), F.col("key"))).alias("within"),
                               F.min_by("key", "miss").alias("extra_key")))
    floor = -F.log(1 - F.col("at") / F.col("buckets"))
    return written(
        plan.join(reached, F.col("source").eqNullSafe(F.col("name")), "left")
        .join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        .select("source", "source_size", "target", "epochs", "extra_key",
                F.coalesce("within", F.when(F.col("at") > 0, floor)).alias("last_key")), "mix-plan")


def _times_taken(rows: DataFrame, plan: DataFrame, key: Column) -> DataFrame:
    """``rows`` with __plan, the plan of their source, and __taken, how often each is taken."""
    plan = plan.select(F.struct("*").alias("__plan"))
    extra = (F.coalesce((key <= F.col("__plan.last_key")).cast("int"), F.lit(0))
             + F.coalesce((key == F.col("__plan.extra_key")).cast("int"), F.lit(0)))
    return (rows.join(plan, rows["source"].eqNullSafe(F.col("__plan.source")))
            .withColumn("__taken", (F.col("__plan.epochs") + extra).cast("int")))


def mixture(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
            most_epochs: int = MOST_EPOCHS, seed: int = 1) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target and taken.

    Sizes count words; taken counts the repeats.  Rows that repeat doc_id and text are taken
    together.  Null text has size 0; null is a source of its own.
    """
    sized = written(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        sampling_key(text_quality(F.col("text")), seed).alias("key")), "mix-sizes")
    plan = sampling_plan(sized, weights, most_epochs)
    return _times_taken(sized, plan, F.col("key")).select(
        "doc_id", "size", "__plan.source_size", "__plan.target",
        (F.col("size") * F.col("__taken")).alias("taken"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_epochs: int = MOST_EPOCHS,
        seed: int = 1) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    key = sampling_key(text_quality(F.col("text")), seed)
    sized = written(docs.select("source", word_count(F.col("text")).alias("size"),
                                key.alias("key")), "mix-sizes")
    plan = sampling_plan(sized, weights, most_epochs)
    return (_times_taken(docs, plan, key)
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__taken"))))
            .select(*docs.columns))
