"""How well interests predict likes: a logistic model over user–video interactions.

Every distinct (user, video) pair with a like or a comment is an example; the label is
whether the user liked the video.  Users who comment without liking supply the negatives,
so no user × video pairs are ever enumerated.  Features compare the user's interest tokens
(all of their profiles) with the video's final replayed tag set.  Users are split into
training and held-out sets by a hash of the id, the model is fitted with MLlib and scored
on the held-out users, next to a one-feature baseline (any interest occurs in the tags).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.joins import join_in_parts
from reelhouse.operators.events import distinct_events
from reelhouse.operators.tags import video_tags_replay
from reelhouse.plans.analytics import profiles
from reelhouse.session import new_path
from reelhouse.sources.tables import read_table

FEATURES = ["match_substring", "match_exact", "shared_tags", "jaccard", "n_interests", "n_tags"]


def user_interests(users: DataFrame, deltas: DataFrame) -> DataFrame:
    """(id, interests): the distinct non-empty interest tokens over all of a user's profiles."""
    tokens = profiles(users, deltas).where(F.col("id").isNotNull()) \
        .select("id", F.explode(F.split("categories", ";")).alias("token")) \
        .where(F.col("token") != "").distinct()
    return tokens.groupBy("id").agg(F.array_sort(F.collect_list("token")).alias("interests"))


def interaction_examples(raw: DataFrame, users: DataFrame, deltas: DataFrame) -> DataFrame:
    """One row per (user_id, video_id) that was liked or commented, with label and features."""
    events = distinct_events(raw)
    pairs = events.where(F.col("event").isin("like", "commented")
                         & F.col("user_id").isNotNull() & F.col("video_id").isNotNull()) \
        .groupBy("user_id", "video_id") \
        .agg(F.max((F.col("event") == "like").cast("double")).alias("label"))
    interests = user_interests(users, deltas)
    tags = video_tags_replay(events)
    empty = F.array().cast("array<string>")
    interested = pairs.join(interests, pairs["user_id"] == interests["id"], "left")
    joined = join_in_parts(interested, tags, "video_id", by="user_id", how="left") \
        .select("user_id", "video_id", "label",
                F.coalesce("interests", empty).alias("interests"),
                F.coalesce("tags", empty).alias("tags"))
    tag_text = F.array_join("tags", ",")
    shared = F.size(F.array_intersect("interests", "tags"))
    union = F.size(F.array_union("interests", "tags"))
    return joined.select(
        "user_id", "video_id", "label",
        F.exists("interests", lambda c: tag_text.contains(c)).cast("double")
        .alias("match_substring"),
        (shared > 0).cast("double").alias("match_exact"),
        shared.cast("double").alias("shared_tags"),
        F.when(union > 0, shared / union).otherwise(0.0).alias("jaccard"),
        F.size("interests").cast("double").alias("n_interests"),
        F.size("tags").cast("double").alias("n_tags"))


def held_out(df: DataFrame, folds: int = 5) -> DataFrame:
    """Mark one user-hash fold of ``folds`` as held out; every example is used."""
    return df.withColumn("held_out", F.pmod(F.xxhash64("user_id"), F.lit(folds)) == 0)


def interest_like_model(raw: DataFrame, users: DataFrame, deltas: DataFrame,
                        max_iter: int = 50) -> DataFrame:
    """Fit and evaluate the model; one ``(metric, value)`` row per figure.

    Figures: example counts and the held-out like rate, area under the ROC curve of the model
    on training and held-out users and of the one-feature baseline on held-out users, and
    the fitted intercept and coefficient of every feature.
    """
    spark = raw.sparkSession
    # Training reads the examples many times, so they are stored first.
    stored = new_path(spark, "interaction-examples")
    held_out(interaction_examples(raw, users, deltas)).write.parquet(stored)
    examples = spark.read.parquet(stored)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    train = assembled.where(~F.col("held_out"))
    test = assembled.where("held_out")
    model = LogisticRegression(maxIter=max_iter, regParam=0.0, featuresCol="features",
                               labelCol="label").fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    counts = assembled.groupBy("held_out").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).collect()
    by_split = {r["held_out"]: r for r in counts}
    figures = [
        ("examples_train", float(by_split[False]["n"]) if False in by_split else 0.0),
        ("examples_held_out", float(by_split[True]["n"]) if True in by_split else 0.0),
        ("like_rate_held_out", float(by_split[True]["rate"]) if True in by_split else None),
        ("auc_train", auc.evaluate(model.transform(train))),
        ("auc_held_out", auc.evaluate(model.transform(test))),
        ("auc_baseline_held_out",
         auc.setRawPredictionCol("match_substring").evaluate(test)),
        ("intercept", float(model.intercept)),
    ] + [(f"coef_{name}", float(c)) for name, c in zip(FEATURES, model.coefficients)]
    schema = T.StructType([T.StructField("metric", T.StringType()),
                           T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(figures, schema)


def run_interest_like_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest_like_model(read_table(spark, tables_dir, "video_events"),
                               read_table(spark, tables_dir, "users"),
                               read_table(spark, tables_dir, "user_deltas"))
