"""Which browsing sessions end with a purchase, predicted from their clicks.

Clicks are first summed per session and item, so a session or an item with
very many clicks costs one partial aggregate.  A random forest is then fitted
on one row per session.  The model folder holds all that scoring needs: the
trees, and how many of the learnt sessions viewed each item.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.time import iso_weekday, seconds_between
from millrace.plans.clickstream_jobs import buys, clicks
from millrace.session import scratch_dir, stored

FEATURES = [
    "clicks", "items", "most_on_item", "returns", "duration_s", "pace_s", "hour", "weekday",
    "month", "special_share", "browsed_share", "mean_popularity", "top_popularity", "least_popularity",
]


def _visits(click_rows: DataFrame) -> DataFrame:
    """One row per session and item viewed in it."""
    return click_rows.where(F.col("session_id").isNotNull()).groupBy("session_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.col("category") == "S").alias("special"),
        F.count_if(F.col("category") == "0").alias("browsed"),
    )


def item_popularity(click_rows: DataFrame) -> DataFrame:
    """How many sessions viewed each item."""
    return _visits(click_rows).groupBy("item_id").agg(F.count(F.lit(1)).alias("sessions"))


def session_features(click_rows: DataFrame, popularity: DataFrame) -> DataFrame:
    """``FEATURES`` of every session, from its own clicks and the popularity of its items.

    Items that ``popularity`` does not list count as never viewed.  Clicks
    without a session id are left out.
    """
    seen = _visits(click_rows).join(popularity, "item_id", "left")
    fame = F.log1p(F.coalesce("sessions", F.lit(0)))
    sessions = seen.groupBy("session_id").agg(
        F.sum("n").alias("clicks"),
        F.count(F.lit(1)).alias("items"),
        F.max("n").alias("most_on_item"),
        F.count_if(F.col("n") > 1).alias("returns"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        (F.sum("special") / F.sum("n")).alias("special_share"),
        (F.sum("browsed") / F.sum("n")).alias("browsed_share"),
        F.avg(fame).alias("mean_popularity"),
        F.max(fame).alias("top_popularity"),
        F.min(fame).alias("least_popularity"),
    )
    duration = seconds_between("first_ts", "last_ts")
    return sessions.withColumns(
        {
            "duration_s": duration,
            "pace_s": duration / F.greatest(F.col("clicks") - 1, F.lit(1)),
            "hour": F.hour("first_ts"),
            "weekday": iso_weekday("first_ts"),
            "month": F.month("first_ts"),
        }
    ).select("session_id", *FEATURES)


def buying_sessions(buy_rows: DataFrame) -> DataFrame:
    """The ids of all sessions with a purchase."""
    return buy_rows.select("session_id").where(F.col("session_id").isNotNull()).distinct()


def labelled(sessions: DataFrame, buy_rows: DataFrame) -> DataFrame:
    """``sessions`` with ``bought``, 1.0 for those with a purchase and 0.0 for others."""
    bought = buying_sessions(buy_rows).withColumn("bought", F.lit(1.0))
    return sessions.join(bought, "session_id", "left").fillna(0.0, ["bought"])


def train(click_rows: DataFrame, buy_rows: DataFrame, path: str, most_sessions: int = 5_000_000) -> None:
    """Fit a model on the sessions of ``click_rows`` and save it in the new folder ``path``.

    Popularity counts all sessions.  The trees are fitted on about
    ``most_sessions`` of them, drawn by a hash of the id, or on all if there
    are fewer.  Raises ``ValueError`` if there is no session.
    """
    spark = click_rows.sparkSession
    item_popularity(click_rows).write.parquet(f"{path}/popularity")
    rows = stored(session_features(click_rows, spark.read.parquet(f"{path}/popularity")))
    count = rows.count()
    if not count:
        raise ValueError("no session to learn from")
    share = min(1.0, most_sessions / count)
    drawn = rows.where(F.pmod(F.xxhash64("session_id"), F.lit(2**32)) < share * 2**32)
    trees = RandomForestClassifier(labelCol="bought", numTrees=100, maxDepth=5, minInstancesPerNode=20, seed=7)
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees])
    steps.fit(labelled(drawn, buy_rows)).save(f"{path}/trees")


def predict(click_rows: DataFrame, path: str) -> DataFrame:
    """``p_buy``, the chance of a purchase, for every session of ``click_rows`` by the model saved in ``path``."""
    rows = session_features(click_rows, click_rows.sparkSession.read.parquet(f"{path}/popularity"))
    scored = PipelineModel.load(f"{path}/trees").transform(rows)
    return scored.select("session_id", vector_to_array("probability")[1].alias("p_buy"))


def ranking_quality(predicted: DataFrame, buy_rows: DataFrame) -> float:
    """Area under the ROC curve: how often a buying session has a higher ``p_buy`` than another."""
    judge = BinaryClassificationEvaluator(rawPredictionCol="p_buy", labelCol="bought")
    return judge.evaluate(labelled(predicted, buy_rows))


def _held_out() -> Column:
    return F.col("session_id") % 5 == 0


def predict_held_out(click_rows: DataFrame, buy_rows: DataFrame, path: str) -> DataFrame:
    """Learn from four fifths of the sessions, and predict the others.

    The new folder ``path`` receives the model, the predictions and, in
    ``quality``, their area under the ROC curve.
    """
    spark = click_rows.sparkSession
    train(click_rows.where(~_held_out()), buy_rows, path)
    predict(click_rows.where(_held_out()), path).write.parquet(f"{path}/predictions")
    predicted = spark.read.parquet(f"{path}/predictions")
    quality = ranking_quality(predicted, buy_rows)
    spark.range(1).select(F.lit(quality).alias("area_under_roc")).write.json(f"{path}/quality")
    return predicted


def purchase_prediction_job(spark: SparkSession, tables: str) -> DataFrame:
    """The chance of a purchase for each session that the model did not learn from."""
    return predict_held_out(clicks(spark, tables), buys(spark, tables), scratch_dir(spark, "purchase-model"))
