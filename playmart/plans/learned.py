"""Learned jobs on per-user behaviour features, trained with Spark MLlib."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_day
from playmart.operators.scratch import Scratch
from playmart.plans.context import StarInputs
from playmart.session import new_run_dir

log = logging.getLogger(__name__)

CANCEL_PAGE = "Cancellation Confirmation"
# Pages whose per-user counts are behaviour features.
FEATURE_PAGES = ["NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend",
                 "Roll Advert", "Downgrade", "Upgrade", "Help", "Error", "Settings", "Cancel"]


def behaviour_features(logs: DataFrame, until: dt.datetime, *more: Column) -> DataFrame:
    """Per user, from rows before ``until``: page counts, activity span, level mix and ``more`` aggregates."""
    rows = logs.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                      & (F.col("ts") < F.lit(until).cast("timestamp")))
    end = F.lit(until).cast("timestamp")
    aggs = [F.count(F.lit(1)).cast("double").alias("events")]
    aggs += [F.count(F.when(F.col("page") == p, F.lit(1))).cast("double")
             .alias("n_" + p.lower().replace(" ", "_")) for p in FEATURE_PAGES]
    aggs += [F.count_distinct(utc_day("ts")).cast("double").alias("active_days"),
             F.count_distinct("session_id").cast("double").alias("sessions"),
             ((F.unix_seconds(end) - F.unix_seconds(F.max("ts"))) / 86400.0).alias("idle_days"),
             ((F.unix_seconds(end) - F.unix_seconds(F.min("ts"))) / 86400.0).alias("tenure_days"),
             F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
             F.max(F.when(F.col("page") == CANCEL_PAGE, F.lit(1)).otherwise(F.lit(0)))
             .alias("_cancelled_before")]
    return rows.groupBy("user_id").agg(*aggs, *more)


def _scores(features: DataFrame, positives: DataFrame, holdout_mod: int) -> tuple[DataFrame, float | None]:
    """Chance of each user in ``features`` to be among ``positives``, learned from those not held out.

    The features are stored, because learning, scoring and judging read them several times.
    """
    data = features.join(positives.select("user_id").distinct().withColumn("_positive", F.lit(1)), "user_id", "left").select(
        "*", F.coalesce("_positive", F.lit(0)).cast("int").alias("label"),
        (F.pmod("user_id", F.lit(holdout_mod)) == 0).alias("held_out"))
    data = Scratch(features.sparkSession, "user-features").write(data, "data")
    inputs = [c for c in features.columns if c not in ("user_id", "_cancelled_before", "_level")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])
    train = data.where(~F.col("held_out"))
    scored = model.fit(train).transform(data).select(
        "user_id", "label", "held_out",
        vector_to_array("probability")[1].alias("score"))
    held = scored.where(F.col("held_out"))
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held)
    return scored, auc


def _between(logs: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return logs.where(F.col("user_id").isNotNull() & (F.col("ts") >= F.lit(start).cast("timestamp"))
                      & (F.col("ts") < F.lit(end).cast("timestamp")))


def churn_scores(logs: DataFrame, start: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                 end: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc), holdout_mod: int = 5
                 ) -> tuple[DataFrame, float | None]:
    """Score users active before ``start`` (not cancelled before it) by their chance to
    cancel in [start, end). Users with ``user_id % holdout_mod == 0`` are held out of
    training. Returns (user_id, label, held_out, score) and the held-out AUC."""
    features = behaviour_features(logs, start).where(F.col("_cancelled_before") == 0)
    return _scores(features, _between(logs, start, end).where(F.col("page") == CANCEL_PAGE), holdout_mod)


def upgrade_scores(logs: DataFrame, start: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
                   end: dt.datetime = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), holdout_mod: int = 5
                   ) -> tuple[DataFrame, float | None]:
    """Score users whose last event before ``start`` was at the free level by their chance to
    have a paid event in [start, end). At equal times "free" counts as the earlier one. Otherwise
    like :func:`churn_scores`."""
    last_level = F.max(F.struct("ts", "level"))["level"].alias("_level")
    features = behaviour_features(logs, start, last_level).where("_cancelled_before = 0 and _level = 'free'")
    return _scores(features, _between(logs, start, end).where(F.col("level") == "paid"), holdout_mod)


def _stored(spark: SparkSession, job: str, scored: DataFrame, auc: float | None) -> DataFrame:
    """Write scores and the held-out AUC into a new run folder; returns the scores."""
    out = new_run_dir(spark, job)
    scored.write.mode("overwrite").parquet(f"{out}/scores")
    spark.createDataFrame([("held_out_auc", auc)], "metric string, value double") \
        .write.mode("overwrite").parquet(f"{out}/metrics")
    log.info("%s held-out AUC: %s", job, auc)
    return spark.read.parquet(f"{out}/scores")


def churn_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn scores for the first quarter of 2026; the held-out AUC is logged and written
    next to the scores in the run folder."""
    return _stored(spark, "churn-model", *churn_scores(StarInputs(spark, root).logs))


def upgrade_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance of each free user to pay in January 2026; stored like the churn scores."""
    return _stored(spark, "upgrade-model", *upgrade_scores(StarInputs(spark, root).logs))
