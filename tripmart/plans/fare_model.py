"""Estimate a trip's total amount from where, when, how far and at which rate.

A linear model over one-hot pickup zone, dropoff zone, pickup hour and rate
code, plus distance terms, fitted with Spark ML. The design matrix has a few
hundred columns, so the fit reduces the trips to one small Gram matrix in a
distributed aggregation; no trip is collected. Trips are split into training
and held-out sets by a hash of ``trip_id``, which is stable across runs.
"""

from __future__ import annotations

import dataclasses

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.star import Star

CATEGORIES = ["pickup_location_id", "dropoff_location_id", "hour_of_day", "rate_code_id"]
HOLDOUT_BUCKETS, HOLDOUT_BUCKET = 5, 0


@dataclasses.dataclass(frozen=True)
class FareModel:
    model: PipelineModel
    holdout_mae: float
    holdout_rmse: float
    baseline_mae: float


def fare_features(star: Star) -> DataFrame:
    """One row per trip: identifiers, label and model inputs (NULL codes become 0)."""
    hours = star.lookup("time_dim", F.col("time_id").alias("pickup_time_id"),
                        F.col("hour").alias("hour_of_day"))
    trips = star.trips_fact.join(hours, "pickup_time_id", "left")
    distance = F.greatest(F.col("trip_distance"), F.lit(0.0))
    return trips.select(
        "trip_id", "total_amount",
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in CATEGORIES],
        F.coalesce(distance, F.lit(0.0)).alias("distance"),
        F.log1p(F.coalesce(distance, F.lit(0.0))).alias("log_distance"),
        (F.abs(F.xxhash64("trip_id")) % HOLDOUT_BUCKETS == HOLDOUT_BUCKET).alias("is_holdout"))


def _pipeline() -> Pipeline:
    encoded = [f"{c}_vec" for c in CATEGORIES]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=CATEGORIES, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + ["distance", "log_distance"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="total_amount", predictionCol="prediction",
                         regParam=0.01, loss="huber", solver="l-bfgs"),
    ])


def train_fare_model(star: Star) -> FareModel:
    """Fit on the training trips and measure error on the held-out ones."""
    data = fare_features(star).where(F.col("total_amount").isNotNull())
    train, holdout = data.where(~F.col("is_holdout")), data.where(F.col("is_holdout"))
    model = _pipeline().fit(train)
    scored = model.transform(holdout)
    mae = RegressionEvaluator(labelCol="total_amount", metricName="mae").evaluate(scored)
    rmse = RegressionEvaluator(labelCol="total_amount", metricName="rmse").evaluate(scored)
    mean = train.agg(F.avg("total_amount")).first()[0]
    baseline = holdout.agg(F.avg(F.abs(F.col("total_amount") - F.lit(mean)))).first()[0]
    return FareModel(model, mae, rmse, baseline)


def save_fare_model(fitted: FareModel, path: str) -> None:
    """Persist the fitted pipeline (a new folder) so later runs can score with it."""
    fitted.model.write().save(path)


def load_fare_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_trips(star: Star, fitted: FareModel | PipelineModel) -> DataFrame:
    """Every trip with its estimated total and whether it was held out of the fit."""
    model = fitted.model if isinstance(fitted, FareModel) else fitted
    scored = model.transform(fare_features(star))
    return scored.select("trip_id", "total_amount",
                         F.round("prediction", 2).alias("predicted_total_amount"), "is_holdout")
