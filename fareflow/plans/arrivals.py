"""Arrival estimates learned from past trips instead of two assumed speeds.

The model predicts the median duration of a trip. Some recorded durations are
wrong by hours, and a median hardly notices them where a mean would be spoilt.
Durations are learned as logarithms: their median is the logarithm of the median
duration, and what comes back is always positive.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import DISTANCE_MIN_KM, FEATURE_COLUMNS, TARGET_COLUMN
from fareflow.models.metrics import regression_metrics
from fareflow.models.prepare import prepare_features, train_test_split
from fareflow.models.store import FareModel, publish_model, record_run, stage_model
from fareflow.operators.quantiles import counted_values, quantiles
from fareflow.plans.preprocessing import processed_trips
from fareflow.plans.reports import timed_trips
from fareflow.session import new_work_dir
from fareflow.sources.tables import read_table

ARRIVAL_MODEL = "Arrival time"
# Passes of reweighted least squares, and the error below which a trip gains no more weight.
PASSES = 10
LEAST_ERROR = 0.01


def fit_median(rows: DataFrame, features: str, target: str, passes: int = PASSES) -> LinearRegressionModel:
    """A linear model of the median of ``target``, given the vector ``features``.

    Least absolute errors are found as least squares whose rows weigh the inverse
    of their error in the pass before. Each pass is one aggregation over
    ``rows``, so pass a table that is cheap to read again.
    """
    line = LinearRegression(featuresCol=features, labelCol=target, solver="normal", regParam=1e-6)
    model = line.fit(rows)
    line.setWeightCol("_weight")
    for _ in range(passes):
        error = F.abs(F.col(target) - F.col("prediction"))
        model = line.fit(model.transform(rows).withColumn("_weight", 1 / F.greatest(error, F.lit(LEAST_ERROR))).drop("prediction"))
    return model


def fit_arrival_model(train: DataFrame, name: str = ARRIVAL_MODEL) -> FareModel:
    """Learn ``minutes`` from the model features of ``train``.

    Durations follow the distance, the distances of both ends from the centre, and
    the hour, with weekends apart. An hour without a train row counts like an average one.
    """
    spark = train.sparkSession
    km = {"log_km": "dist_travel_km", "log_pickup_km": "pickup_dist_from_center", "log_dropoff_km": "dropoff_dist_from_center"}
    logs = [f"ln(greatest(coalesce({c}, 0D), {DISTANCE_MIN_KM}D)) AS {n}" for n, c in km.items()]
    terms = SQLTransformer(statement=f"SELECT *, {', '.join(logs)}, coalesce(hour + 24 * is_weekend, 0D) AS hour_of_kind FROM __THIS__")
    curve = SQLTransformer(statement="SELECT *, log_km * log_km AS log_km_squared FROM __THIS__")
    hours = spark.createDataFrame([(float(h),) for h in range(48)], "hour_of_kind double")
    encoder = OneHotEncoder(inputCol="hour_of_kind", outputCol="hour_vector", dropLast=False).fit(hours)
    inputs = PipelineModel([terms, curve, encoder, VectorAssembler(inputCols=[*km, "log_km_squared", "hour_vector"], outputCol="arrival_terms")])
    path = new_work_dir(spark, "arrival-terms")
    inputs.transform(train).select("arrival_terms", F.ln("minutes").alias("log_minutes")).write.parquet(path)
    fitted = fit_median(spark.read.parquet(path), "arrival_terms", "log_minutes").setPredictionCol("log_minutes")
    back = SQLTransformer(statement="SELECT *, exp(log_minutes) AS prediction FROM __THIS__")
    return FareModel(name, PipelineModel([*inputs.stages, fitted, back]))


def train_arrival_model(spark: SparkSession, trips: DataFrame, ends: DataFrame, store_dir: str) -> DataFrame:
    """Learn durations from the train split, store the model, and predict every test trip.

    ``trips`` are processed trips and ``ends`` their dropoff times. Returns trip_id,
    the true ``minutes``, the ``fixed_estimate`` from assumed speeds, and the
    ``predicted`` minutes. The model is stored as ``ARRIVAL_MODEL`` with the errors of
    both splits, their medians among them. Trips that lack a feature, or a
    positive duration, take no part.
    """
    path = new_work_dir(spark, "arrivals")
    timed = timed_trips(trips, ends).withColumnRenamed("estimate", "fixed_estimate")
    prepared = prepare_features(timed, [*FEATURE_COLUMNS, TARGET_COLUMN, "fixed_estimate"], "minutes").drop(TARGET_COLUMN)
    train_test_split(prepared).write.parquet(path)
    rows = spark.read.parquet(path)

    staged = stage_model(spark, store_dir, fit_arrival_model(rows.where("split = 'train'")))
    scored_path = new_work_dir(spark, "arrivals-scored")
    staged.model.predict(rows, "predicted").select("trip_id", "split", "minutes", "fixed_estimate", "predicted").write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)

    meta = {"feature_columns": list(FEATURE_COLUMNS), "target_column": "minutes", "own_metrics": {}}
    for r in regression_metrics(scored, "minutes", "predicted").collect():
        meta |= {f"n_{r.split}": r.n} | {f"{r.split}_{m}": r[m] for m in ("mae", "rmse", "r2")}
    errors = scored.select("split", F.abs(F.col("predicted") - F.col("minutes")).alias("error"))
    for r in quantiles(counted_values(errors, "split", "error"), "split", "error", (0.5,)).collect():
        meta["own_metrics"][f"{r.split}_median_error"] = r.q[0]
    publish_model(spark, staged, meta)
    record_run(spark, f"{store_dir}/_runs", None, ARRIVAL_MODEL, "ok", meta)
    return scored.where("split = 'test'").drop("split")


def run_train_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_arrival_model(spark, processed_trips(spark, data_dir), read_table(spark, data_dir, "trip_ends"), new_work_dir(spark, "arrival-store"))
