"""Model leaderboard: status and rounded test metrics of each catalogued model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.numbers import round_half_even_exact
from fareflow.operators.joins import broadcast_if_small
from fareflow.sources.tables import read_table


def model_leaderboard(catalog: DataFrame, runs: DataFrame, places: int = 3) -> DataFrame:
    """One row per catalogued model, by position, with the best ready model flagged.

    A model's run is its latest by trained_at (ties to the larger run_id).
    Status: Ready (ok), Load failed (load_failed) or Not trained (no run).
    Metrics are test metrics rounded half-to-even, null unless Ready. Best is
    the lowest rounded RMSE, ties to the smaller position. Runs of models not
    in the catalogue are ignored.
    """
    latest = runs.groupBy("model_name").agg(
        F.max_by(
            F.struct("status", "test_mae", "test_rmse", "test_r2"),
            F.struct("trained_at", "run_id"),
        ).alias("run")
    )
    joined = catalog.select("position", "model_name").join(broadcast_if_small(latest), "model_name", "left")
    status = (
        F.when(F.col("run.status") == "ok", "Ready")
        .when(F.col("run.status") == "load_failed", "Load failed")
        .when(F.col("run").isNull(), "Not trained")
        .otherwise(F.col("run.status"))
    )
    ready = status == "Ready"
    scored = joined.select(
        F.col("position").cast("bigint").alias("position"),
        "model_name",
        status.alias("status"),
        F.when(ready, round_half_even_exact(F.col("run.test_mae"), places)).alias("mae"),
        F.when(ready, round_half_even_exact(F.col("run.test_rmse"), places)).alias("rmse"),
        F.when(ready, round_half_even_exact(F.col("run.test_r2"), places)).alias("r2"),
    )
    # The catalogue is a small dimension table; ranking it in one task is bounded.
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("position"))
    ranked = scored.withColumn("_r", F.when(F.col("status") == "Ready", F.row_number().over(w)))
    return ranked.select(
        "position", "model_name", "status", "mae", "rmse", "r2",
        F.coalesce(F.col("_r") == 1, F.lit(False)).alias("best"),
    ).orderBy("position")


def run_model_leaderboard(spark, data_dir):
    return model_leaderboard(read_table(spark, data_dir, "model_catalog"), read_table(spark, data_dir, "model_runs"))
