"""Arrival times learned from past trips."""

import os

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS
from fareflow.models import store
from fareflow.plans import arrivals
from fareflow.plans.preprocessing import processed_trips
from fareflow.sources.tables import read_table


def test_median_fit_finds_group_medians_despite_wrong_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 2, 401)
    y = np.where(x == 1, 5.0, 2.0) + rng.normal(0, 0.5, 401)
    y[rng.random(401) < 0.1] = 500.0  # wrong on purpose
    rows = VectorAssembler(inputCols=["x"], outputCol="v").transform(spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y, strict=True)], "x double, y double"))
    model = arrivals.fit_median(rows, "v", "y", passes=30)
    assert model.intercept == pytest.approx(np.median(y[x == 0]), abs=0.05)
    assert model.intercept + model.coefficients[0] == pytest.approx(np.median(y[x == 1]), abs=0.05)


def test_learned_arrivals_beat_assumed_speeds_and_load_by_name(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    trips = processed_trips(spark, folder)
    found = arrivals.train_arrival_model(spark, trips, read_table(spark, folder, "trip_ends"), str(tmp_path))
    pdf = found.toPandas()
    assert len(pdf) and pdf.trip_id.is_unique and pdf.notna().all(axis=None) and (pdf.predicted > 0).all()
    error = (pdf.predicted - pdf.minutes).abs().median()
    assert error <= 0.7 * (pdf.fixed_estimate - pdf.minutes).abs().median()

    meta = store.read_metadata(spark, str(tmp_path), arrivals.ARRIVAL_MODEL)
    assert (meta["target_column"], meta["feature_columns"], meta["n_test"]) == ("minutes", list(FEATURE_COLUMNS), len(pdf))
    assert meta["own_metrics"]["test_median_error"] == pytest.approx(error)
    # The stored model needs nothing but the features.
    model = store.load_model(spark, str(tmp_path), arrivals.ARRIVAL_MODEL)
    again = model.predict(trips.select("trip_id", *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS]), "again")
    both = found.join(again, "trip_id").select("predicted", "again").toPandas()
    assert len(both) == len(pdf) and np.allclose(both.predicted, both.again)
