"""Models in service: depth searches, custom models, the store, backtests and drift, against independent results."""

import os

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS
from fareflow.models import store, trees
from fareflow.plans import quoting, training
from fareflow.plans.preprocessing import processed_trips
from fareflow.session import new_work_dir


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(3)
    x = rng.random((800, 3))
    rows = [(i, *map(float, r), float(10 * r[0] + 5 * r[1] * r[2] + e)) for i, (r, e) in enumerate(zip(x, rng.normal(size=800), strict=True))]
    return trees.assemble(spark.createDataFrame(rows, "trip_id long, a double, b double, c double, fare_amount double"), ["a", "b", "c"]).cache()


@pytest.mark.parametrize("family", ["decision_tree", "random_forest"])
def test_deep_trees_cut_off_equal_shallow_ones(points, family):
    base = trees.TreeSettings(family, min_leaf=5, n_trees=4, max_bins=32)
    deep = trees.make_estimator(trees.replace(base, max_depth=9)).fit(points)
    found = trees.depth_errors(deep, points, [2, 5, 9])
    for depth, error in zip((2, 5, 9), found, strict=True):
        shallow = trees.make_estimator(trees.replace(base, max_depth=depth)).fit(points).transform(points)
        assert error == pytest.approx(shallow.agg(F.sqrt(F.avg((F.col("fare_amount") - F.col("prediction")) ** 2))).first()[0], rel=1e-9)


def test_depth_beyond_what_spark_grows_is_an_error():
    with pytest.raises(ValueError, match="31"):
        trees.make_estimator(trees.TreeSettings("decision_tree", max_depth=31))


def test_boosted_trees_as_one_model_add_up(points):
    init, fitted = trees.fit_boosting(points, trees.TreeSettings("gradient_boosting", max_depth=2, n_trees=3, max_bins=32))
    whole, steps = points, points.withColumn("sum", F.lit(init))
    for stage in trees.boosting_stages(init, fitted, 0.1):
        whole = stage.transform(whole)
    for tree in fitted:
        steps = tree.transform(steps).withColumn("sum", F.col("sum") + 0.1 * F.col("_p")).drop("_p")
    both = whole.select("trip_id", "prediction").join(steps.select("trip_id", "sum"), "trip_id")
    assert both.agg(F.max(F.abs(F.col("prediction") - F.col("sum")))).first()[0] < 1e-9


@pytest.fixture(scope="module")
def data(spark, data_root):
    work = new_work_dir(spark, "service-tests")
    return training.prepare_and_split(spark, processed_trips(spark, os.path.join(data_root, "sf0.001")), work)


def test_own_regressor_and_metrics(spark, data, tmp_path):
    def worst(actual, predicted):
        return {"worst": F.max(F.abs(actual - predicted))}

    line = LinearRegression(featuresCol="_features", labelCol="fare_amount", solver="normal")
    got = training.train_custom_model(spark, data, "own", line, worst, str(tmp_path)).collect()
    scored = store.load_model(spark, str(tmp_path), "own").predict(data.rows)
    want = {r.split: (r.n, r.worst) for r in scored.groupBy("split").agg(F.count("*").alias("n"), worst(F.col("fare_amount"), F.col("prediction"))["worst"].alias("worst")).collect()}
    assert {r.split: (r.n, r.value) for r in got} == want
    assert store.read_metadata(spark, str(tmp_path), "own")["own_metrics"]["test_worst"] == want["test"][1]

    # A failed evaluation leaves the model that was there.
    with pytest.raises(Exception, match="no_such_column"):
        training.train_custom_model(spark, data, "own", DecisionTreeRegressor(featuresCol="_features", labelCol="fare_amount"), lambda a, p: {"x": F.max("no_such_column")}, str(tmp_path))
    again = store.load_model(spark, str(tmp_path), "own").predict(data.rows)
    assert again.exceptAll(scored).count() == 0
    runs = spark.read.parquet(f"{tmp_path}/_runs").collect()
    assert [(r.run_id, r.model_name, r.status) for r in runs] == [(1, "own", "ok")]


def test_boosted_model_survives_the_store(spark, data, tmp_path):
    small = trees.TreeSettings("gradient_boosting", max_depth=2, n_trees=2, max_bins=32)
    init, fitted = trees.fit_boosting(trees.assemble(data.scaler.transform(data.train)), small)
    stages = [store.scaler_stage(data.scaler.means, data.scaler.scales), training.VectorAssembler(inputCols=[f"z_{c}" for c in FEATURE_COLUMNS], outputCol=trees.VECTOR_COL)]
    model = store.FareModel("boosted", training.PipelineModel([*stages, *trees.boosting_stages(init, fitted, 0.1)]))
    store.save_model(spark, str(tmp_path), model, {})
    assert store.load_model(spark, str(tmp_path), "boosted").predict(data.rows).exceptAll(model.predict(data.rows)).count() == 0


def test_run_ids_are_claimed_once(spark, tmp_path):
    registry = f"{tmp_path}/runs"
    assert store.record_run(spark, registry, None, "a", "ok", {}) == 1
    store._create_file(spark, f"{registry}-ids/2")  # another job has claimed it and not written its run yet
    assert store.record_run(spark, registry, None, "b", "ok", {}) == 3


def test_quotes_come_from_the_stored_model(spark, small_dir):
    quotes = quoting.run_quote_with_trained_model(spark, small_dir)
    assert quotes.where("status = 'quoted' and base_fare is null").count() == 0
    assert {r.model_name for r in quotes.select("model_name").distinct().collect()} == {"Linear Regression"}
