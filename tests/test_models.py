"""Fare models against independent NumPy solutions and tree invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS, penalty_grid
from fareflow.models import linear
from fareflow.models.prepare import (
    MissingFeatureColumnsError,
    prepare_features,
    split_expr,
)
from fareflow.models.store import ModelNotFoundError, load_model
from fareflow.plans import training
from fareflow.plans.preprocessing import processed_trips
from fareflow.session import new_work_dir


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    import os

    d = os.path.join(data_root, "sf0.01")
    work = new_work_dir(spark, "model-tests")
    return training.prepare_and_split(spark, processed_trips(spark, d), work), work


@pytest.fixture(scope="module")
def numpy_train(prepared):
    data, _ = prepared
    pdf = data.scaler.transform(data.train).toPandas()
    z = pdf[list(FEATURE_COLUMNS)].to_numpy()
    y = pdf["fare_amount"].to_numpy()
    return z, y


def test_split_rule_share(spark):
    df = spark.range(10000).withColumnRenamed("id", "trip_id")
    assert df.where(split_expr(F.col("trip_id")) == "test").count() == 1987


def test_missing_columns_listed(spark):
    df = spark.createDataFrame([(1, 2.0)], "trip_id long, fare_amount double")
    with pytest.raises(MissingFeatureColumnsError) as err:
        prepare_features(df)
    assert set(err.value.missing) == set(FEATURE_COLUMNS)


def test_scaler_uses_train_only(prepared, numpy_train):
    z, _ = numpy_train
    assert np.allclose(z.mean(axis=0), 0, atol=1e-9)
    std = z.std(axis=0)
    assert np.all((np.abs(std - 1) < 1e-9) | (std == 0))


def test_ols_matches_lstsq(prepared, numpy_train):
    data, _ = prepared
    z, y = numpy_train
    fit = training.fit_linear_family("Linear Regression", data).linear_fit
    coef, *_ = np.linalg.lstsq(np.column_stack([z, np.ones(len(y))]), y, rcond=None)
    assert np.allclose(fit.weights, coef[:-1], rtol=1e-6, atol=1e-9)
    assert fit.intercept == pytest.approx(coef[-1], rel=1e-9)


def test_ridge_closed_form(prepared, numpy_train):
    data, _ = prepared
    z, y = numpy_train
    fit = training.fit_linear_family("Ridge Regression", data, alpha=1.0).linear_fit
    zc = z - z.mean(0)
    w = np.linalg.solve(zc.T @ zc + np.eye(16), zc.T @ (y - y.mean()))
    assert np.allclose(fit.weights, w, rtol=1e-6, atol=1e-9)


def test_ridge_loo_equals_brute_force(spark, prepared, numpy_train):
    data, _ = prepared
    z, y = numpy_train
    table = linear.ridge_loo_search(data.scaler.transform(data.train), alphas=[0.01, 10.0, 1000.0])
    n = len(y)
    for k, a in enumerate([0.01, 10.0, 1000.0]):
        zc = z - z.mean(0)
        inv = np.linalg.inv(zc.T @ zc + a * np.eye(16))
        h = 1.0 / n + np.einsum("ij,jk,ik->i", zc, inv, zc)
        w = inv @ zc.T @ (y - y.mean())
        e = y - (y.mean() - z.mean(0) @ w) - z @ w
        assert table.loo_mse[k] == pytest.approx(np.mean((e / (1 - h)) ** 2), rel=1e-9)
    assert table.chosen.sum() == 1


def test_lasso_optimality(prepared, numpy_train):
    data, _ = prepared
    z, y = numpy_train
    alpha = 1.0
    fit = training.fit_linear_family("Lasso Regression", data, alpha=alpha).linear_fit
    n = len(y)
    r = y - fit.intercept - z @ fit.weights
    grad = z.T @ r / n
    for j, w in enumerate(fit.weights):
        if w == 0:
            assert abs(grad[j]) <= alpha + 1e-6
        else:
            assert grad[j] == pytest.approx(alpha * np.sign(w), abs=1e-6)
    assert abs(r.mean()) < 1e-8


def test_lasso_that_does_not_settle_is_an_error(prepared):
    data, _ = prepared
    moments = linear.compute_moments(data.scaler.transform(data.train))
    with pytest.raises(RuntimeError, match="2 sweeps"):
        linear.fit_lasso(moments, 0.01, max_iter=2)


def test_lasso_cv_table(spark, prepared):
    data, _ = prepared
    from fareflow.models.prepare import fold_expr

    folded = data.scaler.transform(data.train).withColumn("fold", fold_expr(F.col("trip_id"), "fold:42:", 5))
    table = linear.lasso_cv_search(folded, alphas=penalty_grid()[::7])
    assert table.chosen.sum() == 1
    assert table.cv_mse.min() == table.loc[table.chosen, "cv_mse"].iloc[0]


def test_tree_search_invariants(spark, prepared):
    data, _ = prepared
    res = training.fit_tree_family("Decision Tree", data, grid={"max_depth": (4, 6), "min_leaf": (5, 20)})
    t = res.search
    assert len(t) == 4 and t.chosen.sum() == 1
    best = t.loc[t.chosen].iloc[0]
    assert best.cv_rmse == t.cv_rmse.min()
    assert res.spark_model.depth <= res.settings.max_depth
    imp = res.spark_model.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0) and (imp >= 0).all()


def test_save_load_same_predictions(spark, prepared):
    data, work = prepared
    store = f"{work}/store"
    metrics, result = training.train_fare_model(spark, data, "Linear Regression", store)
    before = result.model.predict(data.rows).select("trip_id", F.col("prediction").alias("a"))
    after = load_model(spark, store, "Linear Regression").predict(data.rows).select("trip_id", F.col("prediction").alias("b"))
    diff = before.join(after, "trip_id").select(F.max(F.abs(F.col("a") - F.col("b")))).first()[0]
    assert diff == 0.0
    assert {r.split for r in metrics.collect()} == {"train", "test"}
    with pytest.raises(ModelNotFoundError):
        load_model(spark, store, "No Such Model")


def test_boosting_depth_search_and_ensemble(spark, prepared):
    from fareflow.models import trees

    data, _ = prepared
    std = trees.assemble(data.scaler.transform(data.train))
    base = trees.TreeSettings(family="gradient_boosting", max_depth=5, min_leaf=1, n_trees=3, max_bins=32)
    table = trees.boosting_cv(std, base, (2, 3))
    assert list(table.max_depth) == [2, 3] and table.chosen.sum() == 1
    init, fitted = trees.fit_boosting(std, base)
    assert len(fitted) == 3 and all(t.depth <= 5 for t in fitted)
    assert init == pytest.approx(float(std.agg(F.avg("fare_amount")).first()[0]))
