"""Training jobs: prepare and split once, fit a family, evaluate, save.

The prepared rows (trip_id, sixteen features, target, split) are written once
to the work folder and shared by every family, so comparing six models scans
and shuffles the trip data once. The scaler is fitted on training rows only
and saved as the first stage of each model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS, MODEL_FAMILIES, TARGET_COLUMN
from fareflow.models import linear, trees
from fareflow.models.metrics import actual_vs_predicted, regression_metrics, residual_histogram
from fareflow.models.prepare import Scaler, fit_scaler, fold_expr, prepare_features, train_test_split
from fareflow.models.store import (
    FareModel,
    StagedModel,
    linear_stage,
    load_model,
    publish_model,
    record_run,
    scaler_stage,
    stage_model,
    stored_metadata,
)
from fareflow.plans.preprocessing import processed_trips
from fareflow.session import new_work_dir
from fareflow.sources.tables import table_path

FAMILY_KEYS = {
    "Linear Regression": "linear",
    "Ridge Regression": "ridge",
    "Lasso Regression": "lasso",
    "Decision Tree": "decision_tree",
    "Random Forest": "random_forest",
    "Gradient Boosting": "gradient_boosting",
}


@dataclass
class PreparedData:
    """Prepared, split rows written once, with the training scaler."""

    rows: DataFrame  # trip_id, features, target, split
    scaler: Scaler
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def standardized(self) -> DataFrame:
        return self.scaler.transform(self.rows)


def prepare_and_split(spark: SparkSession, processed: DataFrame, work_dir: str) -> PreparedData:
    """Select features (dropping incomplete rows), split by hash, write, fit the scaler."""
    path = f"{work_dir}/prepared"
    train_test_split(prepare_features(processed)).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    counts = {r["split"]: r["n"] for r in rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    scaler = fit_scaler(rows.where(F.col("split") == "train"))
    return PreparedData(rows, scaler, int(counts.get("train", 0)), int(counts.get("test", 0)))


@dataclass
class FitResult:
    """A fitted family: the servable model plus what the reports need."""

    model: FareModel
    linear_fit: linear.LinearFit | None = None
    search: pd.DataFrame | None = None
    settings: trees.TreeSettings | None = None
    spark_model: object | None = None
    details: dict = field(default_factory=dict)


def _linear_model(name: str, fit: linear.LinearFit, scaler: Scaler) -> FareModel:
    stages = [
        scaler_stage(scaler.means, scaler.scales),
        linear_stage(fit.intercept, fit.weights, [f"z_{c}" for c in FEATURE_COLUMNS]),
    ]
    return FareModel(name, PipelineModel(stages))


def fit_linear_family(
    name: str,
    data: PreparedData,
    alpha: float | None = None,
) -> FitResult:
    """Linear, ridge or lasso on the standardised training rows.

    Without ``alpha`` ridge and lasso choose their penalty: ridge by exact
    leave-one-out error, lasso by five-fold cross-validation.
    """
    key = FAMILY_KEYS[name]
    std_train = data.scaler.transform(data.train)
    moments = linear.compute_moments(std_train)
    search = None
    if key == "linear":
        fit = linear.fit_ols(moments)
    elif key == "ridge":
        if alpha is None:
            search = linear.ridge_loo_search(std_train, moments=moments)
            alpha = float(search.loc[search.chosen, "alpha"].iloc[0])
        fit = linear.fit_ridge(moments, alpha)
    elif key == "lasso":
        if alpha is None:
            folded = std_train.withColumn("fold", fold_expr(F.col("trip_id"), "fold:42:", 5))
            search = linear.lasso_cv_search(folded)
            alpha = float(search.loc[search.chosen, "alpha"].iloc[0])
        fit = linear.fit_lasso(moments, alpha)
    else:
        raise ValueError(f"{name!r} is not a linear family")
    return FitResult(_linear_model(name, fit, data.scaler), linear_fit=fit, search=search)


def fit_tree_family(
    name: str,
    data: PreparedData,
    tune: bool | None = None,
    grid: dict | None = None,
    parallelism: int = 4,
) -> FitResult:
    """Decision tree or random forest tuned by 3-fold search; boosting untuned by default."""
    key = FAMILY_KEYS[name]
    std = trees.assemble(data.scaler.transform(data.train))
    base = trees.TreeSettings(family=key)
    if key in ("random_forest", "gradient_boosting"):
        # Ensembles use Spark's default binning: for forests it keeps the
        # per-node histograms (bins x features per open node) small; for
        # boosting the coarser thresholds stop shallow trees from carving out
        # single outlying fares (test RMSE 38.9 against 40.6 with 256 bins on
        # the sf0.01 tables, where predicting the mean gives 40.1).
        base.max_bins = trees.ENSEMBLE_MAX_BINS
    if key == "gradient_boosting":
        base.max_depth, base.min_leaf = 5, 1
        tune = False if tune is None else tune
        default_grid = trees.BOOSTING_GRID
    else:
        tune = True if tune is None else tune
        default_grid = trees.DECISION_TREE_GRID if key == "decision_tree" else trees.RANDOM_FOREST_GRID
    search = None
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURE_COLUMNS], outputCol=trees.VECTOR_COL)
    stages = [scaler_stage(data.scaler.means, data.scaler.scales), assembler]
    if key == "gradient_boosting":
        settings = base
        if tune:
            search = trees.boosting_cv(std, base, (grid or default_grid)["max_depth"])
            best = search.loc[search.chosen].iloc[0]
            settings = replace(base, max_depth=int(best.max_depth))
        init, fitted = trees.fit_boosting(std, settings)
        stages += trees.boosting_stages(init, fitted, settings.learning_rate)
        model = FareModel(name, PipelineModel(stages))
        return FitResult(model, search=search, settings=settings, spark_model=fitted, details={"init": init})
    if tune:
        search, spark_model, settings = trees.grid_search(
            std, base, grid or default_grid, parallelism=parallelism
        )
    else:
        settings = base
        spark_model = trees.make_estimator(settings).fit(std)
    spark_model.setPredictionCol("prediction")
    stages.append(spark_model)
    model = FareModel(name, PipelineModel(stages))
    return FitResult(model, search=search, settings=settings, spark_model=spark_model)


def fit_family(name: str, data: PreparedData, **kw) -> FitResult:
    if FAMILY_KEYS[name] in ("linear", "ridge", "lasso"):
        return fit_linear_family(name, data, **kw)
    return fit_tree_family(name, data, **kw)


def evaluate(model: FareModel, data: PreparedData) -> DataFrame:
    """model_name, split, n, mae, rmse, r2 of the model's predictions on both splits."""
    scored = model.predict(data.rows)
    return regression_metrics(scored).select(F.lit(model.name).alias("model_name"), "*")


def _metadata(data: PreparedData, metrics: DataFrame) -> dict:
    """What the store keeps about a model: its columns, split sizes and errors."""
    meta = {"n_train": data.n_train, "n_test": data.n_test, "feature_columns": list(FEATURE_COLUMNS), "target_column": TARGET_COLUMN}
    for r in metrics.collect():
        meta |= {f"{r['split']}_{m}": r[m] for m in ("mae", "rmse", "r2")}
    return meta


def _stage_and_score(spark: SparkSession, data: PreparedData, model: FareModel, store_dir: str) -> tuple[StagedModel, DataFrame]:
    """Write the model, load it again, and store its prediction for every row, once for all reports."""
    staged = stage_model(spark, store_dir, model)
    path = new_work_dir(spark, "predictions")
    staged.model.predict(data.rows).select("trip_id", "split", TARGET_COLUMN, "prediction").write.parquet(path)
    return staged, spark.read.parquet(path)


def train_fare_model(
    spark: SparkSession,
    data: PreparedData,
    family: str,
    store_dir: str,
    runs: DataFrame | None = None,
    reports_dir: str | None = None,
    **fit_kw,
) -> tuple[DataFrame, FitResult]:
    """Fit ``family``, save it with scaler and metadata, and evaluate the saved model.

    Metrics and reports come from one scoring pass of the reloaded model, so
    they describe exactly what serving will use. An earlier model of that name
    is replaced at the end, once all this has succeeded. The run is appended to
    the run registry; residual and actual-versus-predicted tables of the test
    split are written under ``reports_dir``.
    """
    result = fit_family(family, data, **fit_kw)
    staged, scored = _stage_and_score(spark, data, result.model, store_dir)
    metrics = regression_metrics(scored).select(F.lit(family).alias("model_name"), "*")
    meta = _metadata(data, metrics)
    if reports_dir:
        test = scored.where(F.col("split") == "test")
        residual_histogram(test).write.mode("overwrite").parquet(f"{reports_dir}/residual_histogram")
        actual_vs_predicted(test).write.mode("overwrite").parquet(f"{reports_dir}/actual_vs_predicted")
    publish_model(spark, staged, meta)
    record_run(spark, f"{store_dir}/_runs", runs, family, "ok", meta)
    return metrics, result


def train_custom_model(
    spark: SparkSession,
    data: PreparedData,
    name: str,
    regressor: Estimator,
    evaluator: Callable[[Column, Column], dict[str, Column]],
    store_dir: str,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Train, evaluate and store a caller's own regressor like the built-in families.

    ``regressor`` is any Spark ML estimator, or a pipeline of them. It learns
    from the train rows with the column ``fare_amount``, the standardised
    features as ``z_<feature>`` and as the vector ``_features``, and its model
    must add ``prediction``. ``evaluator`` turns the columns of actual and
    predicted fares into aggregates by name, taken over each whole split.

    Returns model_name, split, metric, n and value. If fitting, saving or
    evaluating fails, an earlier model of that name stays in use.
    """
    inputs = [scaler_stage(data.scaler.means, data.scaler.scales), VectorAssembler(inputCols=[f"z_{c}" for c in FEATURE_COLUMNS], outputCol=trees.VECTOR_COL)]
    fitted = regressor.fit(PipelineModel(inputs).transform(data.train))
    staged, scored = _stage_and_score(spark, data, FareModel(name, PipelineModel([*inputs, fitted])), store_dir)
    own = evaluator(F.col(TARGET_COLUMN), F.col("prediction"))
    found = scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *[value.cast("double").alias(f"metric_{i}") for i, value in enumerate(own.values())]).collect()
    rows = [(name, r["split"], metric, r["n"], r[f"metric_{i}"]) for r in found for i, metric in enumerate(own)]
    meta = _metadata(data, regression_metrics(scored)) | {"own_metrics": {f"{split}_{metric}": value for _, split, metric, _, value in rows}}
    publish_model(spark, staged, meta)
    record_run(spark, f"{store_dir}/_runs", runs, name, "ok", meta)
    return spark.createDataFrame(rows, "model_name string, split string, metric string, n bigint, value double")


def compare_models(
    spark: SparkSession,
    data: PreparedData,
    store_dir: str,
    families=MODEL_FAMILIES,
    runs: DataFrame | None = None,
    reports_dir: str | None = None,
) -> DataFrame:
    """Train every family on the same prepared split; one metrics row per model and split."""
    frames = []
    for fam in families:
        rd = f"{reports_dir}/{FAMILY_KEYS[fam]}" if reports_dir else None
        metrics, _ = train_fare_model(spark, data, fam, store_dir, runs, rd)
        frames.append(spark.createDataFrame(metrics.collect(), metrics.schema))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    if reports_dir:
        out.write.mode("overwrite").parquet(f"{reports_dir}/metrics")
    return out


# ---------------------------------------------------------------- table-level entry points


def _prepared(spark: SparkSession, data_dir: str, purpose: str) -> tuple[PreparedData, str]:
    work = new_work_dir(spark, purpose)
    return prepare_and_split(spark, processed_trips(spark, data_dir), work), work


def run_prepare_features(spark, data_dir):
    return prepare_features(processed_trips(spark, data_dir))


def run_train_test_split(spark, data_dir):
    return train_test_split(prepare_features(processed_trips(spark, data_dir))).select("trip_id", "split")


def run_standardize(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "standardize")
    cols = ["trip_id", "split", *FEATURE_COLUMNS, TARGET_COLUMN]
    return data.standardized().select(*cols)


def _terms_frame(spark, terms) -> DataFrame:
    return spark.createDataFrame(
        [(int(p), t, float(v)) for p, t, v in terms], "position bigint, term string, value double"
    )


def run_linear_regression(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "linear")
    fit = fit_linear_family("Linear Regression", data).linear_fit
    return _terms_frame(spark, fit.terms())


def run_ridge_regression(spark, data_dir, alpha: float = 1.0):
    data, _ = _prepared(spark, data_dir, "ridge")
    fit = fit_linear_family("Ridge Regression", data, alpha=alpha).linear_fit
    terms = fit.terms() + [(18, "alpha", fit.alpha)]
    return _terms_frame(spark, terms)


def run_lasso_regression(spark, data_dir, alpha: float = 1.0):
    data, _ = _prepared(spark, data_dir, "lasso")
    fit = fit_linear_family("Lasso Regression", data, alpha=alpha).linear_fit
    terms = fit.terms() + [(18, "alpha", fit.alpha), (19, "zero_count", float(fit.zero_count))]
    return _terms_frame(spark, terms)


def run_ridge_cv(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "ridge-cv")
    table = fit_linear_family("Ridge Regression", data).search
    return spark.createDataFrame(
        [(int(r.k), float(r.alpha), float(r.loo_mse), bool(r.chosen)) for r in table.itertuples()],
        "k bigint, alpha double, loo_mse double, chosen boolean",
    )


def run_lasso_cv(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "lasso-cv")
    table = fit_linear_family("Lasso Regression", data).search
    return spark.createDataFrame(
        [(int(r.k), float(r.alpha), float(r.cv_mse), bool(r.chosen)) for r in table.itertuples()],
        "k bigint, alpha double, cv_mse double, chosen boolean",
    )


def run_top_coefficients(spark, data_dir, family: str = "Linear Regression", k: int = 5):
    data, _ = _prepared(spark, data_dir, "top-coefficients")
    fit = fit_linear_family(family, data, alpha=None if family == "Linear Regression" else 1.0).linear_fit
    ranked = sorted(
        enumerate(zip(fit.columns, fit.weights)), key=lambda t: (-abs(float(t[1][1])), t[0])
    )[:k]
    return spark.createDataFrame(
        [(r + 1, c, float(w)) for r, (_, (c, w)) in enumerate(ranked)],
        "rank bigint, feature string, coefficient double",
    )


def _split_metrics_rows(model: FareModel, data: PreparedData) -> dict:
    return {r["split"]: r for r in evaluate(model, data).collect()}


def run_decision_tree(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "decision-tree")
    res = fit_tree_family("Decision Tree", data)
    m = _split_metrics_rows(res.model, data)
    rows = [
        (s, res.settings.max_depth, res.settings.min_leaf, res.spark_model.depth, m[s]["n"], m[s]["mae"], m[s]["rmse"], m[s]["r2"])
        for s in ("train", "test") if s in m
    ]
    return spark.createDataFrame(
        rows,
        "split string, max_depth bigint, min_leaf bigint, tree_depth bigint, n bigint, mae double, rmse double, r2 double",
    )


def run_random_forest(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "random-forest")
    res = fit_tree_family("Random Forest", data)
    m = _split_metrics_rows(res.model, data)
    rows = [
        (s, res.settings.max_depth, res.settings.min_leaf, res.spark_model.getNumTrees, m[s]["n"], m[s]["mae"], m[s]["rmse"], m[s]["r2"])
        for s in ("train", "test") if s in m
    ]
    return spark.createDataFrame(
        rows,
        "split string, max_depth bigint, min_leaf bigint, n_trees bigint, n bigint, mae double, rmse double, r2 double",
    )


def run_gradient_boosting(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "gradient-boosting")
    res = fit_tree_family("Gradient Boosting", data)
    m = _split_metrics_rows(res.model, data)
    rows = [
        (s, res.settings.n_trees, res.settings.learning_rate, res.settings.max_depth, m[s]["n"], m[s]["mae"], m[s]["rmse"], m[s]["r2"])
        for s in ("train", "test") if s in m
    ]
    return spark.createDataFrame(
        rows,
        "split string, n_trees bigint, learning_rate double, max_depth bigint, n bigint, mae double, rmse double, r2 double",
    )


def run_grid_search(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "grid-search")
    res = fit_tree_family("Decision Tree", data)
    t = res.search
    return spark.createDataFrame(
        [(int(r.max_depth), int(r.min_leaf), float(r.cv_rmse), int(r.rank), bool(r.chosen)) for r in t.itertuples()],
        "max_depth bigint, min_leaf bigint, cv_rmse double, rank bigint, chosen boolean",
    )


def run_tree_summary(spark, data_dir):
    data, _ = _prepared(spark, data_dir, "tree-summary")
    res = fit_tree_family("Decision Tree", data)
    tm = res.spark_model
    return spark.createDataFrame(
        [(int(tm.depth), int((tm.numNodes + 1) // 2), int(res.settings.max_depth), int(res.settings.min_leaf))],
        "tree_depth bigint, n_leaves bigint, max_depth bigint, min_leaf bigint",
    )


def run_top_importances(spark, data_dir, family: str = "Decision Tree", k: int = 5):
    data, _ = _prepared(spark, data_dir, "top-importances")
    res = fit_tree_family(family, data)
    imps = trees.importances(res.spark_model)
    ranked = sorted(enumerate(imps), key=lambda t: (-t[1][1], t[0]))[:k]
    return spark.createDataFrame(
        [(r + 1, c, float(v)) for r, (_, (c, v)) in enumerate(ranked)],
        "rank bigint, feature string, importance double",
    )


def run_train_fare_model(spark, data_dir, family: str = "Gradient Boosting"):
    data, work = _prepared(spark, data_dir, "train")
    runs = spark.read.parquet(table_path(data_dir, "model_runs"))
    metrics, _ = train_fare_model(spark, data, family, f"{work}/store", runs, f"{work}/reports")
    return metrics


def run_compare_models(spark, data_dir):
    data, work = _prepared(spark, data_dir, "compare")
    runs = spark.read.parquet(table_path(data_dir, "model_runs"))
    return compare_models(spark, data, f"{work}/store", runs=runs, reports_dir=f"{work}/reports")


def run_train_distance_line(spark, data_dir):
    """The simplest fare model, a straight line over the distance, as a bar for all others.

    Reports its largest error and its mean error relative to the fare.
    """
    data, work = _prepared(spark, data_dir, "distance-line")
    distance = VectorAssembler(inputCols=["z_dist_travel_km"], outputCol="distance")
    line = LinearRegression(featuresCol="distance", labelCol=TARGET_COLUMN, solver="normal", regParam=0.0)

    def errors(actual: Column, predicted: Column) -> dict[str, Column]:
        return {"max_error": F.max(F.abs(actual - predicted)), "relative_error": F.avg(F.abs(actual - predicted) / actual)}

    return train_custom_model(spark, data, "distance_line", Pipeline(stages=[distance, line]), errors, f"{work}/store")


def run_save_model(spark, data_dir, family: str = "Linear Regression"):
    data, work = _prepared(spark, data_dir, "save")
    runs = spark.read.parquet(table_path(data_dir, "model_runs"))
    store = f"{work}/store"
    train_fare_model(spark, data, family, store, runs)
    return stored_metadata(spark, store, [family])


def run_load_model(spark, data_dir, family: str = "Linear Regression"):
    data, work = _prepared(spark, data_dir, "load")
    store = f"{work}/store"
    train_fare_model(spark, data, family, store)
    model = load_model(spark, store, family)
    test = data.rows.where(F.col("split") == "test")
    return model.predict(test).select("trip_id", F.col("prediction").alias("predicted"))
