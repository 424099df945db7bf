"""Tree models on Spark ML: regression tree, random forest, gradient boosting.

All are grown by ``growing``, which finds binned splits like those of Spark's own
learner, and are Spark models. Settings are chosen by cross-validation with a
hash fold column, so folds do not depend on partitioning.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS, SPLIT_SEED, TARGET_COLUMN
from fareflow.models.growing import Tree, TreeGrower
from fareflow.models.prepare import fold_expr
from fareflow.session import ensure_checkpoint_dir, new_work_dir

# Spark caps tree depth at 30; an unbounded tree is grown to that depth.
MAX_TREE_DEPTH = 30
# Candidate split thresholds per feature; more bins approach exact splits.
DEFAULT_MAX_BINS = 256
# Ensembles (forests, boosting) use Spark's default of 32 bins: forests grow
# many deep trees, each with a bins x features histogram for every open node,
# and boosting generalises better with coarser thresholds.
ENSEMBLE_MAX_BINS = 32

DECISION_TREE_GRID = {"max_depth": (8, 12, 16, 20), "min_leaf": (5, 10, 20)}
RANDOM_FOREST_GRID = {"max_depth": (16, 20), "min_leaf": (5, 10)}
BOOSTING_GRID = {"max_depth": (5, 7)}

VECTOR_COL = "_features"


@dataclass
class TreeSettings:
    """Hyper-parameters shared by the tree families, in the model's own terms."""

    family: str  # decision_tree, random_forest, gradient_boosting
    max_depth: int | None = None
    min_leaf: int = 1
    n_trees: int = 100
    learning_rate: float = 0.1
    max_bins: int = DEFAULT_MAX_BINS
    seed: int = SPLIT_SEED


def assemble(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Pack the feature columns into one vector column for Spark ML."""
    return VectorAssembler(inputCols=list(columns), outputCol=VECTOR_COL).transform(df)


def depth_limit(max_depth: int | None) -> int:
    """The depth to grow a tree to; an error if Spark can't grow one so deep."""
    if max_depth is None:
        return MAX_TREE_DEPTH
    if not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(f"tree depth {max_depth} is not between 0 and {MAX_TREE_DEPTH}")
    return max_depth


def make_estimator(s: TreeSettings, label: str = TARGET_COLUMN, prediction: str = "prediction"):
    """The Spark ML estimator of a single tree or a forest."""
    common = dict(
        featuresCol=VECTOR_COL,
        labelCol=label,
        predictionCol=prediction,
        maxDepth=depth_limit(s.max_depth),
        minInstancesPerNode=max(1, int(s.min_leaf)),
        maxBins=s.max_bins,
        seed=s.seed,
        maxMemoryInMB=256 if s.family == "random_forest" else 1024,
        cacheNodeIds=True,
    )
    if s.family == "decision_tree":
        return DecisionTreeRegressor(**common)
    if s.family == "random_forest":
        return RandomForestRegressor(
            numTrees=s.n_trees, featureSubsetStrategy="all", bootstrap=True, subsamplingRate=1.0, **common
        )
    raise ValueError(f"unknown tree family {s.family!r}")


def add_folds(df: DataFrame, salt: str = "cv:42:", folds: int = 3, key: str = "trip_id") -> DataFrame:
    """Add the integer ``fold`` column from MD5(salt + key) mod folds."""
    return df.withColumn("fold", fold_expr(F.col(key), salt, folds))


@dataclass
class TreeNodes:
    """The nodes of one fitted tree as arrays. A leaf is its own child."""

    prediction: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray


def tree_nodes(spark: SparkSession, model) -> list[TreeNodes]:
    """The nodes of a fitted tree or forest, read from the files that Spark saves it in."""
    path = new_work_dir(spark, "tree-nodes")
    model.save(path)
    saved = spark.read.parquet(f"{path}/data")
    saved = saved.select("treeID", "nodeData.*") if "treeID" in saved.columns else saved.select(F.lit(0).alias("treeID"), "*")
    rows = saved.select("treeID", "id", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"), F.try_element_at("split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"))
    nodes = rows.toPandas().sort_values(["treeID", "id"])
    found = []
    for _, t in nodes.groupby("treeID"):
        leaf = t.leftChild.to_numpy() < 0
        own = np.arange(len(t))
        found.append(
            TreeNodes(
                t.prediction.to_numpy(float),
                np.where(leaf, 0, t.feature.to_numpy()),
                np.where(leaf, 0.0, t.threshold.fillna(0.0).to_numpy(float)),
                np.where(leaf, own, t.leftChild.to_numpy()),
                np.where(leaf, own, t.rightChild.to_numpy()),
            )
        )
    return found


def depth_predictions(features: np.ndarray, trees: Sequence[TreeNodes], depths: Sequence[int]) -> np.ndarray:
    """What the trees would predict if they had only been grown to each of ``depths`` (rows by depths)."""
    out = np.zeros((len(features), len(depths)))
    rows = np.arange(len(features))
    for t in trees:
        at = np.zeros(len(features), np.int64)
        for level in range(max(depths) + 1):
            for i, depth in enumerate(depths):
                if depth == level:
                    out[:, i] += t.prediction[at]
            at = np.where(features[rows, t.feature[at]] <= t.threshold[at], t.left[at], t.right[at])
    return out / len(trees)


def depth_errors(model, rows: DataFrame, depths: Sequence[int], label: str = TARGET_COLUMN) -> list[float]:
    """RMSE on ``rows`` of the fitted model cut off at each of ``depths``, in one pass."""
    sent = rows.sparkSession.sparkContext.broadcast(tree_nodes(rows.sparkSession, model))

    def squares(batches):
        for pdf in batches:
            if len(pdf):
                error = depth_predictions(np.stack(pdf.x.to_numpy()), sent.value, depths) - pdf.y.to_numpy()[:, None]
                yield pd.DataFrame({"i": range(len(depths)), "n": len(pdf), "sse": (error**2).sum(axis=0)})

    parts = rows.select(vector_to_array(VECTOR_COL).alias("x"), F.col(label).cast("double").alias("y")).mapInPandas(squares, "i int, n long, sse double")
    found = {r.i: r.rmse for r in parts.groupBy("i").agg(F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse")).collect()}
    return [float(found[i]) for i in range(len(depths))]


def _ranked(rows: list[dict]) -> pd.DataFrame:
    """The settings with their rank by error (ties to the given order) and the best one flagged."""
    table = pd.DataFrame(rows)
    order = sorted(range(len(rows)), key=lambda i: (rows[i]["cv_rmse"], i))
    table["order"] = range(len(rows))
    table["rank"] = [order.index(i) + 1 for i in range(len(rows))]
    table["chosen"] = table["rank"] == 1
    return table


def _mean_errors(found: dict[tuple[int, int], list[float]], depths: Sequence[int], leaves: Sequence[int], folds: int) -> list[dict]:
    """One row per setting in grid order, from the errors by depth of each leaf size and fold."""
    return [
        {"max_depth": depth, "min_leaf": int(leaf), "cv_rmse": sum(found[leaf, f][i] for f in range(folds)) / folds}
        for i, depth in enumerate(depths)
        for leaf in leaves
    ]


def _best(table: pd.DataFrame, base: TreeSettings) -> TreeSettings:
    best = table.loc[table.chosen].iloc[0]
    return replace(base, max_depth=int(best.max_depth), min_leaf=int(best.min_leaf))


def grid_search(
    train: DataFrame,
    base: TreeSettings,
    grid: dict[str, Sequence],
    folds: int = 3,
    fold_salt: str = "cv:42:",
    label: str = TARGET_COLUMN,
    parallelism: int = 4,
):
    """Cross-validated RMSE of every grid setting; returns (table, best model, best settings).

    ``train`` holds the assembled feature vector, the label and ``trip_id``.
    A tree that may grow less deep is the top of one that may grow deeper, and
    so are the trees of a forest, as each node's split depends on its own rows
    alone. So each leaf size and fold takes one fit, at the greatest depth, and
    every smaller depth is scored on the way. The table has one row per
    setting in grid order with its mean validation RMSE, rank and the winner
    flagged; the winner is refitted on all of ``train``.
    """
    depths = [depth_limit(d) for d in grid.get("max_depth", [base.max_depth])]
    leaves = list(grid.get("min_leaf", [base.min_leaf]))
    data = add_folds(train, fold_salt, folds)
    if base.family == "decision_tree":
        grower = TreeGrower(data, VECTOR_COL, label, base.max_bins)
        # One leaf size at a time: each sends all rows to the tasks that finish its trees.
        by_leaf = {leaf: grower.depth_errors([Tree(int(leaf), fold) for fold in range(folds)], depths) for leaf in leaves}
        table = _ranked(_mean_errors({(leaf, fold): e for leaf, found in by_leaf.items() for fold, e in enumerate(found)}, depths, leaves, folds))
        settings = _best(table, base)
        like = make_estimator(settings, label).fit(train.limit(1))
        return table, grower.fit(settings.min_leaf, settings.max_depth, like), settings
    grower = TreeGrower(data, VECTOR_COL, label, base.max_bins)

    def forest(leaf: int, fold: int = -1) -> list[Tree]:
        return [Tree(int(leaf), fold, draw=base.seed * base.n_trees + i) for i in range(base.n_trees)]

    def errors(task: tuple[int, int]) -> list[float]:
        return grower.forest_errors(forest(*task), depths)

    tasks = [(leaf, fold) for leaf in leaves for fold in range(folds)]
    with ThreadPoolExecutor(parallelism) as pool:
        found = dict(zip(tasks, pool.map(errors, tasks), strict=True))
    table = _ranked(_mean_errors(found, depths, leaves, folds))
    settings = _best(table, base)
    # Few rows would leave some trees without any, and more tell no more about the settings.
    like = make_estimator(settings, label).fit(train.limit(100))
    return table, grower.fit_forest(forest(settings.min_leaf), settings.max_depth, like), settings


def boosted_model(fitted: Sequence, weight: float = 1.0) -> GBTRegressionModel:
    """One Spark model that adds up the predictions of regression trees, each times ``weight``."""
    sc = SparkContext._active_spark_context
    kinds = sc._jvm.org.apache.spark.ml.regression
    trees, weights = sc._gateway.new_array(kinds.DecisionTreeRegressionModel, len(fitted)), sc._gateway.new_array(sc._jvm.double, len(fitted))
    for i, tree in enumerate(fitted):
        trees[i], weights[i] = tree._java_obj, float(weight)
    return GBTRegressionModel(kinds.GBTRegressionModel(f"boosted_{uuid.uuid4().hex[:12]}", trees, weights, fitted[0].numFeatures))


def importances(model, columns: Sequence[str] = FEATURE_COLUMNS) -> list[tuple[str, float]]:
    """Feature importances (share of total squared-error reduction), in feature order.

    The trees of a boosting ensemble (a list) count by the error that they take
    away, so late trees that hardly help hardly weigh.
    """
    vec = (boosted_model(model) if isinstance(model, list) else model).featureImportances.toArray()
    return [(c, float(v)) for c, v in zip(columns, vec)]


# ---------------------------------------------------------------- boosting


def fit_boosting(
    train: DataFrame,
    settings: TreeSettings,
    label: str = TARGET_COLUMN,
    checkpoint_every: int = 10,
):
    """Squared-error gradient boosting from the training mean, on Spark regression trees.

    Starts from F0 = mean label; tree m is a regression tree of depth
    ``max_depth`` fitted to the residuals y - F_{m-1}, and F_m = F_{m-1} +
    learning_rate x tree_m. Spark's own booster gives its first tree full
    weight, which differs from this shrink-from-the-mean scheme, so the loop
    is written out here. The rows are binned once for all rounds; each round
    grows its tree from histograms that all tasks add up. What is left of the
    labels is cached and its lineage cut with a reliable checkpoint every
    ``checkpoint_every`` rounds. Returns (initial value, list of tree models).
    """
    ensure_checkpoint_dir(train.sparkSession)
    init = float(train.agg(F.avg(label)).first()[0])
    rows = train.select(VECTOR_COL, (F.col(label) - F.lit(init)).alias("_r"))
    depth, leaf = depth_limit(settings.max_depth), max(1, int(settings.min_leaf))
    one = make_estimator(replace(settings, family="decision_tree"), "_r", "_p").fit(rows.limit(1))
    grower = TreeGrower(rows, VECTOR_COL, "_r", settings.max_bins)
    return init, grower.boost(settings.n_trees, leaf, depth, settings.learning_rate, checkpoint_every, boosted_model([one] * settings.n_trees))


def boosting_stages(init: float, fitted, learning_rate: float):
    """Pipeline stages that score a fitted boosting ensemble: all trees as one model, then the starting value."""
    model = boosted_model(fitted, learning_rate).setFeaturesCol(VECTOR_COL).setPredictionCol("_boosted")
    return [model, SQLTransformer(statement=f"SELECT *, {init!r}D + _boosted AS prediction FROM __THIS__")]


def boosting_cv(
    train: DataFrame,
    base: TreeSettings,
    depths,
    folds: int = 3,
    fold_salt: str = "cv:42:",
    label: str = TARGET_COLUMN,
) -> pd.DataFrame:
    """Cross-validated RMSE of boosting for each tree depth (folds as in ``grid_search``)."""
    data = add_folds(train, fold_salt, folds).cache()
    rows = []
    for depth in depths:
        errs = []
        for f in range(folds):
            s = replace(base, max_depth=depth)
            init, fitted = fit_boosting(data.where(F.col("fold") != f), s, label)
            scored = data.where(F.col("fold") == f)
            for stage in boosting_stages(init, fitted, s.learning_rate):
                scored = stage.transform(scored)
            err = scored.agg(F.sqrt(F.avg((F.col(label) - F.col("prediction")) ** 2))).first()[0]
            errs.append(float(err))
        rows.append({"max_depth": depth, "min_leaf": base.min_leaf, "cv_rmse": sum(errs) / len(errs)})
    data.unpersist()
    return _ranked(rows)
