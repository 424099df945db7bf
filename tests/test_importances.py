"""Importances of boosted trees count by the error that each tree takes away."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from fareflow.models.trees import importances


def test_late_small_trees_hardly_weigh(spark):
    # The first tree explains y by a; the second explains tiny leftovers by b.
    rows = [(float(i % 2), float(i // 2 % 2), 100.0 * (i % 2), 0.1 * (i // 2 % 2)) for i in range(40)]
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(rows, "a double, b double, y double, rest double"))
    trees = [DecisionTreeRegressor(labelCol=c, maxDepth=1).fit(df) for c in ("y", "rest")]
    shares = dict(importances(trees, ["a", "b"]))
    assert shares["a"] > 0.99 and abs(sum(shares.values()) - 1) < 1e-9
