"""Boosted trees against rounds of Spark's own tree learner."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from fareflow.models import trees


def test_boosting_equals_rounds_of_sparks_trees_without_fitting_them(spark, monkeypatch):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 20, (2000, 3)) / 4
    rows = [(*map(float, r), float(10 * r[0] + 5 * r[1] * r[2] + e)) for r, e in zip(x, rng.normal(size=2000), strict=True)]
    points = trees.assemble(spark.createDataFrame(rows, "a double, b double, c double, fare_amount double"), ["a", "b", "c"]).cache()
    settings = trees.TreeSettings("gradient_boosting", max_depth=3, n_trees=4, learning_rate=0.5, max_bins=32)

    left = points.withColumn("left", F.col("fare_amount") - points.agg(F.avg("fare_amount")).first()[0])
    for _ in range(settings.n_trees):
        tree = DecisionTreeRegressor(featuresCol=trees.VECTOR_COL, labelCol="left", maxDepth=3, maxBins=32).fit(left)
        left = tree.transform(left).withColumn("left", F.col("left") - 0.5 * F.col("prediction")).drop("prediction")
    expected = left.agg(F.sqrt(F.avg(F.col("left") ** 2))).first()[0]

    fit, learned = DecisionTreeRegressor.fit, []
    monkeypatch.setattr(DecisionTreeRegressor, "fit", lambda self, data: learned.append(data.count()) or fit(self, data))
    init, fitted = trees.fit_boosting(points, settings, checkpoint_every=3)
    scored = points
    for stage in trees.boosting_stages(init, fitted, settings.learning_rate):
        scored = stage.transform(scored)
    assert scored.agg(F.sqrt(F.avg((F.col("fare_amount") - F.col("prediction")) ** 2))).first()[0] == pytest.approx(expected, rel=1e-6)
    assert learned == [1]  # for the settings alone
