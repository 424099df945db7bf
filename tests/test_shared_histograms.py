"""Boosted trees grow from histograms that take one pass over the rows for each level."""

import numpy as np

from fareflow.models import trees


def test_each_level_of_a_boosted_tree_takes_one_stage(spark):
    """Short jobs cost more than the rows of a small table, so a level must not shuffle."""
    rng = np.random.default_rng(4)
    rows = [(float(a), float(b), float(a * b)) for a, b in rng.integers(0, 20, (600, 2))]
    points = trees.assemble(spark.createDataFrame(rows, "a double, b double, fare_amount double"), ["a", "b"]).cache()
    sc = spark.sparkContext

    def stages(n_trees: int) -> int:
        group = f"boosting {n_trees}"
        sc.setJobGroup(group, group)
        try:
            trees.fit_boosting(points, trees.TreeSettings("gradient_boosting", max_depth=3, n_trees=n_trees, max_bins=32))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        found = {i for job in tracker.getJobIdsForGroup(group) for i in tracker.getJobInfo(job).stageIds}
        return sum((info := tracker.getStageInfo(i)) is not None and info.numCompletedTasks > 0 for i in found)

    # Five more trees of three levels; a shuffle would make it two stages for each.
    assert (stages(7) - stages(2)) / (5 * 3) < 1.5
