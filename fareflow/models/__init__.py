"""Fare models: feature preparation, split, scaling, fitting, evaluation and storage.

Heavy work (moments, cross-validation folds, tree growing, scoring) runs on the
executors; only model-sized results (17 x 17 moment matrices, coefficients,
trees) come back to the Spark driver.
"""
