"""Whole jobs built from the operators: preprocessing, training, quoting, history.

Functions named ``run_<job>(spark, data_dir)`` read the service's tables from a
data folder (``<data_dir>/<table>.parquet``) and return the job's result
DataFrame; jobs that write take their output location from the shared work
folder (``spark.checkpoint.dir``).
"""
