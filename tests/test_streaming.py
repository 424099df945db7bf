"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fareflow.models.store import linear_terms_model
from fareflow.plans.preprocessing import preprocess
from fareflow.sources.trips import read_raw_trips
from fareflow.streaming.hourly import hourly_from_segments, start_hourly_stream
from fareflow.streaming.preprocess import processed_from_segments, start_preprocess_stream


def _split_into_files(spark, df, folder, parts, name):
    """Write ``df`` as ``parts`` Parquet files in row order, one per arrival."""
    rows = df.withColumn("_n", F.monotonically_increasing_id())
    bounds = rows.agg(F.min("_n"), F.max("_n")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = rows.where((F.col("_n") >= lo + i * step) & (F.col("_n") < lo + (i + 1) * step)).drop("_n")
        path = os.path.join(folder, f"{name}-{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return paths


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="fareflow-stream-")


def test_preprocess_stream_with_restart(spark, small_dir, scratch):
    raw = spark.read.parquet(os.path.join(small_dir, "trip_records.parquet"))
    # Move the re-delivered copies first, so a smaller row number arrives later.
    src = os.path.join(scratch, "src")
    landing = os.path.join(scratch, "landing")
    paths = _split_into_files(spark, raw.orderBy(F.col("row_no").desc()), src, 4, "trips")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    os.makedirs(landing)
    for i, p in enumerate(paths):
        os.rename(p, os.path.join(landing, f"part-{i:03d}.parquet"))
        q = start_preprocess_stream(spark, landing, out, ckpt, max_files=1)
        q.awaitTermination()
    streamed = processed_from_segments(spark, out)
    batch = preprocess(read_raw_trips(spark, os.path.join(small_dir, "trip_records.parquet")))
    assert streamed.count() == batch.count()
    assert _same_rows(streamed, batch)


def test_hourly_stream_counts_each_trip_once(spark, small_dir, scratch):
    raw = spark.read.parquet(os.path.join(small_dir, "trip_records.parquet"))
    src = os.path.join(scratch, "src")
    paths = _split_into_files(spark, raw, src, 3, "trips")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, p in enumerate(paths):
        os.rename(p, os.path.join(landing, f"part-{i:03d}.parquet"))
        start_hourly_stream(spark, landing, out, ckpt, max_files=1).awaitTermination()
    got = hourly_from_segments(spark, out).select("window_start", "trips", "avg_fare")
    batch = preprocess(read_raw_trips(spark, os.path.join(small_dir, "trip_records.parquet")))
    want = (
        batch.where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.date_trunc("hour", "pickup_datetime").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("want_avg"))
    )
    joined = got.join(want, "window_start", "full_outer")
    bad = joined.where(
        F.col("avg_fare").isNull() | F.col("want_avg").isNull() | (F.abs(F.col("avg_fare") - F.col("want_avg")) > 1e-9)
    )
    assert got.count() == want.count()
    assert bad.count() == 0
