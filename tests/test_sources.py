"""Ingest schema checks, the header-CSV round trip, and failing clearly on bad input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fareflow.models.prepare import prepare_features
from fareflow.models.store import ModelNotFoundError
from fareflow.plans import preprocessing
from fareflow.sources.delimited import read_delimited, write_delimited
from fareflow.sources.trips import SchemaMismatchError, ingest_raw_trips

RAW = (
    "row_no long, key string, fare_amount double, pickup_datetime string, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count long"
)


def _raw(spark, schema=RAW, rows=None):
    rows = rows or [(1, "k", float("nan"), "2015-01-01 00:00:00 UTC", -73.9, 40.7, -73.8, 40.6, 1)]
    return spark.createDataFrame(rows, schema)


def test_ingest_turns_nan_into_null_and_keeps_text(spark):
    out = ingest_raw_trips(_raw(spark)).collect()[0]
    assert out.fare_amount is None and out.pickup_datetime == "2015-01-01 00:00:00 UTC"


def test_ingest_accepts_blank_header_name_and_drops_extras(spark):
    df = _raw(spark).withColumnRenamed("row_no", "_c0").withColumn("tip_amount", F.lit(1.0))
    out = ingest_raw_trips(df)
    assert out.columns[0] == "row_no" and "tip_amount" not in out.columns


def test_ingest_names_missing_and_mistyped_columns(spark):
    with pytest.raises(SchemaMismatchError, match="passenger_count"):
        ingest_raw_trips(_raw(spark).drop("passenger_count"))
    bad = _raw(spark).withColumn("fare_amount", F.lit("12.5"))
    with pytest.raises(SchemaMismatchError, match="fare_amount"):
        ingest_raw_trips(bad)


def test_delimited_round_trip_replaces_folder(spark, small_dir):
    trips = preprocessing.processed_trips(spark, small_dir)
    path = os.path.join(tempfile.mkdtemp(prefix="fareflow-csv-"), "nested", "out")
    write_delimited(trips.limit(5), path)
    write_delimited(trips, path)
    back = read_delimited(spark, path, preprocessing.PROCESSED_SCHEMA)
    assert back.count() == trips.count()
    assert back.exceptAll(trips).count() == 0
    header = open(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))).readline()
    assert header.strip().split(",") == list(preprocessing.PROCESSED_COLUMNS)


def test_incomplete_rows_fail_unless_dropped(spark):
    df = preprocessing.processed_trips(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    with_null = df.limit(3).withColumn("hour", F.lit(None).cast("bigint"))
    assert prepare_features(with_null).count() == 0
    with pytest.raises(Exception, match="incomplete feature row"):
        prepare_features(with_null, drop_incomplete=False).collect()
