"""Reports and edge cases with expected values worked out by hand, on made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fareflow.models import store
from fareflow.models.prepare import fit_scaler
from fareflow.operators.summaries import correlation_pairs
from fareflow.plans import reports
from fareflow.sources.delimited import read_delimited, write_delimited
from fareflow.sources.trips import SchemaMismatchError, read_raw_trips
from fareflow.streaming.hourly import hourly_from_segments, start_hourly_stream


def test_fare_per_km(spark):
    trips = spark.createDataFrame([(1, 9, 1, 10.0, 1.0), (1, 9, 1, 20.0, 4.0), (1, None, 0, 5.0, 1.0)], "dayofweek long, hour long, is_rush_hour long, fare_amount double, dist_travel_km double")
    assert [tuple(r) for r in reports.fare_per_km_by_hour(trips).collect()] == [(1, 9, 1, 2, 7.5, 6.0)]


def test_area_flows(spark):
    rows = [(40.64522, -73.78163, 40.7, -73.9, f, 2.0) for f in (1.0, 4.0)] + [(50.0, -73.0, 40.7, -73.9, 9.0, 1.0)]
    trips = spark.createDataFrame(rows, "pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double, fare_amount double, dist_travel_km double")
    (row,) = reports.area_flows(trips).collect()
    assert (row.pickup_lat_cell, row.pickup_lon_cell, row.trips, row.median_fare, row.avg_km) == (4064, -7379, 2, 2.5, 2.0)
    (row,) = reports.area_flows(trips.withColumn("fare_amount", F.expr("nullif(fare_amount, 4)"))).collect()
    assert (row.trips, row.median_fare) == (2, 1.0)
    assert reports.area_flows(trips.where("fare_amount = 9")).count() == 0


def test_travel_speeds_leave_out_reversed_clocks(spark):
    t = dt.datetime(2018, 1, 6, 12)
    trips = spark.createDataFrame([(i, t, 0, 12, 1, 12.0) for i in (1, 2, 3)], "trip_id long, pickup_datetime timestamp_ntz, is_rush_hour long, hour long, is_weekend long, dist_travel_km double")
    ends = spark.createDataFrame([(1, t + dt.timedelta(minutes=60)), (1, t + dt.timedelta(minutes=60)), (2, t), (3, None)], "row_no long, dropoff_datetime timestamp_ntz")
    (row,) = reports.travel_speeds(trips, ends).collect()
    assert (row.trips, row.assumed_kmh, row.median_kmh, row.median_minutes, row.median_estimate, row.median_abs_error) == (1, 24.0, 12.0, 60.0, 30.0, 30.0)


def test_travel_speeds_do_not_depend_on_the_session_zone(spark):
    # Clocks in New York jumped from two to three that night; wall-clock times didn't.
    trips = spark.createDataFrame([(1, dt.datetime(2015, 3, 8, 1, 50), 0, 1, 1, 12.0)], "trip_id long, pickup_datetime timestamp_ntz, is_rush_hour long, hour long, is_weekend long, dist_travel_km double")
    ends = spark.createDataFrame([(1, dt.datetime(2015, 3, 8, 3, 10))], "row_no long, dropoff_datetime timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert reports.travel_speeds(trips, ends).first().median_minutes == 80.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("text", ["12d", "0x1F", "1_000", "twelve"])
def test_text_that_is_no_number_fails_by_column(spark, tmp_path, text):
    (tmp_path / "trips.csv").write_text(f"key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count,row_no\nk,{text},,1.5e1, 2 ,-.5,+3.,1,1\n")
    with pytest.raises(Exception, match="fare_amount"):
        read_raw_trips(spark, str(tmp_path / "trips.csv"), "csv").collect()


def test_travel_speeds_hold_no_group_in_one_task(spark):
    t = dt.datetime(2018, 1, 6, 12)
    trips = spark.createDataFrame([(i, t, 1, 12, 1, float(i)) for i in range(1, 5)], "trip_id long, pickup_datetime timestamp_ntz, is_rush_hour long, hour long, is_weekend long, dist_travel_km double")
    ends = spark.createDataFrame([(i, t + dt.timedelta(minutes=60)) for i in range(1, 5)], "row_no long, dropoff_datetime timestamp_ntz")
    speeds = reports.travel_speeds(trips, ends)
    assert "median(" not in speeds._jdf.queryExecution().toString()
    assert [(r.trips, r.assumed_kmh, r.median_kmh, r.median_minutes) for r in speeds.collect()] == [(4, 14.0, 2.5, 60.0)]


def test_constant_columns(spark):
    df = spark.createDataFrame([(-73.78163, float(i), 1.1 if i < 7 else 2.2) for i in range(8)], "a double, b double, c double").where("b < 7")
    assert fit_scaler(df, ["a"]).scales == (1.0,)
    # c is constant only where b is present.
    pairs = spark.createDataFrame([(1.0, 0.3), (2.0, 0.3), (4.0, 0.3), (None, 0.7)], "b double, c double")
    r = {(x.col_a, x.col_b): x.r for x in correlation_pairs(pairs, ["b", "c"]).collect()}
    assert r[("b", "c")] is None and r[("c", "b")] is None and r[("c", "c")] == 1.0


def test_model_names_do_not_share_a_folder(spark, tmp_path):
    names = ["GB v1", "GB-v1", "模型", "модель"]
    for i, name in enumerate(names):
        store.save_model(spark, str(tmp_path), store.linear_terms_model(name, float(i), {}), {})
    for i, name in enumerate(names):
        found = store.load_model(spark, str(tmp_path), name)
        assert found.name == name and f" {float(i)!r}D" in found.pipeline.stages[1].getStatement()
    with pytest.raises(store.ModelNotFoundError):
        store.load_model(spark, str(tmp_path), "gb v1")


def test_skipped_hour_survives_text(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2015-03-08 02:30:00' AS t, 1.5D AS x")
        write_delimited(df, f"{tmp_path}/out")
        assert read_delimited(spark, f"{tmp_path}/out", df.schema).select(F.col("t").cast("string")).first()[0] == "2015-03-08 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


HEADER = ",key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count\n"


def test_missing_values_in_exports(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + '1,"k, ""1""\nx",NA,N/A,1.5,n/a,null,,None\n')
    (row,) = read_raw_trips(spark, str(tmp_path / "a.csv"), "csv").collect()
    assert tuple(row) == (1, 'k, "1"\nx', None, None, 1.5, None, None, None, None)
    (tmp_path / "b.csv").write_text(HEADER + "1,k,Na,t,1,1,1,1,1\n")
    with pytest.raises(Exception, match="fare_amount"):
        read_raw_trips(spark, str(tmp_path / "b.csv"), "csv").collect()


def test_trip_dated_far_ahead_discards_nothing(spark, tmp_path):
    columns = "_c0 long, key string, fare_amount double, pickup_datetime string, pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count long"
    os.makedirs(tmp_path / "in")
    for i, year in enumerate((2012, 2018, 2012)):
        rows = [(i, "k", 9.0 + i, f"{year}-05-0{i + 1} 10:20:00 UTC", -73.98, 40.75, -73.95, 40.78, 1)]
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        start_hourly_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state"), max_files=1).awaitTermination()
    hours = hourly_from_segments(spark, str(tmp_path / "out")).collect()
    assert [(h.window_start.year, h.trips) for h in hours] == [(2012, 1), (2012, 1), (2018, 1)]
    spark.createDataFrame([(1, "k")], "row_no long, key string").write.parquet(str(tmp_path / "bad"))
    with pytest.raises(SchemaMismatchError, match="fare_amount"):
        start_hourly_stream(spark, str(tmp_path / "bad"), str(tmp_path / "o"), str(tmp_path / "s"))
