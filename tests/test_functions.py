"""Column functions and single operators on small hand-built rows, odd values included."""

import math

import pytest
from pyspark.sql import functions as F

from fareflow.functions import bearing_deg, format_fixed, haversine_km, parse_wall_clock
from fareflow.functions.text import clean_key
from fareflow.operators import cleaning, summaries, profile
from fareflow.operators.features import rush_hour_flag_expr, calendar_parts, weekend_flag_expr


def test_haversine_and_bearing_examples(spark):
    rows = [
        (40.758, -73.9855, 40.6413, -73.7781, 21.773376, 126.514687),
        (40.0, -74.0, 41.0, -74.0, 111.194927, 0.0),
        (41.0, -74.0, 40.0, -74.0, 111.194927, 180.0),
        (0.0, 1.0, 0.0, 0.0, 111.194927, 270.0),
        (40.7, -73.9, 40.7, -73.9, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, dist double, brg double")
    got = df.select(
        haversine_km("a", "b", "c", "d").alias("km"), bearing_deg("a", "b", "c", "d").alias("deg"), "dist", "brg"
    ).collect()
    for r in got:
        assert r.km == pytest.approx(r.dist, abs=1e-6)
        assert r.deg == pytest.approx(r.brg, abs=1e-6)


def test_haversine_null_and_symmetric(spark):
    df = spark.createDataFrame([(40.1, -73.2, None, -74.0), (40.1, -73.2, 40.9, -74.0)], "a double, b double, c double, d double")
    r = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    assert r[0].x is None
    assert r[1].x == pytest.approx(r[1].y, rel=1e-12)


def test_parse_wall_clock_accepts_and_rejects(spark):
    # Made-up time texts covering every accepted spelling and typical junk.
    cases = {
        "2015-05-10 19:52:06 UTC": "2015-05-10 19:52:06",
        "2015-05-10T19:52:06Z": "2015-05-10 19:52:06",
        "2015-05-10 19:52:06": "2015-05-10 19:52:06",
        "2015-05-10 19:52:06+00:00": "2015-05-10 19:52:06",
        "  2015-05-10 19:52:06.25 UTC ": "2015-05-10 19:52:06.250000",
        " 2014-07-04 21:15:00 UTC": "2014-07-04 21:15:00",
        "2016-02-30 10:00:00": None,
        "2015-13-01 08:00:00 UTC": None,
        "2015-01-01 24:00:00": None,
        "0000-01-01 00:00:00": None,
        "２０１５-01-01 10:00:00 UTC": None,
        "N/A": None,
        "": None,
        "   ": None,
        "junk": None,
        "2015-01-01 10:00:00.1234567": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_wall_clock(F.col("t")).cast("string").alias("p")).collect()}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert got[text].startswith(want.rstrip("0").rstrip(".")), (text, got[text])


def test_calendar_and_flags(spark):
    df = spark.createDataFrame([("2015-05-10 19:52:06 UTC",), ("junk",)], "t string")
    ts = parse_wall_clock(F.col("t"))
    cal = calendar_parts(ts)
    out = df.select(
        cal["hour"].alias("h"), cal["dayofweek"].alias("dow"),
        weekend_flag_expr(cal["dayofweek"]).alias("we"), rush_hour_flag_expr(cal["hour"]).alias("rush"),
    ).collect()
    assert (out[0].h, out[0].dow, out[0].we, out[0].rush) == (19, 7, 1, 1)
    assert (out[1].h, out[1].dow, out[1].we, out[1].rush) == (None, None, 0, 0)


def test_rush_hour_edges(spark):
    hours = [6, 7, 9, 10, 15, 16, 19, 20]
    df = spark.createDataFrame([(h,) for h in hours], "h long")
    got = [r.f for r in df.select(rush_hour_flag_expr(F.col("h")).alias("f")).collect()]
    assert got == [0, 1, 1, 0, 0, 1, 1, 0]


def test_filters_missing_value_rules(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.01,), (None,), (float("nan"),)], "fare_amount double")
    assert [r.fare_amount for r in cleaning.positive_filter(df).collect()] == [0.01]
    p = spark.createDataFrame([(0.0,), (1.0,), (4.0,), (5.0,), (None,), (float("nan"),)], "passenger_count double")
    assert sorted(r.passenger_count for r in cleaning.range_filter(p).collect()) == [1.0, 4.0]
    z = spark.createDataFrame([(0.0,), (-0.0,), (1.0,), (None,)], "x double")
    kept = [r.x for r in cleaning.nonzero_filter(z, ["x"]).collect()]
    assert sorted(kept, key=lambda v: (v is None, v or 0)) == [1.0, None]


def test_mean_impute_widens_integers(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "n long")
    assert [r.n for r in cleaning.mean_impute(df, ["n"]).collect()] == [1.0, 2.0, 1.5]
    empty = spark.createDataFrame([(None,), (None,)], "n double")
    assert [r.n for r in cleaning.mean_impute(empty, ["n"]).collect()] == [None, None]


def test_drop_duplicates_keeps_smallest_id(spark):
    rows = [
        (7, "k7", 5.0, "2015-01-01 00:00:00 UTC", -73.9, 40.7, -73.8, 40.6, 1),
        (3, "k3", 5.0, "2015-01-01 00:00:00 UTC", -73.9, 40.7, -73.8, 40.6, 1),
        (5, "k5", None, None, None, None, None, None, None),
        (9, "k9", None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "row_no long, key string, fare_amount double, pickup_datetime string, pickup_longitude double, "
        "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count long",
    )
    ids = sorted(r.trip_id for r in cleaning.drop_duplicates(df).collect())
    assert ids == [3, 5]
    cleaned = cleaning.clean_trips(df)
    assert [r.trip_id for r in cleaned.collect()] == [3]
    assert cleaning.clean_trips(cleaned.withColumnRenamed("trip_id", "row_no")).count() == 1


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (float("nan"),)], "x double")
    r = profile.describe_columns(df, ["x", "absent"]).collect()
    assert len(r) == 1
    assert (r[0]["count"], r[0].p25, r[0].p50, r[0].p75) == (4, 1.75, 2.5, 4.75)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 3.0), (2.0, None, 3.0), (3.0, 2.0, 3.0), (4.0, 7.0, 3.0), (None, 9.0, 3.0)],
        "x double, y double, c double",
    )
    rows = {(r.col_a, r.col_b): r.r for r in summaries.correlation_pairs(df, ["x", "y", "c"]).collect()}
    assert rows[("x", "y")] == pytest.approx(0.848555, abs=1e-6)
    assert rows[("y", "x")] == rows[("x", "y")]
    assert rows[("x", "x")] == 1.0
    assert rows[("x", "c")] is None and rows[("c", "c")] is None


def test_histogram_fixed_range_edges(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (24.9,), (25.0,), (26.0,)], "dist_travel_km double")
    h = {r.bin: r.trips for r in summaries.distance_histogram(df).collect()}
    assert len(h) == 50 and sum(h.values()) == 4
    assert (h[0], h[1], h[49]) == (1, 1, 2)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "fare_amount double")
    h = summaries.fare_histogram(df).collect()
    assert h[0].bin_start == 2.5 and h[-1].bin_end == pytest.approx(3.5)
    assert sum(r.trips for r in h) == 2


def test_box_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(1, v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)], "passenger_count long, fare_amount double")
    r = summaries.fare_box_by_passengers(df).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    a = summaries.fare_box_by_passengers(df, approx=True).collect()[0]
    assert a.n == 5 and a.outliers >= 1


def test_exact_half_even_rounding(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,), (-2.675,), (1.005,), (None,)], "x double")
    got = [r.s for r in df.select(format_fixed(F.col("x"), 2).alias("s")).collect()]
    # Python's formatting uses the exact binary value, ties to even.
    assert got[:5] == [f"{v:.2f}" for v in (2.675, 0.125, 0.375, -2.675, 1.005)]
    assert got[5] is None


def test_clean_key(spark):
    df = spark.createDataFrame([(" comfort",), ("XL",), ("Economy ",), ("premium",), (None,)], "k string")
    assert [r.c for r in df.select(clean_key(F.col("k")).alias("c")).collect()] == ["comfort", "xl", "economy", "premium", None]


def test_duplicate_count_matches_brute_force(spark):
    from collections import Counter

    rows = [
        (1, "a", None), (1, "a", None), (1, "a", 0.0), (1, None, 0.0), (1, None, 0.0), (1, None, 0.0),
        (2, "", 1.5), (2, " ", 1.5), (2, "", 1.5), (None, None, None), (None, None, None),
    ]
    df = spark.createDataFrame(rows, "a long, b string, c double")
    got = profile.duplicate_count(df).collect()[0]
    want = sum(n - 1 for n in Counter(rows).values())
    assert (got.duplicates, got.rows) == (want, len(rows))
    empty = spark.createDataFrame([], "a long")
    assert tuple(profile.duplicate_count(empty).collect()[0]) == (0, 0)
