"""Plan shapes and accounting invariants that matter at scale."""

import os

from pyspark.sql import functions as F

from fareflow.operators.profile import cleaning_audit
from fareflow.plans import preprocessing, quoting
from fareflow.models.store import linear_terms_model
from fareflow.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_slice_has_one_shuffle_and_no_python(spark, small_dir):
    plan = _plan(preprocessing.run_avg_fare_by_hour(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    processed = _plan(preprocessing.processed_trips(spark, small_dir))
    assert processed.count("Exchange") <= 1


def test_filters_reach_the_scan(spark, small_dir):
    df = preprocessing.processed_trips(spark, small_dir)
    plan = _formatted(df)
    assert "GreaterThanOrEqual(passenger_count,1)" in plan.split("PushedFilters: ")[1].split("\n")[0]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "key:" not in read_schema


def test_quoting_only_shuffles_on_request_id(spark, small_dir):
    model = linear_terms_model("rule", 2.5, {"dist_travel_km": 1.5})
    q = quoting.quote_requests(
        read_table(spark, small_dir, "trip_requests"), read_table(spark, small_dir, "ride_types"), model
    )
    plan = _plan(q)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert plan.count("Exchange hashpartitioning") <= 1


def test_audit_adds_up(spark, small_dir):
    raw = preprocessing.raw_trips(spark, small_dir)
    rows = cleaning_audit(raw).orderBy("step_no").collect()
    assert rows[0].rows_in == raw.count()
    for a, b in zip(rows, rows[1:]):
        assert a.rows_out == b.rows_in
        assert a.rows_out == a.rows_in - a.removed
    assert rows[-1].rows_out == preprocessing.processed_trips(spark, small_dir).count()
    assert rows[0].removed == 0 and rows[9].removed == 0


def test_cleaning_is_idempotent(spark, small_dir):
    once = preprocessing.run_clean_trips(spark, small_dir)
    again = preprocessing.cleaning.clean_trips(once.withColumnRenamed("trip_id", "row_no"))
    assert again.count() == once.count()


def test_request_and_trip_features_agree(spark, small_dir):
    from fareflow.operators.features import request_features

    req = read_table(spark, small_dir, "trip_requests").limit(50)
    f = request_features(req).where(F.col("pickup_latitude").isNotNull())
    as_trips = req.select(
        F.col("id").alias("trip_id"), F.lit(1.0).alias("fare_amount"),
        F.date_format("pickup_datetime", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("pickup_datetime"),
        F.col("pickup_lon").alias("pickup_longitude"), F.col("pickup_lat").alias("pickup_latitude"),
        F.col("dropoff_lon").alias("dropoff_longitude"), F.col("dropoff_lat").alias("dropoff_latitude"),
        "passenger_count",
    )
    t = preprocessing.features.engineer_features(as_trips).withColumnRenamed("trip_id", "id")
    cols = ["dist_travel_km", "bearing", "hour", "dayofweek", "is_rush_hour"]
    j = f.select("id", *cols).alias("a").join(t.select("id", *cols).alias("b"), "id")
    for c in cols:
        assert j.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0


def test_shared_profile_pass_equals_single_profiles(spark, small_dir):
    import math

    from fareflow.operators import profile

    def same(a, b):
        ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            for u, v in zip(x, y):
                if isinstance(u, float) and isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12), (x, y)
                else:
                    assert u == v, (x, y)

    raw = preprocessing.raw_trips(spark, small_dir)
    shared = preprocessing.raw_profiles(raw)
    same(shared["describe"], profile.describe_columns(raw))
    same(shared["target_correlation"], profile.target_correlation(raw))
    same(shared["null_counts"], profile.null_counts(raw))
    same(shared["shape"], profile.profile_shape(raw))
    cleaned = preprocessing.cleaned(spark, small_dir)
    shared_clean = preprocessing.cleaned_profiles(cleaned)
    values = cleaned.select(*preprocessing.VALUE_COLUMNS)
    same(shared_clean["target_correlation"], profile.target_correlation(values))
    same(shared_clean["describe"], profile.describe_columns(values))
