"""The jobs that write reports beside their table: few passes, and the same reports as the single profiles."""

import pytest
from pyspark.sql import functions as F

from fareflow.operators import profile
from fareflow.plans import preprocessing
from fareflow.sources.trips import RAW_TRIP_SCHEMA

# Made-up trips: copies with and without their ids, missing values, zeros, one too long and one too short trip.
AT = "2015-03-02 08:15:00"
TRIPS = [
    (1, "a", 9.5, AT, -73.98, 40.75, -73.95, 40.78, 1),
    (1, "a", 9.5, AT, -73.98, 40.75, -73.95, 40.78, 1),
    (2, "b", 9.5, AT, -73.98, 40.75, -73.95, 40.78, 1),
    (3, None, 7.0, None, -73.99, 40.71, -73.97, 40.76, 2),
    (3, None, 7.0, None, -73.99, 40.71, -73.97, 40.76, 2),
    (4, "d", 8.0, "no time", -73.99, 40.72, -73.97, 40.76, 3),
    (5, "e", None, AT, -73.98, 40.75, -73.95, 40.78, 1),
    (6, "f", 5.0, AT, 0.0, -0.0, -73.95, 40.78, 1),
    (7, "g", 5.0, AT, -73.98, 40.75, None, None, 1),
    (8, "h", 5.0, AT, -73.98, 40.75, -73.98, 40.75, 1),
    (9, "i", 90.0, AT, -73.98, 40.75, -70.0, 44.0, 4),
    (10, "j", 5.0, AT, -73.98, 40.75, -73.95, 40.78, None),
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("trips", [TRIPS, []], ids=["odd", "empty"])
def test_reports_of_shared_passes_equal_single_profiles(spark, tmp_path, trips):
    raw = spark.createDataFrame(trips, RAW_TRIP_SCHEMA).repartition(3)
    report = lambda job, name: spark.read.parquet(f"{tmp_path}/{job}/reports/{name}")

    processed = preprocessing.run_preprocessing_job(spark, raw, f"{tmp_path}/now")
    cleaned = preprocessing.cleaned_with_features(raw)
    assert _rows(processed) == _rows(preprocessing.preprocess(raw))
    assert _rows(report("now", "cleaning_audit")) == _rows(profile.cleaning_audit(raw))
    assert _rows(report("now", "long_trip_count")) == _rows(profile.long_trip_count(cleaned))
    assert _rows(report("now", "cleaned/zero_counts")) == _rows(profile.zero_counts(cleaned))
    assert _rows(report("now", "raw/duplicate_count")) == [(2, 12) if trips else (0, 0)]

    processed = preprocessing.run_legacy_job(spark, raw, f"{tmp_path}/legacy")
    assert _rows(processed) == _rows(preprocessing.legacy_preprocess(raw))
    assert not (tmp_path / "legacy/_stage").exists()  # written once, not staged first
    assert _rows(report("legacy", "long_trip_count")) == _rows(profile.long_trip_count(preprocessing.legacy_featured(raw)))


@pytest.mark.parametrize(("job", "most"), [("run_preprocessing_job", 6), ("run_legacy_job", 7)])
def test_jobs_read_the_raw_trips_few_times(spark, tmp_path, job, most):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    raw = spark.createDataFrame(TRIPS, RAW_TRIP_SCHEMA).where(counted.asNondeterministic()("row_no"))
    getattr(preprocessing, job)(spark, raw, str(tmp_path))
    assert read.value <= most * len(TRIPS)
