"""Raw trips to processed trips: ingest, clean, features, distance filter, reports.

As one lazy plan this is: Parquet scan (columns pruned, filters pushed) ->
partial aggregate -> one shuffle for the distinct -> final aggregate ->
projection of the eleven features -> filter. The job variant writes a staging
table of cleaned trips with features, so the cleaned-row profiles and the
processed table read it instead of recomputing the shuffle. The cleaning audit and
the long-trip count are observed while that table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.config import (
    COORDINATE_COLUMNS,
    DISTANCE_MAX_KM,
    DISTANCE_MIN_KM,
    ENGINEERED_COLUMNS,
    PASSENGERS_MAX,
    PASSENGERS_MIN,
    VALUE_COLUMNS,
)
from fareflow.operators import cleaning, features, profile, summaries
from fareflow.session import new_work_dir
from fareflow.sources.delimited import read_delimited, write_delimited
from fareflow.sources.tables import table_path
from fareflow.sources.trips import read_raw_trips

PROCESSED_COLUMNS = ("trip_id", *VALUE_COLUMNS, *ENGINEERED_COLUMNS)

PROCESSED_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType())]
    + [
        T.StructField(
            n,
            T.TimestampNTZType()
            if n == "pickup_datetime"
            else T.LongType()
            if n in ("passenger_count", "hour", "day", "month", "year", "dayofweek", "is_weekend", "is_rush_hour")
            else T.DoubleType(),
        )
        for n in (*VALUE_COLUMNS, *ENGINEERED_COLUMNS)
    ]
)


def distance_filter(
    trips: DataFrame, lo: float = DISTANCE_MIN_KM, hi: float = DISTANCE_MAX_KM
) -> DataFrame:
    """Keep trips whose length is in [lo, hi] km."""
    return cleaning.range_filter(trips, "dist_travel_km", lo, hi)


def cleaned_with_features(raw: DataFrame, audit: Observation | None = None) -> DataFrame:
    """Cleaned trips with all eleven features, before the distance filter.

    The pickup text is parsed once per raw row as an output of the
    de-duplicating aggregate (every row of a group has the same text, so
    ``min`` of the parse is the parse). Derived from an aggregate output, the
    calendar features are opaque to predicate pushdown: a later filter such
    as "hour is not null" is evaluated on the aggregated rows instead of being
    inlined, regex and all, into the scan filter once per predicate.

    With ``audit`` the recipe's filters follow the de-duplication, and the
    observation takes the totals of ``cleaning_audit`` in between.
    """

    def kept(trips: DataFrame) -> DataFrame:
        for step in cleaning.default_recipe():
            if step.keep is not None:
                trips = trips.where(step.keep())
        return trips

    trip = [
        F.min("row_no").alias("trip_id"),
        F.min(features.parse_wall_clock(F.col("pickup_datetime"))).alias("_pickup_ts"),
    ]
    if audit is None:
        grouped = kept(raw).groupBy(*VALUE_COLUMNS).agg(*trip)
    else:
        distinct = raw.groupBy(*VALUE_COLUMNS).agg(*trip, F.count(F.lit(1)).alias("copies"))
        grouped = kept(features.trip_distance(distinct).observe(audit, *profile.audit_totals()))
    parsed = grouped.drop("pickup_datetime").withColumnRenamed("_pickup_ts", "pickup_datetime")
    return features.engineer_features(parsed, parse_time=False).select(*PROCESSED_COLUMNS)


def preprocess(raw: DataFrame) -> DataFrame:
    """Processed trips: cleaned, featured and limited to plausible distances.

    Rows whose time text does not parse stay, with null calendar parts and
    both flags 0. The result does not depend on row order or partitioning.
    """
    return distance_filter(cleaned_with_features(raw))


def raw_profiles(raw: DataFrame) -> dict[str, DataFrame]:
    """The profiles taken of raw rows before cleaning.

    Row count, missing values, the zero-coordinate total, the describe
    moments, the brackets around the quartiles and the fare correlations come
    from one shared aggregation pass over the raw table; quartiles, duplicates
    and the zero-row listing need their own passes.
    """
    spark = raw.sparkSession
    totals = profile.column_totals(raw, describe=profile.DESCRIBE_DEFAULT, target="fare_amount")
    return {
        "shape": profile.profile_shape(raw, n_rows=totals["n_rows"]),
        "null_counts": profile.null_counts_from_totals(spark, totals),
        "duplicate_count": profile.duplicate_count(raw, n_rows=totals["n_rows"]),
        "describe": profile.describe_from_totals(raw, totals),
        "zero_coordinate_rows": profile.zero_coordinate_rows(raw, total=totals["zero_rows"]),
        "target_correlation": profile.target_correlation_from_totals(spark, totals),
    }


def cleaned_profiles(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The profiles taken again after cleaning (value columns only)."""
    values = cleaned.select(*VALUE_COLUMNS)
    spark = values.sparkSession
    totals = profile.column_totals(values, describe=profile.DESCRIBE_DEFAULT, target="fare_amount")
    return {
        "shape": profile.profile_shape(values, n_rows=totals["n_rows"]),
        "null_counts": profile.null_counts_from_totals(spark, totals),
        "duplicate_count": profile.duplicate_count(values, n_rows=totals["n_rows"]),
        "describe": profile.describe_from_totals(values, totals),
        "zero_counts": profile.zero_counts(values, totals=totals),
        "target_correlation": profile.target_correlation_from_totals(spark, totals),
    }


def run_preprocessing_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """The whole preprocessing job; returns the processed table as written.

    Writes under ``out_dir``: ``reports/raw/*`` and ``reports/cleaned/*``
    (profiles), ``reports/cleaning_audit``, ``reports/long_trip_count``,
    ``reports/charts`` (the chart summaries of the processed rows) and
    ``processed`` (the result, replacing earlier output).
    """
    for name, df in raw_profiles(raw).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/raw/{name}")

    # Both reports are counted while the staging table is written.
    audit, lengths = Observation(), Observation()
    stage_path = f"{out_dir}/_stage/cleaned_with_features"
    with_features = cleaned_with_features(raw, audit).observe(lengths, *profile.long_trip_totals())
    with_features.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    profile.cleaning_audit(raw, totals=audit.get).write.mode("overwrite").parquet(f"{out_dir}/reports/cleaning_audit")
    profile.long_trip_count(staged, totals=lengths.get).write.mode("overwrite").parquet(f"{out_dir}/reports/long_trip_count")

    for name, df in cleaned_profiles(staged).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/cleaned/{name}")

    processed_path = f"{out_dir}/processed"
    distance_filter(staged).write.mode("overwrite").parquet(processed_path)
    processed = spark.read.parquet(processed_path)
    summaries.eda_report(processed).write.mode("overwrite").parquet(f"{out_dir}/reports/charts")
    return processed


# ---------------------------------------------------------------- legacy recipe

LEGACY_COLUMNS = (
    "row_no",
    *VALUE_COLUMNS,
    "hour",
    "day",
    "month",
    "year",
    "dayofweek",
    "dist_travel_km",
    "is_weekend",
    "is_rush_hour",
)


def legacy_featured(raw: DataFrame) -> DataFrame:
    """The older recipe up to its features, before the distance filter."""
    kept = (
        raw.where(cleaning.is_positive(F.col("fare_amount")))
        .where(cleaning.in_range(F.col("passenger_count"), PASSENGERS_MIN, PASSENGERS_MAX))
        .where(cleaning.in_range(F.col("pickup_longitude"), -180, 180))
        .where(cleaning.in_range(F.col("dropoff_longitude"), -180, 180))
        .where(cleaning.in_range(F.col("pickup_latitude"), -90, 90))
        .where(cleaning.in_range(F.col("dropoff_latitude"), -90, 90))
        .where(cleaning.is_not_zero(COORDINATE_COLUMNS))
    )
    filled = cleaning.mean_impute(kept, ("dropoff_longitude", "dropoff_latitude"))
    parsed = features.parse_pickup_time(filled)
    cal = features.calendar_parts(F.col("pickup_datetime"))
    return (
        parsed.withColumns(cal)
        .transform(features.trip_distance)
        .withColumns(
            {
                "is_weekend": features.weekend_flag_expr(F.col("dayofweek")) == 1,
                "is_rush_hour": features.rush_hour_flag_expr(F.col("hour")) == 1,
            }
        )
        .select(*LEGACY_COLUMNS)
    )


def legacy_preprocess(raw: DataFrame) -> DataFrame:
    """The older recipe: row filters without de-duplication, fewer features.

    Keeps every raw row (repeats included) with a positive fare, 1-4
    passengers, coordinates in range and non-zero; fills missing dropoff
    coordinates with the mean of the rows kept so far; adds calendar parts,
    distance and boolean weekend and rush-hour flags; then keeps lengths in
    [0.01, 150] km.
    """
    return distance_filter(legacy_featured(raw))


def run_legacy_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Legacy job: profiles before and after, the long-trip count, and the write.

    Trips over 150 km are counted on the featured rows before the distance
    filter removes them, in the pass that writes the rest.
    """
    for name, df in raw_profiles(raw).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/raw/{name}")
    lengths = Observation()
    featured = legacy_featured(raw).observe(lengths, *profile.long_trip_totals())
    processed_path = f"{out_dir}/processed"
    distance_filter(featured).write.mode("overwrite").parquet(processed_path)
    processed = spark.read.parquet(processed_path)
    profile.long_trip_count(featured, totals=lengths.get).write.mode("overwrite").parquet(
        f"{out_dir}/reports/long_trip_count"
    )
    for name, df in cleaned_profiles(processed).items():
        df.write.mode("overwrite").parquet(f"{out_dir}/reports/cleaned/{name}")
    return processed


# ---------------------------------------------------------------- table-level entry points


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested raw trips of a data folder."""
    return read_raw_trips(spark, table_path(data_dir, "trip_records"))


def run_ingest_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_trips(spark, data_dir)


def run_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_columns(raw_trips(spark, data_dir))


def run_positive_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.positive_filter(raw_trips(spark, data_dir))


def run_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.range_filter(raw_trips(spark, data_dir))


def run_nonzero_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.nonzero_filter(raw_trips(spark, data_dir))


def run_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mean_impute(raw_trips(spark, data_dir))


def run_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_nulls(raw_trips(spark, data_dir))


def run_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_duplicates(raw_trips(spark, data_dir))


def run_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.cleaning_audit(raw_trips(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(raw_trips(spark, data_dir))


def run_parse_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).select(
        "trip_id",
        F.col("pickup_datetime").alias("pickup_datetime_text"),
        features.parse_wall_clock(F.col("pickup_datetime")).alias("pickup_datetime"),
    )


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.parse_pickup_time(cleaned(spark, data_dir))


def run_datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.datetime_features(_parsed(spark, data_dir)).select(
        "trip_id", "pickup_datetime", "hour", "day", "month", "year", "dayofweek"
    )


def run_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trip_distance(cleaned(spark, data_dir)).select("trip_id", "dist_travel_km")


def run_trip_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.trip_bearing(cleaned(spark, data_dir)).select("trip_id", "bearing")


def run_center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.center_distance(cleaned(spark, data_dir)).select(
        "trip_id", "pickup_dist_from_center", "dropoff_dist_from_center"
    )


def run_weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.datetime_features(_parsed(spark, data_dir))
    return features.weekend_flag(df).select("trip_id", "dayofweek", "is_weekend")


def run_rush_hour_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = features.datetime_features(_parsed(spark, data_dir))
    return features.rush_hour_flag(df).select("trip_id", "hour", "is_rush_hour")


def run_engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_with_features(raw_trips(spark, data_dir))


def processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips of a data folder, as one lazy plan."""
    return preprocess(raw_trips(spark, data_dir))


def run_preprocess_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole preprocessing job into a fresh work folder; return its output."""
    out_dir = new_work_dir(spark, "preprocess")
    return run_preprocessing_job(spark, raw_trips(spark, data_dir), out_dir)


def run_legacy_preprocess_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "legacy-preprocess")
    return run_legacy_job(spark, raw_trips(spark, data_dir), out_dir)


def run_write_processed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed trips as header CSV into a fresh folder and read it back."""
    out_dir = new_work_dir(spark, "processed-csv")
    path = f"{out_dir}/processed_trips_csv"
    write_delimited(processed_trips(spark, data_dir), path)
    return read_delimited(spark, path, PROCESSED_SCHEMA)


# ---- profiles


def run_profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_shape(raw_trips(spark, data_dir))


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(raw_trips(spark, data_dir))


def run_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_count(raw_trips(spark, data_dir))


def run_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(raw_trips(spark, data_dir))


def run_describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_columns(raw_trips(spark, data_dir), approx=True)


def run_zero_coordinate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.zero_coordinate_rows(raw_trips(spark, data_dir))


def run_zero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.zero_counts(cleaned(spark, data_dir))


def run_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.target_correlation(cleaned(spark, data_dir).drop("trip_id"))


def run_long_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.long_trip_count(cleaned_with_features(raw_trips(spark, data_dir)))


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.preview_rows(raw_trips(spark, data_dir))


# ---- chart summaries


def run_fare_histogram(spark, data_dir):
    return summaries.fare_histogram(processed_trips(spark, data_dir))


def run_distance_histogram(spark, data_dir):
    return summaries.distance_histogram(processed_trips(spark, data_dir))


def run_feature_histogram(spark, data_dir):
    return summaries.feature_histogram(processed_trips(spark, data_dir))


def run_fare_box_by_passengers(spark, data_dir):
    return summaries.fare_box_by_passengers(processed_trips(spark, data_dir))


def run_fare_box_by_passengers_approx(spark, data_dir):
    return summaries.fare_box_by_passengers(processed_trips(spark, data_dir), approx=True)


def run_fare_box_by_weekend(spark, data_dir):
    return summaries.fare_box_by_weekend(processed_trips(spark, data_dir))


def run_fare_box_by_rush_hour(spark, data_dir):
    return summaries.fare_box_by_rush_hour(processed_trips(spark, data_dir))


def run_trips_by_hour(spark, data_dir):
    return summaries.trips_by_hour(processed_trips(spark, data_dir))


def run_avg_fare_by_hour(spark, data_dir):
    return summaries.avg_fare_by_hour(processed_trips(spark, data_dir))


def run_trips_by_passengers(spark, data_dir):
    return summaries.trips_by_passengers(processed_trips(spark, data_dir))


def run_fare_vs_distance(spark, data_dir):
    return summaries.fare_vs_distance(processed_trips(spark, data_dir))


def run_fare_vs_distance_sample(spark, data_dir):
    return summaries.fare_vs_distance_sample(processed_trips(spark, data_dir))


def run_correlation_matrix(spark, data_dir):
    return summaries.correlation_matrix(processed_trips(spark, data_dir))


def run_eda_report(spark, data_dir):
    return summaries.eda_report(processed_trips(spark, data_dir))
