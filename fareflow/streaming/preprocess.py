"""Incremental preprocessing of a growing raw trip export.

The stream keeps no state. Each micro-batch is filtered, its copies are
collapsed onto the smallest row number, the features are added, and the rows
are written as the batch's segment. The processed
table is the segments compacted to one row per value key with the smallest
trip_id, so a copy arriving later never adds a row, and an earlier row number
arriving later replaces the trip's id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.config import VALUE_COLUMNS
from fareflow.operators.cleaning import default_recipe, distance_step
from fareflow.operators.features import engineer_features, trip_distance
from fareflow.plans.preprocessing import PROCESSED_COLUMNS
from fareflow.sources.trips import RAW_TRIP_SCHEMA, ingest_raw_trips
from fareflow.streaming.segments import read_segments, stream_source, write_segment

_UPDATE_SCHEMA = (
    "trip_id bigint, fare_amount double, pickup_datetime_text string, pickup_longitude double, "
    "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count bigint, "
    "pickup_datetime timestamp_ntz, hour bigint, day bigint, month bigint, year bigint, dayofweek bigint, "
    "dist_travel_km double, bearing double, pickup_dist_from_center double, dropoff_dist_from_center double, "
    "is_weekend bigint, is_rush_hour bigint"
)


def valid_rows(raw: DataFrame) -> DataFrame:
    """Rows passing every cleaning filter and the distance filter (stateless)."""
    keep = None
    for step in [*[s for s in default_recipe() if s.keep is not None], distance_step()]:
        keep = step.keep() if keep is None else (keep & step.keep())
    return trip_distance(raw).where(keep).drop("dist_travel_km")


def start_preprocess_stream(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    base_path: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental preprocessing query; its segments go to ``out_dir``."""
    raw = ingest_raw_trips(stream_source(spark, source, RAW_TRIP_SCHEMA, base_path, max_files))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        smallest = valid_rows(batch).groupBy(*VALUE_COLUMNS).agg(F.min("row_no").alias("trip_id"))
        rows = smallest.withColumn("pickup_datetime_text", F.col("pickup_datetime"))
        feats = engineer_features(rows)
        write_segment(
            feats.select(
                "trip_id", "fare_amount", "pickup_datetime_text", "pickup_longitude", "pickup_latitude",
                "dropoff_longitude", "dropoff_latitude", "passenger_count", "pickup_datetime",
                "hour", "day", "month", "year", "dayofweek", "dist_travel_km", "bearing",
                "pickup_dist_from_center", "dropoff_dist_from_center", "is_weekend", "is_rush_hour",
            ),
            out_dir,
            batch_id,
        )

    writer = (
        raw.writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def processed_from_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The processed table: one row per value key, with its smallest trip_id."""
    seg = read_segments(spark, out_dir, _UPDATE_SCHEMA)
    keys = ["fare_amount", "pickup_datetime_text", "pickup_longitude", "pickup_latitude",
            "dropoff_longitude", "dropoff_latitude", "passenger_count"]
    rest = [c for c in PROCESSED_COLUMNS if c not in keys and c != "trip_id"]
    best = seg.groupBy(*keys).agg(
        F.min_by(F.struct("trip_id", *rest), F.col("trip_id")).alias("r")
    )
    return best.select(F.col("r.trip_id").alias("trip_id"), *keys, *[F.col(f"r.{c}").alias(c) for c in rest]).select(
        *PROCESSED_COLUMNS
    )
