"""Running trip count and mean fare per clock hour, however late a trip arrives.

The counts are read off the table that incremental preprocessing keeps, which
holds every valid trip once. There is no watermark: one trip dated far ahead
of its neighbours would make it discard all that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.streaming.preprocess import processed_from_segments, start_preprocess_stream

start_hourly_stream = start_preprocess_stream


def hourly_from_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hours with trips so far: window_start, window_end, trips and avg_fare."""
    trips = processed_from_segments(spark, out_dir).where(F.col("pickup_datetime").isNotNull())
    # Cut as text: truncating would pass the wall-clock time through the session's zone.
    hour = F.concat(F.substring(F.col("pickup_datetime").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return (
        trips.groupBy(hour.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "trips", "avg_fare")
        .orderBy("window_start")
    )
