"""Feature steps: calendar parts, trip geometry and time-of-week flags.

All eleven features are computed in one projection (``withColumns``), so the
geometry shares its radian conversions and everything stays in codegen.
The same column functions build features for trips and for quote requests,
which keeps training and serving formulas identical by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.config import (
    CITY_CENTER_LAT,
    CITY_CENTER_LON,
    EARTH_RADIUS_KM,
    RUSH_HOUR_WINDOWS,
    WEEKEND_DAYS,
)
from fareflow.functions.geo import bearing_deg, haversine_km
from fareflow.functions.timeparse import parse_wall_clock


def parse_pickup_time(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Replace the raw time text with a wall-clock timestamp; bad text gives null."""
    return df.withColumn(column, parse_wall_clock(F.col(column)))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """hour, day of month, month, year and ISO day of week (Monday 1 .. Sunday 7)."""
    return {
        "hour": F.hour(ts).cast("bigint"),
        "day": F.dayofmonth(ts).cast("bigint"),
        "month": F.month(ts).cast("bigint"),
        "year": F.year(ts).cast("bigint"),
        "dayofweek": (F.weekday(ts) + 1).cast("bigint"),
    }


def weekend_flag_expr(dayofweek: Column, weekend_days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """1 on weekend days, else 0; 0 when the day is unknown. Never null."""
    return F.when(dayofweek.isin(*weekend_days), 1).otherwise(0).cast("bigint")


def rush_hour_flag_expr(
    hour: Column, windows: Sequence[tuple[int, int]] = RUSH_HOUR_WINDOWS
) -> Column:
    """1 when the hour falls in an inclusive rush window, any day; else 0. Never null."""
    cond = None
    for lo, hi in windows:
        c = hour.between(lo, hi)
        cond = c if cond is None else (cond | c)
    return F.when(cond, 1).otherwise(0).cast("bigint")


def geometry(
    pickup_lat: Column,
    pickup_lon: Column,
    dropoff_lat: Column,
    dropoff_lon: Column,
    center_lat: float = CITY_CENTER_LAT,
    center_lon: float = CITY_CENTER_LON,
    radius_km: float = EARTH_RADIUS_KM,
) -> dict[str, Column]:
    """Trip length, bearing and the distance of each end from the city centre."""
    return {
        "dist_travel_km": haversine_km(pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, radius_km),
        "bearing": bearing_deg(pickup_lat, pickup_lon, dropoff_lat, dropoff_lon),
        "pickup_dist_from_center": haversine_km(
            center_lat, center_lon, pickup_lat, pickup_lon, radius_km
        ),
        "dropoff_dist_from_center": haversine_km(
            center_lat, center_lon, dropoff_lat, dropoff_lon, radius_km
        ),
    }


def feature_columns(
    ts: Column,
    pickup_lat: Column,
    pickup_lon: Column,
    dropoff_lat: Column,
    dropoff_lon: Column,
) -> dict[str, Column]:
    """All eleven engineered features, in model order, from named inputs."""
    cal = calendar_parts(ts)
    geo = geometry(pickup_lat, pickup_lon, dropoff_lat, dropoff_lon)
    return {
        **cal,
        **geo,
        "is_weekend": weekend_flag_expr(cal["dayofweek"]),
        "is_rush_hour": rush_hour_flag_expr(cal["hour"]),
    }


def datetime_features(df: DataFrame, column: str = "pickup_datetime") -> DataFrame:
    """Add hour, day, month, year and dayofweek from a parsed timestamp column."""
    return df.withColumns(calendar_parts(F.col(column)))


def trip_distance(df: DataFrame) -> DataFrame:
    """Add ``dist_travel_km``, pickup to dropoff."""
    return df.withColumn(
        "dist_travel_km",
        haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    )


def trip_bearing(df: DataFrame) -> DataFrame:
    """Add ``bearing`` from pickup to dropoff."""
    return df.withColumn(
        "bearing",
        bearing_deg("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"),
    )


def center_distance(
    df: DataFrame, center_lat: float = CITY_CENTER_LAT, center_lon: float = CITY_CENTER_LON
) -> DataFrame:
    """Add the distance of the pickup and of the dropoff from the city centre."""
    return df.withColumns(
        {
            "pickup_dist_from_center": haversine_km(
                center_lat, center_lon, "pickup_latitude", "pickup_longitude"
            ),
            "dropoff_dist_from_center": haversine_km(
                center_lat, center_lon, "dropoff_latitude", "dropoff_longitude"
            ),
        }
    )


def weekend_flag(df: DataFrame) -> DataFrame:
    """Add ``is_weekend`` from ``dayofweek``."""
    return df.withColumn("is_weekend", weekend_flag_expr(F.col("dayofweek")))


def rush_hour_flag(df: DataFrame) -> DataFrame:
    """Add ``is_rush_hour`` from ``hour``."""
    return df.withColumn("is_rush_hour", rush_hour_flag_expr(F.col("hour")))


def engineer_features(df: DataFrame, parse_time: bool = True) -> DataFrame:
    """Parse the pickup time (optionally) and add all eleven features in one pass."""
    ts = parse_wall_clock(F.col("pickup_datetime")) if parse_time else F.col("pickup_datetime")
    out = df.withColumn("pickup_datetime", ts) if parse_time else df
    return out.withColumns(
        feature_columns(
            F.col("pickup_datetime"),
            F.col("pickup_latitude"),
            F.col("pickup_longitude"),
            F.col("dropoff_latitude"),
            F.col("dropoff_longitude"),
        )
    )


def request_features(requests: DataFrame) -> DataFrame:
    """The sixteen model features for quote requests, with the training formulas.

    Request columns use short names (``pickup_lat`` ...); they are renamed to
    the trip names and then go through exactly the same feature functions.
    No row is dropped or validated here.
    """
    trips = requests.select(
        "id",
        "requested_at",
        F.col("pickup_lon").alias("pickup_longitude"),
        F.col("pickup_lat").alias("pickup_latitude"),
        F.col("dropoff_lon").alias("dropoff_longitude"),
        F.col("dropoff_lat").alias("dropoff_latitude"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        "pickup_datetime",
    )
    feats = feature_columns(
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("pickup_latitude"),
        F.col("pickup_longitude"),
        F.col("dropoff_latitude"),
        F.col("dropoff_longitude"),
    )
    return trips.withColumns(feats).drop("pickup_datetime")
