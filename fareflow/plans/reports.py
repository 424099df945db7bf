"""Reports for pricing and driver positioning over processed trips and the quote log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators.history import double_click_quotes
from fareflow.operators.joins import broadcast_if_small
from fareflow.operators.pricing import eta_expr, in_service_area_expr
from fareflow.operators.quantiles import counted_values, quantiles
from fareflow.plans.preprocessing import processed_trips
from fareflow.sources.tables import read_table

# Speeds that arrival estimates assume, in km/h.
RUSH_KMH, OTHER_KMH = 14.0, 24.0
CELLS_PER_DEGREE = 100


def fare_per_km_by_hour(trips: DataFrame) -> DataFrame:
    """Fare per kilometre by weekday and pickup hour: the mean over trips, and total fare over total distance."""
    return trips.where("hour is not null").groupBy("dayofweek", "hour").agg(
        F.max("is_rush_hour").alias("is_rush_hour"),
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("fare_amount") / F.col("dist_travel_km")).alias("mean_fare_per_km"),
        (F.sum("fare_amount") / F.sum("dist_travel_km")).alias("total_fare_per_km"),
    )


def area_flows(trips: DataFrame) -> DataFrame:
    """Trips, median fare and mean distance between cells of a hundredth of a degree, inside the service area."""
    ends = ("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")
    names = ("pickup_lat_cell", "pickup_lon_cell", "dropoff_lat_cell", "dropoff_lon_cell")
    inside = trips.where(in_service_area_expr(*ends))
    cells = [F.floor(F.col(c) * CELLS_PER_DEGREE).cast("bigint").alias(n) for c, n in zip(ends, names, strict=True)]
    km = F.sum("dist_travel_km").alias("km"), F.count("dist_travel_km").alias("n_km")
    # Counted by fare first, so that no task holds all fares of a busy pair of cells.
    fares = counted_values(inside.withColumn("cells", F.struct(*cells)), "cells", "fare_amount", *km)
    totals = fares.groupBy("cells").agg(F.sum("copies").alias("trips"), (F.sum("km") / F.nullif(F.sum("n_km"), F.lit(0))).alias("avg_km"))
    medians = quantiles(fares.where("fare_amount is not null"), "cells", "fare_amount", (0.5,)).select("cells", F.get("q", F.lit(0)).alias("median_fare"))
    return totals.join(medians, "cells", "left").select("cells.*", "trips", "median_fare", "avg_km")


def daily_quote_report(log: DataFrame, ride_types: DataFrame) -> DataFrame:
    """Quotes, fares and distances per pickup day and ride type, double clicks counted once."""
    once = log.join(double_click_quotes(log).select("id"), "id", "left_anti")
    days = once.groupBy(F.to_date("pickup_datetime").alias("day"), "ride_type").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("predicted_fare").alias("total_fare"),
        F.avg("predicted_fare").alias("avg_fare"),
        F.sum("dist_travel_km").alias("total_km"),
        F.sum((F.col("is_rush_hour") == 1).cast("bigint")).alias("rush_quotes"),
    )
    labels = broadcast_if_small(ride_types.select(F.col("key").alias("ride_type"), "label"))
    return days.join(labels, "ride_type", "left").select("day", "ride_type", "label", "quotes", "total_fare", "avg_fare", "total_km", "rush_quotes")


def timed_trips(trips: DataFrame, ends: DataFrame) -> DataFrame:
    """Trips with their true ``minutes`` and the ``estimate`` from assumed speeds.

    Trips that end when they start, or earlier, are left out; slow ones are not.
    """
    ended = ends.select(F.col("row_no").alias("trip_id"), "dropoff_datetime").dropDuplicates(["trip_id"])
    # Both are wall-clock times, so their difference must not pass through the session's zone.
    took = F.expr("cast(cast(dropoff_datetime - pickup_datetime as interval second) as decimal(18, 6))").cast("double") / 60
    timed = trips.join(ended, "trip_id").withColumn("minutes", took).where("minutes > 0")
    return timed.withColumn("estimate", eta_expr(F.col("dist_travel_km"), F.col("is_rush_hour")))


def travel_speeds(trips: DataFrame, ends: DataFrame) -> DataFrame:
    """True speeds and durations by hour next to those that arrival estimates assume.

    It covers the trips of ``timed_trips``.
    """
    timed = timed_trips(trips, ends)
    measures = {
        "rush": F.col("is_rush_hour"),
        "median_kmh": F.col("dist_travel_km") / F.col("minutes") * 60,
        "median_minutes": F.col("minutes"),
        "median_estimate": F.col("estimate"),
        "median_abs_error": F.abs(F.col("estimate") - F.col("minutes")),
    }
    # A row per trip and measure, so that the trips are read once for all medians.
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), x.cast("double").alias("value")) for name, x in measures.items()]))
    values = timed.select("is_weekend", "hour", each.alias("m")).select(F.struct("is_weekend", "hour", "m.measure").alias("of"), "m.value").where("value is not null")
    found = quantiles(counted_values(values, "of", "value"), "of", "value", (0.5, 1.0)).select("of.*", "n", "q")

    def of(measure: str, x: Column) -> Column:
        return F.max(F.when(F.col("measure") == measure, x))

    return found.groupBy("is_weekend", "hour").agg(
        of("median_minutes", F.col("n")).alias("trips"),
        F.when(of("rush", F.get("q", F.lit(1))) == 1, RUSH_KMH).otherwise(OTHER_KMH).alias("assumed_kmh"),
        *[of(name, F.get("q", F.lit(0))).alias(name) for name in measures if name != "rush"],
    )


def run_fare_per_km_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return fare_per_km_by_hour(processed_trips(spark, data_dir))


def run_area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_flows(processed_trips(spark, data_dir))


def run_daily_quote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_quote_report(read_table(spark, data_dir, "quote_log"), read_table(spark, data_dir, "ride_types"))


def run_travel_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel_speeds(processed_trips(spark, data_dir), read_table(spark, data_dir, "trip_ends"))
