"""Quoting a table of trip requests and appending the quotes to the log.

Plan: one shuffle on the request id (keep each id's newest request; partial
aggregation merges retries map-side), then projections only: features,
broadcast ride-type lookup, model scoring, prices and arrival estimates. The
quoted rows are appended to the log with ids handed out in request-time order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.models.store import FareModel, load_model
from fareflow.operators import history, pricing
from fareflow.operators.features import feature_columns
from fareflow.plans.preprocessing import processed_trips
from fareflow.plans.training import prepare_and_split, train_fare_model
from fareflow.session import new_work_dir
from fareflow.sources.quote_log import QuoteLog
from fareflow.sources.tables import read_table, table_path

REQUEST_COLUMNS = (
    "id",
    "pickup_lat",
    "pickup_lon",
    "dropoff_lat",
    "dropoff_lon",
    "passenger_count",
    "pickup_datetime",
    "ride_type",
    "requested_at",
)

QUOTE_COLUMNS = (
    *REQUEST_COLUMNS,
    "dist_travel_km",
    "is_weekend",
    "is_rush_hour",
    "base_fare",
    "final_fare",
    "low_estimate",
    "high_estimate",
    "eta_minutes",
    "model_name",
    "status",
)

STATUSES = (
    "missing_coordinates",
    "outside_service_area",
    "bad_passenger_count",
    "unknown_ride_type",
    "quoted",
)


def latest_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the one with the latest ``requested_at``.

    Rows tied on the time are ordered by their values (a null ranks below any
    value), so the choice is deterministic. A hash aggregate with map-side
    partial merging, never a sort of whole id groups.
    """
    cols = [c for c in REQUEST_COLUMNS]
    order = F.struct("requested_at", *[c for c in cols if c not in ("id", "requested_at")])
    return (
        requests.groupBy("id")
        .agg(F.max_by(F.struct(*cols), order).alias("r"))
        .select("r.*")
    )


def with_request_features(requests: DataFrame) -> DataFrame:
    """Add the sixteen model features under their trip names, keeping request columns."""
    feats = feature_columns(
        F.col("pickup_datetime").cast("timestamp_ntz"),
        F.col("pickup_lat"),
        F.col("pickup_lon"),
        F.col("dropoff_lat"),
        F.col("dropoff_lon"),
    )
    return requests.withColumns(
        {
            "pickup_longitude": F.col("pickup_lon"),
            "pickup_latitude": F.col("pickup_lat"),
            "dropoff_longitude": F.col("dropoff_lon"),
            "dropoff_latitude": F.col("dropoff_lat"),
            **feats,
        }
    )


def score_requests(features: DataFrame, model: FareModel) -> DataFrame:
    """Attach ``base_fare`` (unclipped), the model name and its test errors."""
    scored = model.predict(features, output="base_fare")
    return scored.withColumns(
        {
            "model_name": F.lit(model.name or "unknown"),
            "test_mae": F.lit(model.test_mae).cast("double"),
            "test_rmse": F.lit(model.test_rmse).cast("double"),
        }
    )


def status_expr():
    """The first failing check, in order, else 'quoted'."""
    coords = ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon")
    missing = None
    for c in coords:
        m = F.col(c).isNull() | F.isnan(F.col(c))
        missing = m if missing is None else (missing | m)
    return (
        F.when(missing, "missing_coordinates")
        .when(~pricing.in_service_area_expr(), "outside_service_area")
        .when(
            ~F.coalesce(
                F.col("passenger_count").between(pricing.PASSENGERS_MIN, pricing.PASSENGERS_MAX),
                F.lit(False),
            ),
            "bad_passenger_count",
        )
        .when(F.col("label").isNull(), "unknown_ride_type")
        .otherwise("quoted")
    )


def quote_requests(requests: DataFrame, ride_types: DataFrame, model: FareModel, dedupe: bool = True) -> DataFrame:
    """Priced quotes, one per request id, with a status for every request.

    Price and arrival columns are null unless the status is ``quoted``.
    """
    base = latest_requests(requests) if dedupe else requests.select(*REQUEST_COLUMNS)
    feats = with_request_features(base)
    typed = pricing.attach_ride_type(feats, ride_types)
    scored = score_requests(typed, model).withColumn("status", status_expr())
    quoted = F.col("status") == "quoted"
    prices = pricing.price_columns(
        F.col("base_fare"), F.col("multiplier"), F.col("is_rush_hour"), F.col("test_mae")
    )
    eta = pricing.eta_expr(F.col("dist_travel_km"), F.col("is_rush_hour"))
    return scored.select(
        "id",
        "pickup_lat",
        "pickup_lon",
        "dropoff_lat",
        "dropoff_lon",
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        "ride_type",
        "requested_at",
        "dist_travel_km",
        "is_weekend",
        "is_rush_hour",
        F.when(quoted, F.col("base_fare")).alias("base_fare"),
        F.when(quoted, prices["final_fare"]).alias("final_fare"),
        F.when(quoted, prices["low_estimate"]).alias("low_estimate"),
        F.when(quoted, prices["high_estimate"]).alias("high_estimate"),
        F.when(quoted, eta).alias("eta_minutes"),
        "model_name",
        "status",
    )


def log_candidates(quotes: DataFrame) -> DataFrame:
    """Quoted rows in log shape, carrying the request id and time for ordering."""
    return quotes.where(F.col("status") == "quoted").select(
        F.col("id").alias("request_id"),
        "requested_at",
        "pickup_lat",
        "pickup_lon",
        "dropoff_lat",
        "dropoff_lon",
        "pickup_datetime",
        "passenger_count",
        "ride_type",
        "dist_travel_km",
        "is_weekend",
        "is_rush_hour",
        "model_name",
        F.col("final_fare").alias("predicted_fare"),
    )


def append_quotes(log: QuoteLog, quotes: DataFrame, segment: str) -> int:
    """Append the quoted rows to ``log`` as ``segment``; ids follow request time, then id."""
    return log.append(log_candidates(quotes), segment, ["requested_at", "request_id"])


def run_quoting_job(
    spark: SparkSession,
    requests: DataFrame,
    ride_types: DataFrame,
    model: FareModel,
    log: QuoteLog,
    segment: str,
    out_path: str,
) -> DataFrame:
    """Quote all requests, write the quotes, append quoted ones to the log.

    The quotes are written once and read back, so the log append and the
    returned rows come from the same materialised result.
    """
    quote_requests(requests, ride_types, model).write.mode("overwrite").parquet(out_path)
    quotes = spark.read.parquet(out_path)
    append_quotes(log, quotes, segment)
    return quotes


# ---------------------------------------------------------------- table-level entry points


def run_ride_type_lookup(spark, data_dir):
    return pricing.ride_type_lookup(read_table(spark, data_dir, "trip_requests"), read_table(spark, data_dir, "ride_types"))


def run_service_area_filter(spark, data_dir):
    return pricing.service_area_filter(read_table(spark, data_dir, "trip_requests"))


def run_validate_requests(spark, data_dir):
    return pricing.validate_requests(read_table(spark, data_dir, "trip_requests"), read_table(spark, data_dir, "ride_types"))


def run_request_features(spark, data_dir):
    from fareflow.operators.features import request_features

    return request_features(read_table(spark, data_dir, "trip_requests"))


def run_estimate_eta(spark, data_dir):
    from fareflow.operators.features import request_features

    return pricing.estimate_eta(request_features(read_table(spark, data_dir, "trip_requests")))


def run_recent_quotes(spark, data_dir):
    return history.recent_quotes(read_table(spark, data_dir, "quote_log"))


def run_history_summary(spark, data_dir):
    return history.history_summary(read_table(spark, data_dir, "quote_log"))


def run_history_report(spark, data_dir):
    return history.history_report(read_table(spark, data_dir, "quote_log"))


def run_history_points(spark, data_dir):
    return history.history_points(read_table(spark, data_dir, "quote_log"))


def run_double_click_quotes(spark, data_dir):
    return history.double_click_quotes(read_table(spark, data_dir, "quote_log"))


def run_quote_trips_from_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    log: QuoteLog,
    segment: str,
    out_path: str,
    model_name: str = "Gradient Boosting",
) -> DataFrame:
    """Quote the requests of ``data_dir`` with a stored model, loaded once.

    An absent model fails before any request is read, with a not-found error
    naming it.
    """
    model = load_model(spark, store_dir, model_name)
    return run_quoting_job(
        spark,
        read_table(spark, data_dir, "trip_requests"),
        read_table(spark, data_dir, "ride_types"),
        model,
        log,
        segment,
        out_path,
    )


def run_quote_with_trained_model(spark: SparkSession, data_dir: str, family: str = "Linear Regression") -> DataFrame:
    """Train ``family`` on the past trips, store it, and quote all requests with the stored model."""
    work = new_work_dir(spark, "train-and-quote")
    data = prepare_and_split(spark, processed_trips(spark, data_dir), work)
    train_fare_model(spark, data, family, f"{work}/store")
    log = QuoteLog(spark, [table_path(data_dir, "quote_log")], f"{work}/quote_log")
    return run_quote_trips_from_store(spark, data_dir, f"{work}/store", log, "batch-0", f"{work}/quotes", family)
