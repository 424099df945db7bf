"""Domain constants. Every operator takes these as overridable parameters."""

from __future__ import annotations

# Mean Earth radius used by the haversine formula, in kilometres.
EARTH_RADIUS_KM = 6371.0

# City centre (latitude, longitude) used for the centre-distance features.
CITY_CENTER_LAT = 40.7580
CITY_CENTER_LON = -73.9855

# Service area box, both ends inclusive.
SERVICE_LAT_MIN, SERVICE_LAT_MAX = 40.4, 41.1
SERVICE_LON_MIN, SERVICE_LON_MAX = -74.5, -73.3

# Rush-hour windows as inclusive hour ranges, and ISO weekend days (Monday = 1).
RUSH_HOUR_WINDOWS = ((7, 9), (16, 19))
WEEKEND_DAYS = (6, 7)

# Plausible passenger counts and trip lengths kept by cleaning.
PASSENGERS_MIN, PASSENGERS_MAX = 1, 4
DISTANCE_MIN_KM, DISTANCE_MAX_KM = 0.01, 150.0

# Pricing: rush-hour surge multiplier and average speeds for arrival estimates.
SURGE_MULTIPLIER = 1.15
SPEED_KMH = 24.0
RUSH_SPEED_KMH = 14.0

# Train/test split and the length of the quote history view.
TEST_SHARE = 0.2
SPLIT_SEED = 42
HISTORY_LIMIT = 20

# Raw value columns of a trip record, in export order.
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
VALUE_COLUMNS = (
    "fare_amount",
    "pickup_datetime",
    *COORDINATE_COLUMNS,
    "passenger_count",
)

# Model inputs: sixteen features in this order, and the target.
FEATURE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
    "hour",
    "day",
    "month",
    "year",
    "dayofweek",
    "dist_travel_km",
    "bearing",
    "pickup_dist_from_center",
    "dropoff_dist_from_center",
    "is_weekend",
    "is_rush_hour",
)
TARGET_COLUMN = "fare_amount"

# Derived columns added by feature engineering, in order.
ENGINEERED_COLUMNS = (
    "hour",
    "day",
    "month",
    "year",
    "dayofweek",
    "dist_travel_km",
    "bearing",
    "pickup_dist_from_center",
    "dropoff_dist_from_center",
    "is_weekend",
    "is_rush_hour",
)

# Model families in comparison order, with their display names.
MODEL_FAMILIES = (
    "Linear Regression",
    "Ridge Regression",
    "Lasso Regression",
    "Decision Tree",
    "Random Forest",
    "Gradient Boosting",
)
DEFAULT_QUOTE_MODEL = "Gradient Boosting"


def penalty_grid(count: int = 50, low_exp: float = -2.0, high_exp: float = 3.0) -> list[float]:
    """Log-spaced penalties 10^(low + (high - low) k / (count - 1)), k = 0 .. count - 1."""
    step = (high_exp - low_exp) / (count - 1)
    return [10.0 ** (low_exp + step * k) for k in range(count)]
