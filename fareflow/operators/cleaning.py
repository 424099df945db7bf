"""Cleaning steps for raw trips and the default recipe.

Every step is a ``DataFrame -> DataFrame`` function so that steps compose with
``DataFrame.transform`` and Catalyst fuses the whole recipe into one plan: the
row filters are pushed below the de-duplicating aggregate and into the Parquet
scan, and only one shuffle (the de-duplication) remains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.config import (
    COORDINATE_COLUMNS,
    DISTANCE_MAX_KM,
    DISTANCE_MIN_KM,
    PASSENGERS_MAX,
    PASSENGERS_MIN,
    VALUE_COLUMNS,
)

Step = Callable[[DataFrame], DataFrame]


# ---------------------------------------------------------------- predicates
# Each predicate is true for rows the step keeps; it may be null for missing
# values, which a filter treats as false. Plain comparisons (no coalesce
# wrapper) let Catalyst push them into the Parquet scan for row-group
# skipping. ``definitely`` makes a predicate null-free where predicates are
# combined for counting.


def definitely(cond: Column) -> Column:
    """``cond`` with null read as false."""
    return F.coalesce(cond, F.lit(False))


def is_positive(c: Column) -> Column:
    """Strictly positive; null and NaN fail."""
    return (c > 0) & ~F.isnan(c)


def in_range(c: Column, lo: float, hi: float) -> Column:
    """lo <= c <= hi, both ends included; null and NaN fail."""
    return (c >= lo) & (c <= hi) & ~F.isnan(c)


def is_not_zero(cols: Iterable[str]) -> Column:
    """No listed column equals 0 (-0.0 included); null and NaN are not zero."""
    out = None
    for name in cols:
        c = F.col(name)
        keep = c.isNull() | (c != 0)
        out = keep if out is None else (out & keep)
    return out


def is_present(cols: Iterable[str]) -> Column:
    """Every listed column is neither null nor NaN."""
    out = None
    for name in cols:
        c = F.col(name)
        keep = c.isNotNull() & ~F.isnan(c)
        out = keep if out is None else (out & keep)
    return out


def _is_present_any_type(df: DataFrame, cols: Sequence[str]) -> Column:
    """Every listed column present; NaN counts as missing in floating columns."""
    types = dict(df.dtypes)
    out = None
    for name in cols:
        c = F.col(name)
        keep = c.isNotNull() & ~F.isnan(c) if types.get(name) in ("double", "float") else c.isNotNull()
        out = keep if out is None else (out & keep)
    return out


# ---------------------------------------------------------------- steps


def drop_columns(df: DataFrame, columns: Sequence[str] = ("row_no", "key", "tip_amount")) -> DataFrame:
    """Drop the named columns; names that are absent are ignored (exact match)."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def positive_filter(df: DataFrame, column: str = "fare_amount") -> DataFrame:
    """Keep rows whose ``column`` is > 0; missing values are dropped."""
    return df.where(is_positive(F.col(column)))


def range_filter(
    df: DataFrame,
    column: str = "passenger_count",
    min_val: float = PASSENGERS_MIN,
    max_val: float = PASSENGERS_MAX,
) -> DataFrame:
    """Keep rows with min <= ``column`` <= max; missing values are dropped."""
    return df.where(in_range(F.col(column), min_val, max_val))


def nonzero_filter(df: DataFrame, columns: Sequence[str] = COORDINATE_COLUMNS) -> DataFrame:
    """Drop rows where any listed column equals 0; missing values are kept."""
    return df.where(is_not_zero(columns))


def drop_nulls(
    df: DataFrame, columns: Sequence[str] = ("dropoff_longitude", "dropoff_latitude")
) -> DataFrame:
    """Drop rows missing (null or NaN) any listed column."""
    return df.where(_is_present_any_type(df, columns))


def mean_impute(
    df: DataFrame,
    columns: Sequence[str] = ("dropoff_longitude", "dropoff_latitude", "passenger_count"),
) -> DataFrame:
    """Fill null and NaN in ``columns`` with the column mean over all rows.

    The listed columns come out as double so that a mean like 1.5 is kept
    whole. The means are one aggregate row (a bounded, column-count-sized
    result) that is turned into literals, so the fill itself is a plain
    projection without a join. A column with no values stays null.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    as_double = {c: F.col(c).cast("double") for c in cols}
    clean = {c: F.when(~F.isnan(v), v) for c, v in as_double.items()}
    means = df.agg(*[F.avg(clean[c]).alias(c) for c in cols]).first()
    fills = {
        c: F.coalesce(clean[c], F.lit(means[c]).cast("double")) for c in cols
    }
    return df.withColumns(fills)


def drop_duplicates(df: DataFrame, value_columns: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """One row per distinct combination of the value columns, ids set aside.

    Null equals null. ``trip_id`` is the smallest ``row_no`` of the group, so
    copies that differ only in their ids collapse onto the earliest one. The
    aggregate is partial on the map side, so exact copies are merged before
    the shuffle.
    """
    return df.groupBy(*value_columns).agg(F.min("row_no").alias("trip_id")).select(
        "trip_id", *value_columns
    )


# ---------------------------------------------------------------- the recipe


@dataclass(frozen=True)
class RecipeStep:
    """A named row filter of the cleaning recipe, as a keep-predicate."""

    name: str
    keep: Callable[[], Column] | None  # None for steps that are not row filters


def default_recipe() -> list[RecipeStep]:
    """The default recipe, in order. Steps 1 and 2 are the id drop and the distinct."""
    return [
        RecipeStep("drop_columns", None),
        RecipeStep("drop_duplicates", None),
        RecipeStep("positive_fare", lambda: is_positive(F.col("fare_amount"))),
        RecipeStep(
            "passenger_range",
            lambda: in_range(F.col("passenger_count"), PASSENGERS_MIN, PASSENGERS_MAX),
        ),
        RecipeStep("pickup_longitude_range", lambda: in_range(F.col("pickup_longitude"), -180, 180)),
        RecipeStep("dropoff_longitude_range", lambda: in_range(F.col("dropoff_longitude"), -180, 180)),
        RecipeStep("pickup_latitude_range", lambda: in_range(F.col("pickup_latitude"), -90, 90)),
        RecipeStep("dropoff_latitude_range", lambda: in_range(F.col("dropoff_latitude"), -90, 90)),
        RecipeStep("nonzero_coordinates", lambda: is_not_zero(COORDINATE_COLUMNS)),
        RecipeStep(
            "dropoff_not_null", lambda: is_present(("dropoff_longitude", "dropoff_latitude"))
        ),
    ]


def distance_step() -> RecipeStep:
    """The post-feature distance filter."""
    return RecipeStep(
        "distance_range",
        lambda: in_range(F.col("dist_travel_km"), DISTANCE_MIN_KM, DISTANCE_MAX_KM),
    )


def clean_trips(df: DataFrame, extra_steps: Sequence[Step] = ()) -> DataFrame:
    """Default cleaning: distinct value rows (trip_id = smallest row_no), then filters.

    Input is ingested raw trips. Filters are written after the distinct, as the
    recipe states; because they only read grouping columns, Catalyst pushes
    them below the aggregate and into the scan. ``extra_steps`` are applied
    after the recipe, in order.
    """
    out = drop_duplicates(df)
    for step in default_recipe():
        if step.keep is not None:
            out = out.where(step.keep())
    for step in extra_steps:
        out = out.transform(step)
    return out
