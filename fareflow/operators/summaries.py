"""The numbers behind the exploratory charts: histograms, box plots, counts, correlations.

Each summary returns a small DataFrame instead of drawing. Histograms and box
plots aggregate on the executors (partial then final), so only one row per bin
or group ever reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.hashing import hash_fraction_below
from fareflow.operators.joins import broadcast_if_small
from fareflow.operators.quantiles import counted_values, quantiles

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of integer, floating and decimal columns, in schema order."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude
    ]


# ---------------------------------------------------------------- histograms


def _bin_range(df: DataFrame, column: str) -> tuple[float, float] | None:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        return None
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    return lo, hi


def histogram(
    df: DataFrame,
    column: str | Column,
    bins: int = 50,
    value_range: tuple[float, float] | None = None,
    count_name: str = "trips",
) -> DataFrame:
    """Equal-width histogram with every bin present, empty ones with 0.

    Without ``value_range`` the range is the column's own minimum and maximum
    (one small aggregate), widened by 0.5 on each side for a constant column.
    A value x falls in bin floor((x - lo) / w), the maximum in the last bin;
    values outside the range and nulls are left out. Output: bin, bin_start,
    bin_end and the count.
    """
    spark = df.sparkSession
    value = F.col(column) if isinstance(column, str) else column
    vals = df.select(value.cast("double").alias("x")).where(
        F.col("x").isNotNull() & ~F.isnan("x")
    )
    rng = value_range if value_range is not None else _bin_range(vals, "x")
    if rng is None:
        # No values at all: no range, so no bins.
        return spark.createDataFrame(
            [], f"bin bigint, bin_start double, bin_end double, {count_name} bigint"
        )
    lo, hi = float(rng[0]), float(rng[1])
    width = (hi - lo) / bins
    counts = (
        vals.where(F.col("x").between(lo, hi))
        .select(
            F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
            .cast("bigint")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias(count_name))
    )
    # At most ``bins`` rows on each side of this join.
    all_bins = spark.range(bins).withColumnRenamed("id", "bin")
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            F.col("bin").cast("bigint").alias("bin"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        )
        .orderBy("bin")
    )


def fare_histogram(trips: DataFrame, bins: int = 50) -> DataFrame:
    """Fares in ``bins`` equal bins between the smallest and largest fare."""
    return histogram(trips, "fare_amount", bins)


def distance_histogram(
    trips: DataFrame, bins: int = 50, value_range: tuple[float, float] = (0.0, 25.0)
) -> DataFrame:
    """Trip lengths in fixed bins over ``value_range`` (0 to 25 km, 0.5 km wide)."""
    return histogram(trips, "dist_travel_km", bins, value_range)


FEATURE_HISTOGRAM_CANDIDATES = (
    "passenger_count",
    "bearing",
    "pickup_dist_from_center",
    "dropoff_dist_from_center",
)


def feature_histogram(
    trips: DataFrame,
    candidates: Sequence[str] = FEATURE_HISTOGRAM_CANDIDATES,
    bins: int = 50,
) -> DataFrame:
    """Histogram of the first candidate column present; no rows when none is."""
    column = next((c for c in candidates if c in trips.columns), None)
    schema = "column_name string, bin bigint, bin_start double, bin_end double, rows bigint"
    if column is None:
        return trips.sparkSession.createDataFrame([], schema)
    h = histogram(trips, column, bins, count_name="rows")
    return h.select(F.lit(column).alias("column_name"), "*")


# ---------------------------------------------------------------- box plots


def box_stats(
    df: DataFrame,
    group_col: str,
    value_col: str = "fare_amount",
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """Box-plot numbers per group: n, quartiles, IQR, whiskers, outlier count.

    Exact quartiles interpolate linearly between closest ranks. Rows are reduced
    to counted (group, value) pairs, which give quartiles, whiskers and outliers
    alike. ``approx=True`` uses ``percentile_approx`` (rank error about
    1/accuracy) and reads the rows themselves twice. Whiskers are the extreme
    values within 1.5 IQR of the box, never inside it.
    """
    vals = df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull() & ~F.isnan("v")
    )
    if approx:
        q = vals.groupBy("g").agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
        vals = vals.withColumn("copies", F.lit(1))
    else:
        vals = counted_values(vals, "g", "v")
        q = quantiles(vals, "g", "v")
    stats = q.select(
        "g",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        F.col("q")[2].cast("double").alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    # No value lies between a fence and its whisker (the whisker is the extreme
    # value inside the fence, or the quartile when none lies between), so the
    # values beyond the whiskers are exactly those beyond the fences, and one
    # pass after the quartiles gives whiskers and outliers together.
    low_fence = F.col("q1") - 1.5 * F.col("iqr")
    high_fence = F.col("q3") + 1.5 * F.col("iqr")
    tails = (
        vals.join(broadcast_if_small(stats.select("g", "q1", "q3", "iqr")), "g")
        .groupBy("g")
        .agg(
            F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("lo_in"),
            F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("hi_in"),
            F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence), F.col("copies")).otherwise(0)).alias("outliers"),
        )
    )
    return (
        stats.join(tails, "g")
        .select(
            F.col("g").alias(group_col),
            "n",
            "q1",
            "median",
            "q3",
            "iqr",
            F.least(F.col("lo_in"), F.col("q1")).alias("whisker_low"),
            F.greatest(F.col("hi_in"), F.col("q3")).alias("whisker_high"),
            F.col("outliers").cast("bigint").alias("outliers"),
        )
        .orderBy(group_col)
    )


def fare_box_by_passengers(trips: DataFrame, approx: bool = False) -> DataFrame:
    """Fare box-plot numbers per passenger count, ascending."""
    return box_stats(trips, "passenger_count", approx=approx)


def _labelled_box(trips: DataFrame, flag: str, labels: tuple[str, str]) -> DataFrame:
    b = box_stats(trips, flag)
    label = F.when(F.col(flag) == 1, labels[1]).otherwise(labels[0])
    cols = [c for c in b.columns if c != flag]
    return b.select(flag, label.alias("label"), *cols).orderBy(flag)


def fare_box_by_weekend(trips: DataFrame) -> DataFrame:
    """Fare box-plot numbers for weekdays (0) and weekends (1)."""
    return _labelled_box(trips, "is_weekend", ("Weekday", "Weekend"))


def fare_box_by_rush_hour(trips: DataFrame) -> DataFrame:
    """Fare box-plot numbers off-peak (0) and in rush hour (1)."""
    return _labelled_box(trips, "is_rush_hour", ("Off-peak", "Rush hour"))


# ---------------------------------------------------------------- grouped counts


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour, ascending; unknown hours left out."""
    return (
        trips.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("hour")
    )


def avg_fare_by_hour(trips: DataFrame) -> DataFrame:
    """Trip count and mean fare per pickup hour, ascending; unknown hours left out."""
    return (
        trips.where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("avg_fare"))
        .orderBy("hour")
    )


def trips_by_passengers(trips: DataFrame) -> DataFrame:
    """Trips per passenger count, ascending."""
    return (
        trips.where(F.col("passenger_count").isNotNull())
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("passenger_count")
    )


def fare_vs_distance(trips: DataFrame) -> DataFrame:
    """Every trip's (distance, fare) pair."""
    return trips.select("trip_id", "dist_travel_km", "fare_amount")


def fare_vs_distance_sample(
    trips: DataFrame, fraction: float = 0.05, salt: str = "sample"
) -> DataFrame:
    """A reproducible hash sample of the (distance, fare) pairs for drawing.

    A trip is chosen when MD5(salt + ':' + trip_id) falls below the fraction,
    independent of partitioning and of which other rows are present.
    """
    return fare_vs_distance(trips).where(
        hash_fraction_below(f"{salt}:", F.col("trip_id"), fraction)
    )


# ---------------------------------------------------------------- correlation


def _co_moment_partials(k: int, shift):
    """mapInPandas function: pairwise-complete co-moments of one Arrow batch.

    For shifted values x (NaN where missing) and presence mask m it emits,
    as (matrix, index, value) rows, N = m'm, S = x0'm, Q = (x0^2)'m and
    P = x0'x0, where x0 is x with missing values set to 0; so every entry
    only sums rows where both columns of the pair are present. The last two
    matrices hold the smallest and largest x over those rows.
    """

    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf.to_numpy(dtype=float) - shift
            m = (~np.isnan(x)).astype(float)
            x0 = np.where(m > 0, x, 0.0)
            low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
            for j in range(k):
                rows = x[m[:, j] > 0]
                if len(rows):
                    low[:, j] = np.fmin.reduce(rows, axis=0, initial=np.inf)
                    high[:, j] = np.fmax.reduce(rows, axis=0, initial=-np.inf)
            mats = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0, low, high)
            for which, mat in enumerate(mats):
                yield pd.DataFrame(
                    {"mat": which, "idx": np.arange(k * k), "v": mat.reshape(-1)}
                )

    return fn


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns``, pairwise complete.

    A row without missing values gives each column's shift; only if there is
    none, a pass over all rows picks a present value of each column. One pass then
    sums co-moments of the shifted values per Arrow batch with NumPy (k x k
    matrices, whatever the row count) and adds them up. Shifting by a
    value of the column keeps the variance sums accurate for columns whose
    spread is small next to their level, and makes a constant column exactly
    constant, so its r is null rather than rounding noise. r is null when
    fewer than two rows remain; the diagonal is exactly 1 unless null.
    """
    cols = list(columns)
    spark = df.sparkSession
    schema = "col_a string, col_b string, r double"
    if not cols:
        return spark.createDataFrame([], schema)
    k = len(cols)
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    first = values.dropna().first() or values.agg(*[F.first(f"c{i}", ignorenulls=True).alias(f"c{i}") for i in range(k)]).first()
    shift = np.array([float(first[f"c{i}"]) if first[f"c{i}"] is not None else 0.0 for i in range(k)])
    sums = (
        values.mapInPandas(_co_moment_partials(k, shift), "mat int, idx long, v double")
        .groupBy("mat", "idx")
        .agg(F.when(F.col("mat") == 4, F.min("v")).when(F.col("mat") == 5, F.max("v")).otherwise(F.sum("v")).alias("v"))
        .collect()
    )
    mats = np.zeros((6, k * k))
    for r in sums:
        mats[r["mat"], r["idx"]] = r["v"]
    n, sx, qx, p = (mats[i].reshape(k, k) for i in range(4))
    varies = (mats[4] < mats[5]).reshape(k, k)
    rows = []
    for i in range(k):
        for j in range(k):
            nij = n[i, j]
            sxx = nij * qx[i, j] - sx[i, j] ** 2
            syy = nij * qx[j, i] - sx[j, i] ** 2
            sxy = nij * p[i, j] - sx[i, j] * sx[j, i]
            r = None
            if nij >= 2 and varies[i, j] and varies[j, i] and sxx > 0 and syy > 0:
                r = 1.0 if i == j else float(sxy / np.sqrt(sxx * syy))
            rows.append((cols[i], cols[j], r))
    return spark.createDataFrame(rows, schema)


def correlation_matrix(trips: DataFrame, exclude: Sequence[str] = ("trip_id",)) -> DataFrame:
    """Pearson matrix of all numeric columns; no rows without ``fare_amount``."""
    if "fare_amount" not in trips.columns:
        return trips.sparkSession.createDataFrame([], "col_a string, col_b string, r double")
    return correlation_pairs(trips, numeric_columns(trips, exclude))


# ---------------------------------------------------------------- the report


def default_chart_summaries() -> list[tuple[str, tuple[str, ...], object]]:
    """The ten default chart summaries: name, required columns, function."""
    return [
        ("fare_histogram", ("fare_amount",), fare_histogram),
        ("fare_box_by_passengers", ("fare_amount", "passenger_count"), fare_box_by_passengers),
        ("fare_box_by_weekend", ("fare_amount", "is_weekend"), fare_box_by_weekend),
        ("fare_box_by_rush_hour", ("fare_amount", "is_rush_hour"), fare_box_by_rush_hour),
        ("distance_histogram", ("dist_travel_km",), distance_histogram),
        ("fare_vs_distance", ("trip_id", "dist_travel_km", "fare_amount"), fare_vs_distance),
        ("trips_by_hour", ("hour",), trips_by_hour),
        ("avg_fare_by_hour", ("hour", "fare_amount"), avg_fare_by_hour),
        ("trips_by_passengers", ("passenger_count",), trips_by_passengers),
        ("correlation_matrix", ("fare_amount",), correlation_matrix),
    ]


def eda_report(trips: DataFrame, summaries=None) -> DataFrame:
    """Run chart summaries over one input, skipping those whose columns are absent.

    The result is long form, so summaries of different shapes share one table:
    ``chart`` names the summary and ``row`` holds one of its rows as JSON.
    A skipped summary appears once with ``row`` null and ``skipped`` true.
    """
    summaries = summaries if summaries is not None else default_chart_summaries()
    spark: SparkSession = trips.sparkSession
    present = set(trips.columns)
    parts = []
    for name, needs, fn in summaries:
        if not set(needs) <= present:
            parts.append(
                spark.createDataFrame(
                    [(name, None, True)], "chart string, row string, skipped boolean"
                )
            )
            continue
        out = fn(trips)
        parts.append(
            out.select(
                F.lit(name).alias("chart"),
                F.to_json(F.struct(*[F.col(c) for c in out.columns])).alias("row"),
                F.lit(False).alias("skipped"),
            )
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
