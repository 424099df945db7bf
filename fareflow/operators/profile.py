"""Data profiles of raw and cleaned trips, returned as small tables.

Profiles that need only per-column totals are single aggregation passes; the
per-column results are unpivoted with ``stack`` so the output stays one row
per column however many columns there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.config import COORDINATE_COLUMNS, DISTANCE_MAX_KM, VALUE_COLUMNS
from fareflow.operators.cleaning import RecipeStep, default_recipe, distance_step
from fareflow.operators.cleaning import definitely as cleaning_definitely
from fareflow.operators.features import trip_distance
from fareflow.operators.joins import broadcast_if_small
from fareflow.operators.quantiles import QUARTILES, bracketed, brackets, counted_values, quantiles
from fareflow.operators.summaries import NUMERIC_TYPES, numeric_columns
from fareflow.session import ensure_checkpoint_dir

DESCRIBE_DEFAULT = ("fare_amount", "passenger_count", *COORDINATE_COLUMNS)


def _is_missing(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _long_form(row_df: DataFrame, names: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of ``<value>_<i>`` columns into one row per name."""
    structs = []
    for i, name in enumerate(names):
        fields = [F.lit(i).alias("pos"), F.lit(name).alias("column_name")]
        fields += [F.col(f"{v}_{i}").alias(v) for v in value_cols]
        structs.append(F.struct(*fields))
    return row_df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def profile_shape(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row per column: position, name, SQL type, numeric or not, row and column counts.

    ``n_rows`` may be passed when already counted (see ``column_totals``).
    """
    spark = df.sparkSession
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), isinstance(f.dataType, NUMERIC_TYPES))
        for i, f in enumerate(df.schema.fields)
    ]
    cols = spark.createDataFrame(
        rows, "position bigint, column_name string, data_type string, is_numeric boolean"
    )
    n_rows = df.count() if n_rows is None else n_rows
    return (
        cols.withColumn("n_rows", F.lit(n_rows).cast("bigint"))
        .withColumn("n_columns", F.lit(len(df.columns)).cast("bigint"))
        .select("position", "column_name", "data_type", "is_numeric", "n_rows", "n_columns")
        .orderBy("position")
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Null or NaN values per column, in schema order; empty text is not missing."""
    names = df.columns
    agg = df.agg(*[F.count_if(_is_missing(df, n)).alias(f"nulls_{i}") for i, n in enumerate(names)])
    return (
        _long_form(agg, names, ["nulls"])
        .orderBy("pos")
        .select("column_name", F.col("nulls").cast("bigint").alias("nulls"))
    )


def column_totals(
    df: DataFrame,
    zero_columns: Sequence[str] = COORDINATE_COLUMNS,
    describe: Sequence[str] = (),
    target: str | None = None,
    exclude: Sequence[str] = ("trip_id", "row_no"),
) -> dict:
    """Column-level totals of ``df`` in one aggregation pass.

    Always: the row count, missing values per column, the exact zeros of each
    of ``zero_columns`` and the rows with any of them. With ``describe``: count,
    mean, sample std, min, max and the brackets around the quartiles of those
    columns. With ``target``: the co-moments of every numeric column with it.
    These feed ``profile_shape``, ``null_counts``, ``duplicate_count``,
    ``zero_coordinate_rows``, ``zero_counts``, ``describe_columns`` and
    ``target_correlation`` of the same input, so a profiling job scans it once
    for all of them.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(_is_missing(df, n)).alias(f"nulls_{i}") for i, n in enumerate(names)]
    present = [c for c in zero_columns if c in names]
    if present:
        aggs.append(F.count_if(any_zero(present)).alias("zero_rows"))
        aggs += [F.count_if(_zero(c)).alias(f"zeros_{i}") for i, c in enumerate(present)]
    described = [c for c in describe if c in names]
    for i, c in enumerate(described):
        v = F.when(~_is_missing(df, c), F.col(f"`{c}`").cast("double"))
        aggs += [
            F.count(v).alias(f"d_count_{i}"),
            F.avg(v).alias(f"d_mean_{i}"),
            F.stddev_samp(v).alias(f"d_std_{i}"),
            F.min(v).alias(f"d_min_{i}"),
            F.max(v).alias(f"d_max_{i}"),
            brackets(v).alias(f"d_ends_{i}"),
        ]
    correlated = numeric_columns(df, exclude) if target in names else []
    if correlated:
        y = F.col(target).cast("double")
        for i, c in enumerate(correlated):
            x = F.col(c).cast("double")
            aggs += [
                F.regr_sxy(y, x).alias(f"c_sxy_{i}"),
                F.regr_sxx(y, x).alias(f"c_sxx_{i}"),
                F.regr_syy(y, x).alias(f"c_syy_{i}"),
            ]
    row = df.agg(*aggs).first()
    out = {
        "n_rows": int(row["n_rows"]),
        "nulls": [(n, int(row[f"nulls_{i}"])) for i, n in enumerate(names)],
        "zero_rows": int(row["zero_rows"]) if present else 0,
        "zeros": [(c, int(row[f"zeros_{i}"])) for i, c in enumerate(present)],
        "describe": [
            (c, int(row[f"d_count_{i}"]), row[f"d_mean_{i}"], row[f"d_std_{i}"], row[f"d_min_{i}"], row[f"d_max_{i}"])
            for i, c in enumerate(described)
        ],
        "brackets": [row[f"d_ends_{i}"] for i in range(len(described))],
        "correlation": [],
    }
    for i, c in enumerate(correlated):
        sxy, sxx, syy = row[f"c_sxy_{i}"], row[f"c_sxx_{i}"], row[f"c_syy_{i}"]
        r = None
        if sxy is not None and sxx is not None and syy is not None:
            denom = math.sqrt(sxx * syy)
            if denom != 0:
                r = 1.0 if c == target else sxy / denom
        out["correlation"].append((c, r))
    return out


def target_correlation_from_totals(spark, totals: dict) -> DataFrame:
    """The ``target_correlation`` table from ``column_totals`` (ranked on the Spark driver, one row per column)."""
    ranked = sorted(
        enumerate(totals["correlation"]),
        key=lambda t: (t[1][1] is None, -abs(t[1][1]) if t[1][1] is not None else 0.0, t[0]),
    )
    return spark.createDataFrame(
        [(k + 1, c, r) for k, (_, (c, r)) in enumerate(ranked)], "rank bigint, column_name string, r double"
    )


def describe_from_totals(df: DataFrame, totals: dict, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """``describe_columns`` of the columns in ``totals``, with only the quartile pass left to run."""
    names = [d[0] for d in totals["describe"]]
    near = [(i, d[1], ends) for i, (d, ends) in enumerate(zip(totals["describe"], totals["brackets"], strict=True))]
    quartiles = {r["column_name"]: r for r in _quartiles(df, names, near, approx, accuracy).collect()}
    rows = []
    for c, count, mean, std, mn, mx in totals["describe"]:
        q = quartiles.get(c)
        rows.append((c, count, mean, std, mn, q["p25"] if q else None, q["p50"] if q else None, q["p75"] if q else None, mx))
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double",
    )


def null_counts_from_totals(spark, totals: dict) -> DataFrame:
    """The ``null_counts`` table from ``column_totals``."""
    return spark.createDataFrame(totals["nulls"], "column_name string, nulls bigint")


def duplicate_count(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Rows beyond the first of each group of identical rows, and the total row count.

    Two phases keep wide rows off the network. First every row is reduced to
    a 64-bit hash of all its values (null-aware) and the hashes are counted,
    partially on the map side, so only (hash, count) pairs are shuffled. Only
    rows whose hash occurs more than once can be duplicates; those hashes are
    kept, and their rows are found by a second scan and grouped by their full
    values, so hash collisions never change the answer. Without such hashes
    there is no second scan. ``n_rows`` may be passed when already counted
    (see ``column_totals``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(f"`{c}`") for c in df.columns]
    # Null markers make a null distinguishable from any value in the hash.
    hashed = df.withColumn(
        "_row_hash", F.xxhash64(*cols, *[F.col(f"`{c}`").isNull() for c in df.columns])
    )
    per_hash = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_hash_rows"))
    repeated = per_hash.where(F.col("_hash_rows") > 1).select("_row_hash").checkpoint()
    exact = (
        hashed.join(broadcast_if_small(repeated), "_row_hash", "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_group_rows"))
        .agg(F.coalesce(F.sum(F.col("_group_rows") - 1), F.lit(0)).alias("duplicates"))
        .first()
    )
    n_rows = df.count() if n_rows is None else n_rows
    return df.sparkSession.createDataFrame(
        [(int(exact["duplicates"]), n_rows)], "duplicates bigint, rows bigint"
    )


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] | None = DESCRIBE_DEFAULT,
    approx: bool = False,
    accuracy: int = 10000,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column; missing left out.

    Quartiles interpolate linearly between closest ranks when exact; the values
    of a column are then spread over many tasks. ``approx=True`` uses
    ``percentile_approx`` with rank error about 1/accuracy, and keeps every
    other statistic exact.
    """
    if columns is None:
        names = numeric_columns(df)
    else:
        names = [c for c in columns if c in df.columns]
    spark = df.sparkSession
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double"
    )
    if not names:
        return spark.createDataFrame([], schema)
    # Long form (pos, value) so one grouped aggregate serves every column.
    stacked = _stacked(df, names)
    moments = stacked.groupBy("pos").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        (F.percentile_approx("v", list(QUARTILES), accuracy) if approx else brackets("v")).alias("q"),
    )
    if not approx:
        # One row per column. Kept, because the second pass relies on these very brackets.
        moments = spark.createDataFrame(moments.collect(), moments.schema)
        moments = moments.drop("q").join(_exact_quartiles(stacked, moments), "pos", "left")
    all_pos = spark.createDataFrame(list(enumerate(names)), "pos int, column_name string")
    return (
        all_pos.join(moments, "pos", "left")
        .orderBy("pos")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.col("mean").cast("double").alias("mean"),
            F.col("std").cast("double").alias("std"),
            F.col("min").cast("double").alias("min"),
            F.col("q")[0].cast("double").alias("p25"),
            F.col("q")[1].cast("double").alias("p50"),
            F.col("q")[2].cast("double").alias("p75"),
            F.col("max").cast("double").alias("max"),
        )
    )


def _stacked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """(pos, v) rows: each listed column's value as double, null when missing."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pos"),
                        F.when(~_is_missing(df, n), F.col(f"`{n}`").cast("double")).alias("v"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        ).alias("s")
    ).select("s.pos", "s.v")


def _exact_quartiles(stacked: DataFrame, found: DataFrame) -> DataFrame:
    """Quartiles ``q`` per ``pos`` of (pos, v) rows; ``found`` has each column's ``count`` and brackets ``q``."""
    near = F.broadcast(found.select("pos", "count", F.col("q").alias("ends")))
    narrow = bracketed(stacked.where(F.col("v").isNotNull()).join(near, "pos"), "v", "ends", "count")
    return quantiles(counted_values(narrow, "pos", "v"), "pos", "v").select("pos", "q")


def _quartiles(df: DataFrame, names: Sequence[str], near: list[tuple], approx: bool, accuracy: int) -> DataFrame:
    """column_name, p25, p50, p75 of the listed columns in one grouped pass.

    ``near`` has each column's position, number of values and ``brackets``.
    """
    spark = df.sparkSession
    if not names:
        return spark.createDataFrame([], "column_name string, p25 double, p50 double, p75 double")
    stacked = _stacked(df, names)
    if approx:
        q = stacked.groupBy("pos").agg(F.percentile_approx("v", list(QUARTILES), accuracy).alias("q"))
    else:
        q = _exact_quartiles(stacked, spark.createDataFrame(near, "pos int, count bigint, q array<double>"))
    pos = spark.createDataFrame(list(enumerate(names)), "pos int, column_name string")
    return pos.join(q, "pos").select(
        "column_name",
        F.col("q")[0].cast("double").alias("p25"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p75"),
    )


def _zero(c: str):
    return F.coalesce(F.col(c) == 0, F.lit(False))


def any_zero(columns: Sequence[str] = COORDINATE_COLUMNS):
    """True when any listed column equals 0 (-0.0 included); null is not zero."""
    cond = None
    for c in columns:
        cond = _zero(c) if cond is None else (cond | _zero(c))
    return cond


def zero_coordinate_rows(
    df: DataFrame, columns: Sequence[str] = COORDINATE_COLUMNS, total: int | None = None
) -> DataFrame:
    """Rows with any coordinate exactly 0, each carrying the total of such rows.

    The total is counted first (one aggregate job, unless passed in) and
    attached as a literal.
    """
    rows = df.where(any_zero(columns)).select("row_no", *columns)
    total = rows.count() if total is None else total
    return rows.withColumn("zero_rows", F.lit(total).cast("bigint"))


def zero_counts(
    df: DataFrame, columns: Sequence[str] = COORDINATE_COLUMNS, totals: dict | None = None
) -> DataFrame:
    """Exact zeros per column (-0.0 included, null is not zero).

    ``totals`` of the same columns may be passed when already counted (see ``column_totals``).
    """
    if totals is not None:
        return df.sparkSession.createDataFrame(totals["zeros"], "column_name string, zeros bigint")
    names = [c for c in columns if c in df.columns]
    agg = df.agg(*[F.count_if(_zero(c)).alias(f"zeros_{i}") for i, c in enumerate(names)])
    return (
        _long_form(agg, names, ["zeros"])
        .orderBy("pos")
        .select("column_name", F.col("zeros").cast("bigint").alias("zeros"))
    )


def target_correlation(
    df: DataFrame, target: str = "fare_amount", exclude: Sequence[str] = ("trip_id", "row_no")
) -> DataFrame:
    """Pearson r of each numeric column with the target, strongest first.

    Ranked by descending |r|, nulls last, ties in schema order.
    """
    names = numeric_columns(df, exclude)
    y = F.col(target).cast("double")
    aggs = []
    for i, n in enumerate(names):
        x = F.col(n).cast("double")
        r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
        if n == target:
            r = F.when(r.isNotNull(), F.lit(1.0))
        aggs.append(r.alias(f"r_{i}"))
    long = _long_form(df.agg(*aggs), names, ["r"])
    from pyspark.sql import Window

    # At most one row per numeric column reaches this window.
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col("pos"))
    return long.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "column_name",
        F.col("r").cast("double").alias("r"),
    ).orderBy("rank")


def long_trip_totals(threshold: float = DISTANCE_MAX_KM) -> list[Column]:
    """The aggregates that ``long_trip_count`` needs of trips with their length."""
    return [
        F.count_if(F.col("dist_travel_km") > threshold).cast("bigint").alias("trips_over"),
        F.count(F.lit(1)).cast("bigint").alias("trips"),
    ]


def long_trip_count(
    trips: DataFrame, threshold: float = DISTANCE_MAX_KM, totals: dict | None = None
) -> DataFrame:
    """Trips strictly longer than ``threshold`` km, and all trips.

    ``totals`` may hold the ``long_trip_totals``, observed while the trips were written.
    """
    if totals is not None:
        row = (float(threshold), totals["trips_over"], totals["trips"])
        return trips.sparkSession.createDataFrame([row], "threshold double, trips_over bigint, trips bigint")
    return trips.agg(F.lit(float(threshold)).alias("threshold"), *long_trip_totals(threshold))


def preview_rows(df: DataFrame, rows: int = 5, columns: int = 5, order_by: str = "row_no") -> DataFrame:
    """The first ``rows`` rows by ``order_by``, showing only the first ``columns`` columns.

    A top-k: Spark plans it as TakeOrderedAndProject, keeping k rows per task.
    """
    keep = df.columns[:columns]
    return df.orderBy(order_by).limit(rows).select(*keep)


# ---------------------------------------------------------------- cleaning audit


def _audited_steps() -> list[RecipeStep]:
    return [s for s in default_recipe() if s.keep is not None] + [distance_step()]


def audit_totals() -> list[Column]:
    """The aggregates that ``cleaning_audit`` needs of distinct trips with their ``copies`` and length.

    They count for every filter the trips that fail it and pass all earlier
    ones, so each is charged to the first step it fails.
    """
    passed = F.lit(True)
    aggs = [F.sum("copies").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_rows")]
    for i, step in enumerate(_audited_steps()):
        keep = cleaning_definitely(step.keep())
        aggs.append(F.count_if(passed & ~keep).alias(f"removed_{i}"))
        passed = passed & keep
    return aggs


def cleaning_audit(raw: DataFrame, totals: dict | None = None) -> DataFrame:
    """Rows in, removed and left at each recipe step, counted in one pass.

    Raw rows are first grouped by their value columns (the recipe's distinct,
    with exact copies merged map-side), and one aggregate counts the groups
    that each step removes. No ``count()`` job per step. ``totals`` may hold
    the ``audit_totals``, observed while the same rows were cleaned.
    """
    if totals is None:
        groups = raw.groupBy(*VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        totals = trip_distance(groups).agg(*audit_totals()).first().asDict()
    raw_rows = int(totals["raw_rows"] or 0)
    distinct_rows = int(totals["distinct_rows"] or 0)
    records = [(1, "drop_columns", raw_rows, 0), (2, "drop_duplicates", raw_rows, raw_rows - distinct_rows)]
    rows_in = distinct_rows
    for i, step in enumerate(_audited_steps()):
        removed = int(totals[f"removed_{i}"] or 0)
        records.append((i + 3, step.name, rows_in, removed))
        rows_in -= removed
    spark = raw.sparkSession
    return spark.createDataFrame(
        [(n, s, ri, rm, ri - rm) for n, s, ri, rm in records],
        "step_no bigint, step string, rows_in bigint, removed bigint, rows_out bigint",
    )
