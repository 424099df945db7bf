"""Selecting the model features, splitting train from test, and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS, SPLIT_SEED, TARGET_COLUMN, TEST_SHARE
from fareflow.functions.hashing import hash_fraction_below, md5_unit_bucket


class MissingFeatureColumnsError(ValueError):
    """The input lacks required feature or target columns (all are listed)."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__("missing feature columns: " + ", ".join(self.missing))


class IncompleteRowsError(ValueError):
    """Rows with a null feature or target reached a model that cannot take them."""


def prepare_features(
    trips: DataFrame,
    feature_columns: Sequence[str] = FEATURE_COLUMNS,
    target_column: str = TARGET_COLUMN,
    drop_incomplete: bool = True,
    key: str = "trip_id",
) -> DataFrame:
    """trip_id, the features as double in model order, and the target.

    Raises ``MissingFeatureColumnsError`` listing every absent column. Rows
    with a null (or NaN) feature or target are dropped with
    ``drop_incomplete``; otherwise their presence fails the job when the
    result is evaluated.
    """
    needed = [*feature_columns, target_column]
    missing = [c for c in needed if c not in trips.columns]
    if missing:
        raise MissingFeatureColumnsError(missing)
    out = trips.select(
        F.col(key).cast("bigint").alias(key),
        *[F.col(c).cast("double").alias(c) for c in feature_columns],
        F.col(target_column).cast("double").alias(target_column),
    )
    complete = None
    for c in needed:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        complete = ok if complete is None else (complete & ok)
    if drop_incomplete:
        return out.where(complete)
    return out.where(
        F.when(complete, F.lit(True)).otherwise(
            F.raise_error(F.lit("incomplete feature row: null feature or target"))
        )
    )


def split_expr(key: Column, share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> Column:
    """'test' when MD5(seed:key)'s 32-bit prefix is below share x 2^32, else 'train'."""
    return F.when(hash_fraction_below(f"{seed}:", key, share), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(
    df: DataFrame, share: float = TEST_SHARE, seed: int = SPLIT_SEED, key: str = "trip_id"
) -> DataFrame:
    """Add ``split``; the assignment depends only on the seed and the row key."""
    return df.withColumn("split", split_expr(F.col(key), share, seed))


def fold_expr(key: Column, salt: str, folds: int) -> Column:
    """Fold 0 .. folds-1 from MD5(salt + key); independent of partitioning."""
    return md5_unit_bucket(salt, key, folds).cast("int")


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale (population std; 1 for a constant feature)."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns_exprs(self, prefix: str = "") -> list[Column]:
        return [
            ((F.col(c) - F.lit(m)) / F.lit(s)).alias(prefix + c)
            for c, m, s in zip(self.columns, self.means, self.scales)
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its z-score, keeping other columns in place."""
        exprs = {c: e for c, e in zip(self.columns, self.columns_exprs())}
        return df.select(*[exprs.get(c, F.col(c)) for c in df.columns])

    def sql_statement(self, prefix: str = "z_") -> str:
        """The scaling as a SQL projection adding ``<prefix><feature>`` columns."""
        terms = ", ".join(
            f"(`{c}` - {double_literal(m)}) / {double_literal(s)} AS `{prefix}{c}`"
            for c, m, s in zip(self.columns, self.means, self.scales)
        )
        return f"SELECT *, {terms} FROM __THIS__"


def double_literal(v: float) -> str:
    """A Spark SQL double literal that reads back to exactly ``v``."""
    return f"{float(v)!r}D"


def fit_scaler(train: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Scaler:
    """Means and population standard deviations of the training rows.

    Two small aggregation passes: the means, then the mean squared deviation
    from them, which is numerically stable for columns whose spread is tiny
    next to their level (coordinates, years). A column whose smallest value is
    its largest has scale 1: its rounded mean must not pass for a spread.
    """
    row = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[(F.min(c) == F.max(c)).alias(f"same{i}") for i, c in enumerate(columns)],
    ).first()
    means = tuple(float(row[f"m{i}"] or 0.0) for i in range(len(columns)))
    dev = train.agg(
        *[
            F.avg((F.col(c) - F.lit(m)) * (F.col(c) - F.lit(m))).alias(f"v{i}")
            for i, (c, m) in enumerate(zip(columns, means))
        ]
    ).first()
    scales = []
    for i in range(len(columns)):
        v = float(dev[f"v{i}"] or 0.0)
        scales.append(v**0.5 if v > 0 and not row[f"same{i}"] else 1.0)
    return Scaler(tuple(columns), means, tuple(scales))


def standardize(split_df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> tuple[DataFrame, Scaler]:
    """z-scores from training-row statistics applied to every row; returns the scaler too."""
    scaler = fit_scaler(split_df.where(F.col("split") == "train"), columns)
    return scaler.transform(split_df), scaler
