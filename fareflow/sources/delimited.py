"""Processed trips as a comma-separated text folder with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _timestamp_text(c):
    """Wall-clock text: seconds always, a fraction only when non-zero.

    A plain cast: formatting would pass a wall-clock time through the session's
    zone, which moves those that its daylight saving skips.
    """
    return c.cast("string")


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV parts with one header line, replacing the folder.

    Timestamps become ``YYYY-MM-DD HH:MM:SS`` text, nulls empty fields, and
    doubles their shortest round-tripping decimal text. No index column is
    added. Missing parent folders are created by the file system.
    """
    out = df.select(
        *[
            _timestamp_text(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    out.write.mode("overwrite").option("header", True).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_delimited`` back with ``schema``."""
    as_text = T.StructType(
        [
            T.StructField(f.name, T.StringType())
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
            else f
            for f in schema.fields
        ]
    )
    raw = (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .schema(as_text)
        .csv(path)
    )
    return raw.select(
        *[
            F.col(f.name).try_cast(f.dataType).alias(f.name)
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
            else F.col(f.name)
            for f in schema.fields
        ]
    )
