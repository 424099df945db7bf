"""Raw trip ingest with a fixed schema.

The export is read by column name with the types stated below, never inferred.
NaN in a double column becomes null at ingest, so every later step sees a single
kind of missing value (Spark, unlike pandas, treats NaN as a value that compares
greater than everything).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.numbers import null_if_nan

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.LongType()),
    ]
)

# Other names under which a column may arrive: a blank header becomes `_c0`
# in Spark's CSV reader and `Unnamed: 0` in pandas exports.
COLUMN_ALIASES = {"row_no": ("_c0", "Unnamed: 0")}

# Spellings of a missing value in text exports, matched exactly.
MISSING_TEXT = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


class SchemaMismatchError(ValueError):
    """A required column is missing or has a type that cannot be read as stated."""


def _readable_as(actual: T.DataType, wanted: T.DataType) -> bool:
    if isinstance(wanted, T.LongType):
        return isinstance(actual, _INTEGRAL)
    if isinstance(wanted, T.DoubleType):
        return isinstance(actual, _FLOATING + _INTEGRAL)
    if isinstance(wanted, T.StringType):
        return isinstance(actual, (T.StringType, T.VarcharType, T.CharType))
    return actual == wanted


def conform(df: DataFrame, schema: T.StructType, aliases: dict | None = None) -> DataFrame:
    """Select ``schema``'s columns by name with its types; fail naming bad columns.

    Integer columns widen to bigint and float or integer columns to double;
    anything else (text where a number is wanted, say) is an error. Extra
    columns are dropped. Doubles have NaN turned into null.
    """
    aliases = aliases or {}
    present = {f.name: f.dataType for f in df.schema.fields}
    problems, exprs = [], []
    for field in schema.fields:
        name = next(
            (n for n in (field.name, *aliases.get(field.name, ())) if n in present), None
        )
        if name is None:
            problems.append(f"missing column {field.name!r}")
            continue
        if not _readable_as(present[name], field.dataType):
            problems.append(
                f"column {field.name!r} has type {present[name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
            continue
        c = F.col(f"`{name}`").cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            c = null_if_nan(c)
        exprs.append(c.alias(field.name))
    if problems:
        raise SchemaMismatchError("; ".join(problems))
    return df.select(*exprs)


# A number as exports write it, with white space around it or none.
NUMBER = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _typed(name: str, kind: T.DataType) -> Column:
    """A text column as ``kind``, with missing values null and an error for unreadable ones."""
    c = F.col(f"`{name}`")
    known = F.when(~c.isin(*MISSING_TEXT), c)
    if isinstance(kind, T.StringType):
        return known.alias(name)
    bad = F.raise_error(F.concat(F.lit(f"column {name!r} holds text that is no {kind.simpleString()}: "), known))
    # A cast alone would also take spellings of programming languages, such as 12d.
    number = F.when(known.rlike(NUMBER), known.try_cast(kind))
    return F.when(known.isNull(), None).otherwise(F.coalesce(number, bad.cast(kind))).alias(name)


def ingest_raw_trips(df: DataFrame) -> DataFrame:
    """Conform an already-loaded raw trip DataFrame to ``RAW_TRIP_SCHEMA``."""
    return conform(df, RAW_TRIP_SCHEMA, COLUMN_ALIASES)


def read_raw_trips(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw trip export (Parquet or CSV with a header) with the fixed schema.

    Parquet carries its own types in the footers, which are checked against the
    stated schema. CSV columns are matched by header name and read with the
    stated types (no inference). Every spelling in ``MISSING_TEXT`` reads as null;
    any other text in a number column fails the read, naming the column.
    """
    if fmt == "parquet":
        return ingest_raw_trips(spark.read.parquet(path))
    if fmt == "csv":
        text = spark.read.options(header=True, multiLine=True, quote='"', escape='"', nullValue="", emptyValue="").csv(path)
        wanted = {n: f.dataType for f in RAW_TRIP_SCHEMA.fields for n in (f.name, *COLUMN_ALIASES.get(f.name, ()))}
        return ingest_raw_trips(text.select(*[_typed(n, wanted.get(n, T.StringType())) for n in text.columns]))
    raise ValueError(f"unsupported format {fmt!r}")
