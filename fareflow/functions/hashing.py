"""Seeded, partition-independent row selection from an MD5 of a salt and a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def md5_prefix_value(salt: str, key: Column) -> Column:
    """First 8 hex digits of MD5(salt + key as decimal text), as an unsigned bigint."""
    digest = F.md5(F.concat(F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_fraction_below(salt: str, key: Column, fraction: float) -> Column:
    """True when the 32-bit MD5 prefix of ``salt + key`` is below ``fraction * 2^32``.

    The choice depends only on the salt and the key, never on row order or
    partitioning, so the selection of a subset is the subset of the selection.
    """
    return md5_prefix_value(salt, key) < F.lit(fraction * TWO_POW_32)


def md5_unit_bucket(salt: str, key: Column, buckets: int) -> Column:
    """Bucket 0 .. buckets-1 from the 32-bit MD5 prefix of ``salt + key``."""
    return (md5_prefix_value(salt, key) % F.lit(buckets)).cast("bigint")
