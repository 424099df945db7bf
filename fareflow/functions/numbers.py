"""Numeric helpers: missing-value normalisation and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant 2^27 + 1: splits a double into two 26-bit halves.
_SPLITTER = 134217729.0


def null_if_nan(c: Column) -> Column:
    """NaN becomes null so that later steps see one kind of missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even_exact(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, ties to even.

    ``rint(x * 10^p)`` is right except when the rounded product lands exactly on
    a half while the exact product does not (2.675 is really 2.67499...). The
    product's rounding error is recovered exactly with a Veltkamp split (each
    half times 10^p is exact), and its sign settles such ties. The result is
    ``k / 10^p`` for the chosen integer k, so formatting it with ``%.{p}f``
    prints the intended digits.
    """
    scale = float(10**places)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    on_half = (p - fl) == F.lit(0.5)
    k = (
        F.when(on_half & (err > 0), fl + 1.0)
        .when(on_half & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return F.when(x.isNotNull(), k / F.lit(scale))


def format_fixed(x: Column, places: int) -> Column:
    """``x`` as text with ``places`` decimals from its exact value (halves to even); null stays null."""
    return F.when(x.isNotNull(), F.format_string(f"%.{places}f", round_half_even_exact(x, places)))
