"""Column-level building blocks: every function maps Columns to a Column.

They compile to built-in Spark SQL expressions, so they stay inside whole-stage
codegen and never call back into Python.
"""

from fareflow.functions.geo import bearing_deg, haversine_km
from fareflow.functions.hashing import hash_fraction_below, md5_unit_bucket
from fareflow.functions.numbers import format_fixed, null_if_nan, round_half_even_exact
from fareflow.functions.text import clean_key, trim_unicode
from fareflow.functions.timeparse import parse_wall_clock

__all__ = [
    "bearing_deg",
    "clean_key",
    "format_fixed",
    "hash_fraction_below",
    "haversine_km",
    "md5_unit_bucket",
    "null_if_nan",
    "parse_wall_clock",
    "round_half_even_exact",
    "trim_unicode",
]
