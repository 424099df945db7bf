"""Strict wall-clock parsing of pickup-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.functions.text import trim_unicode

# Accepted layout after trimming: date, a space or 'T', time with ASCII digits,
# an optional fraction of up to six digits and an optional UTC designator.
WALL_CLOCK_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.[0-9]{1,6})?( UTC|Z|\+00:00)?$"
)


def parse_wall_clock(text: Column) -> Column:
    """Parse trip time text to timestamp_ntz, keeping the written wall-clock time.

    The text is trimmed of Unicode white space. It parses when it matches
    ``WALL_CLOCK_PATTERN`` and names a real date and time; the zone designator
    is accepted but never applied. Anything else gives null. The canonical
    ``YYYY-MM-DD HH:MM:SS[.f]`` text is built with one regex rewrite and
    converted with ``try_cast``, which rejects impossible dates and times
    (February 30, hour 24, second 60) with null instead of failing under ANSI
    mode. Year 0000 is not a calendar year here (years run from 0001), so
    every parsed value is representable by common date-time libraries.
    """
    t = trim_unicode(text)
    canonical = F.regexp_replace(t, WALL_CLOCK_PATTERN, "$1-$2-$3 $4:$5:$6$7")
    ok = t.rlike(WALL_CLOCK_PATTERN) & ~t.startswith("0000")
    return F.when(ok, canonical.try_cast("timestamp_ntz"))
