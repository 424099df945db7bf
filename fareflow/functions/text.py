"""Text normalisation shared by parsing and key matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written as a Java/RE2 character class:
# tab..carriage return, space, next line, no-break space, ogham space mark,
# en quad..hair space, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def trim_unicode(c: Column) -> Column:
    """Strip Unicode white space at both ends; null stays null."""
    return F.regexp_replace(c, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def clean_key(c: Column) -> Column:
    """Lookup key normalisation: trim white space at both ends, then lower-case."""
    return F.lower(trim_unicode(c))
