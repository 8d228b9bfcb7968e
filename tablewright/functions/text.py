"""Reading numbers, times and lists that arrive as text.

Feeds deliver every value as text, with sentinels (``N/A``), padding and
thousands separators mixed in. These helpers turn such text into typed values
with one rule each, so every job reads text the same way. Malformed text becomes
NULL instead of failing the job (ANSI casts would raise).

Patterns end in ``\\z`` rather than ``$`` because Java's ``$`` also matches
before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by ASCII digits, nothing else.
SIGNED_INTEGER_PATTERN = r"^-?[0-9]+\z"
# One or more ASCII digits, nothing else (no sign, no spaces).
DIGITS_PATTERN = r"^[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The only accepted timestamp layout: 'YYYY-MM-DD HH:MM:SS'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str, dtype: str = "bigint") -> Column:
    """Text holding an optional minus and ASCII digits, read as an integer; else NULL."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_INTEGER_PATTERN), c.try_cast(dtype))


def digits_text(c: Column | str, dtype: str = "bigint") -> Column:
    """Text of ASCII digits only, read as an integer; anything else (sign, spaces) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast(dtype))


def decimal_text(c: Column | str, dtype: str = "decimal(38,12)") -> Column:
    """Text holding a plain decimal number, read as a decimal; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(dtype))


def parse_timestamp_text(c: Column | str) -> Column:
    """Strict 'YYYY-MM-DD HH:MM:SS' text as a zone-less timestamp.

    NULL, empty, ``N/A`` and impossible dates or times (February 30th, hour 25)
    read as NULL.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def split_list_text(c: Column | str, sep: str = ",") -> Column:
    """Split delimited text into a list of trimmed, non-empty, distinct pieces.

    NULL or empty text gives an empty list; a piece repeated in one value is
    kept once, in order of first appearance. Case and inner spaces are kept.
    """
    c = _col(c)
    pieces = F.transform(F.split(F.coalesce(c, F.lit("")), sep), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != F.lit("")))


def folded_text(c: Column | str) -> Column:
    """Text for comparing names: lower case, no spaces at either end, runs of spaces as one; blank text is NULL."""
    c = _col(c)
    folded = F.trim(F.regexp_replace(F.lower(c), " +", " "))
    return F.when(folded != "", folded)
