"""Replacing a sentinel text value with a fill computed from the rest of its column.

Each fill is an aggregate expression; :func:`fill_sentinel` evaluates all of
them in one pass over the input (one aggregate, partial per task) packed into
a single struct-valued scalar subquery, which Spark computes once and reuses
for every column that refers to it. The input is therefore scanned twice in
total whatever the number of columns, and the fills depend only on the
uncleaned input.

Only values exactly equal to the sentinel are replaced; NULL, lower-case or
padded look-alikes stay as they are and never count toward a fill.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import truncating_div
from tablewright.functions.text import DECIMAL_PATTERN, integer_text

DEFAULT_SENTINEL = "N/A"

FillRule = Callable[[Column], Column]


def _counting(c: Column, sentinel: str) -> Column:
    return c.isNotNull() & (c != F.lit(sentinel))


def integer_mean_fill(c: Column, sentinel: str = DEFAULT_SENTINEL) -> Column:
    """Mean of the integer-text values, truncated toward zero, as integer text.

    (1, 2) gives '1' and (-1, -2) gives '-1'. NULL when no value counts.
    """
    v = F.when(_counting(c, sentinel), integer_text(c))
    return truncating_div(F.sum(v), F.count(v)).cast("string")


def one_place_mean_fill(c: Column, sentinel: str = DEFAULT_SENTINEL) -> Column:
    """Mean of the decimal-text values after rounding each to a whole number.

    The mean is rounded half away from zero to one place and written with six
    decimals: (0.4, 0.4, 1.5) rounds to (0, 0, 2), averages 0.666... and gives
    '0.700000'. The rounding uses exact integer arithmetic on the sum ``s`` and
    count ``n`` (tenths = (20|s| + n) div 2n), so no intermediate rounding can
    shift a value across a half.
    """
    parsed = F.when(_counting(c, sentinel) & c.rlike(DECIMAL_PATTERN), c.try_cast("decimal(38,12)"))
    whole = F.round(parsed, 0).cast("decimal(38,0)")
    s = F.sum(whole)
    n = F.count(whole)
    tenths = F.call_function("div", F.abs(s) * 20 + n, n * 2)
    signed = F.when(s < 0, -tenths).otherwise(tenths)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / 10).cast("decimal(38,6)").cast("string"))


def mode_fill(c: Column, sentinel: str = DEFAULT_SENTINEL) -> Column:
    """Most frequent value as exact text; ties take the smallest value.

    Meant for category columns: the aggregate keeps one counter per distinct
    value, so its memory is bounded by the number of categories, not rows.
    """
    return F.mode(F.when(_counting(c, sentinel), c), deterministic=True)


def fill_sentinel(
    df: DataFrame, rules: dict[str, FillRule], sentinel: str = DEFAULT_SENTINEL
) -> DataFrame:
    """Replace ``sentinel`` in each column of ``rules`` by that rule's fill.

    Returns the same rows and columns, one for one, in input order.
    """
    names = list(rules)
    fills = df.agg(
        F.struct(*[rules[name](F.col(name), sentinel).alias(name) for name in names]).alias("fills")
    ).scalar()
    return df.select(
        *[
            F.when(F.col(c) == F.lit(sentinel), fills[c]).otherwise(F.col(c)).alias(c)
            if c in rules
            else F.col(c)
            for c in df.columns
        ]
    )
