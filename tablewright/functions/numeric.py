"""Ratios and rounding that never fail a job on a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def percent(num: Column, den: Column) -> Column:
    """``num / den * 100``, dividing first; NULL on a NULL or zero divisor."""
    return ratio(num, den) * F.lit(100.0)


def truncating_div(num: Column, den: Column) -> Column:
    """Integer division truncated toward zero (-3 div 2 = -1); NULL on a zero divisor."""
    return F.when(den != 0, F.call_function("div", num.cast("bigint"), den.cast("bigint")))


def round_half_away(c: Column, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, in decimal arithmetic."""
    return F.round(c.cast("decimal(38,12)"), scale)
