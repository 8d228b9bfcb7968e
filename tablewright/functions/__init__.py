"""Column expressions shared by the jobs."""

from tablewright.functions.text import (
    decimal_text,
    digits_text,
    integer_text,
    parse_timestamp_text,
    split_list_text,
)
from tablewright.functions.dates import (
    minute_boundaries,
    sunday_week_of_year,
    years_between,
)
from tablewright.functions.numeric import (
    percent,
    ratio,
    round_half_away,
    truncating_div,
)

__all__ = [
    "decimal_text",
    "digits_text",
    "integer_text",
    "parse_timestamp_text",
    "split_list_text",
    "minute_boundaries",
    "sunday_week_of_year",
    "years_between",
    "percent",
    "ratio",
    "round_half_away",
    "truncating_div",
]
