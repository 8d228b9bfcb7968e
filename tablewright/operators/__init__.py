"""Reusable DataFrame operators."""

from tablewright.operators.relational import (
    distinct_rows,
    join_prefixed,
    latest_by_key,
    copies_once,
    top_k,
)
from tablewright.operators.aggregates import frequency_ranks, running_total
from tablewright.operators.impute import (
    fill_sentinel,
    integer_mean_fill,
    mode_fill,
    one_place_mean_fill,
)
from tablewright.operators.lists import explode_list, explode_pairs
from tablewright.operators.hierarchy import reachable_pairs

__all__ = [
    "distinct_rows",
    "join_prefixed",
    "latest_by_key",
    "copies_once",
    "top_k",
    "frequency_ranks",
    "running_total",
    "fill_sentinel",
    "integer_mean_fill",
    "mode_fill",
    "one_place_mean_fill",
    "explode_list",
    "explode_pairs",
    "reachable_pairs",
]
