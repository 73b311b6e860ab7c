"""Reusable DataFrame operators of the roster jobs."""

from rosterforge.operators.latest import latest_per_key
from rosterforge.operators.lists import ordered_list
from rosterforge.operators.pivot import pivot_categories
from rosterforge.operators.relational import (
    distinct_keys,
    first_match,
    preview,
    restrict_to_cohort,
    sort_rows,
)

__all__ = [
    "distinct_keys",
    "first_match",
    "latest_per_key",
    "ordered_list",
    "pivot_categories",
    "preview",
    "restrict_to_cohort",
    "sort_rows",
]
