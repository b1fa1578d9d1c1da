"""Composable DataFrame operators: deduplication, case-insensitive joins, ids, checks, SQL."""
from playmart.operators.dedup import (
    distinct_rows,
    first_row_per_key,
    latest_rows_per_key,
    max_per_key,
)
from playmart.operators.ids import native_ids, sequential_ids
from playmart.operators.joins import left_join_ignore_case

__all__ = [
    "distinct_rows", "first_row_per_key",
    "latest_rows_per_key", "left_join_ignore_case", "max_per_key", "native_ids",
    "sequential_ids",
]
