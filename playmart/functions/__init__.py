"""Scalar column expressions: cleaning, lenient typing, calendar parts and text keys."""

from playmart.functions.calendar import calendar_parts, month_start, timestamp_text, utc_day
from playmart.functions.casting import (
    blank_to_null,
    clean_text,
    epoch_ms_to_timestamp,
    lenient_cast,
    sentinel_to_null,
    stage_value,
    trim_spaces,
)
from playmart.functions.text import normal_text, state_codes, upper_key

__all__ = [
    "blank_to_null", "calendar_parts", "clean_text", "epoch_ms_to_timestamp", "lenient_cast",
    "month_start", "normal_text", "sentinel_to_null", "stage_value", "state_codes",
    "timestamp_text", "trim_spaces", "upper_key", "utc_day",
]
