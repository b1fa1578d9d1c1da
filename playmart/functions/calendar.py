"""Calendar attributes of timestamps, evaluated in the session time zone (UTC for this library)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    """hour 0-23, day of month, weekday 1-7 with Sunday 1, ISO week, month and calendar year.

    The year is the calendar year, not the ISO week-based year, so 2025-12-31 is week 1 of 2025.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return {
        "hour": F.hour(col),
        "day": F.dayofmonth(col),
        "weekday": F.dayofweek(col),
        "week": F.weekofyear(col),
        "month": F.month(col),
        "year": F.year(col),
    }


def utc_day(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def month_start(ts: str | Column) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def timestamp_text(ts: str | Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
