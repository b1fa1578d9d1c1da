"""Forecast of daily plays from a trend and the weekday, with intervals from past forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_day
from playmart.plans.context import StarInputs
from playmart.schemas import PLAY_PAGE

DAYS_AHEAD = 14
# Share of days that an interval should hold.
INTERVAL = 0.9
# Past forecasts that show how far off one is; each needs four weeks before it.
PAST_FORECASTS = 10
LEAST_DAYS = 28
SCHEMA = "day date, plays double, low double, high double, held_out_coverage double"


def _features(days: np.ndarray) -> np.ndarray:
    return np.column_stack([days / 100, days[:, None] % 7 == np.arange(7)])


def _ahead(counts: np.ndarray, end: int) -> np.ndarray:
    """Logarithms of the plays expected on the days from ``end`` on, learned from those before."""
    known = np.arange(end)
    # A little weight on small coefficients settles weekdays that were never seen.
    x, y = _features(known), np.log1p(counts[:end])
    middle = y.mean()
    weights = np.linalg.solve(x.T @ x + 0.01 * np.eye(x.shape[1]), x.T @ (y - middle))
    return _features(np.arange(end, end + DAYS_AHEAD)) @ weights + middle


def forecast_days(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float | None]:
    """(expected, low, high, coverage) of the ``DAYS_AHEAD`` days after a series of daily counts.

    The intervals are as wide as the errors of ``PAST_FORECASTS`` earlier forecasts, a week apart,
    were. ``coverage`` is the share of days within intervals that leave out the forecast they are
    measured on. With too few days for three such forecasts, intervals and coverage are unknown.
    """
    expected = _ahead(counts, len(counts))
    ends = [len(counts) - DAYS_AHEAD - 7 * k for k in range(PAST_FORECASTS)]
    errors = [np.log1p(counts[end:end + DAYS_AHEAD]) - _ahead(counts, end) for end in ends if end >= LEAST_DAYS]
    if len(errors) < 3:
        unknown = np.full(DAYS_AHEAD, np.nan)
        return np.expm1(expected), unknown, unknown, None

    def limits(some: list[np.ndarray]) -> np.ndarray:
        return np.quantile(np.concatenate(some), [(1 - INTERVAL) / 2, (1 + INTERVAL) / 2])

    inside = []
    for i, error in enumerate(errors):
        low, high = limits(errors[:i] + errors[i + 1:])
        inside.append((error >= low) & (error <= high))
    low, high = limits(errors)
    return np.expm1(expected), np.maximum(np.expm1(expected + low), 0), np.expm1(expected + high), float(np.mean(inside))


def daily_plays_forecast(staged_logs: DataFrame) -> DataFrame:
    """Plays expected on each of the 14 days after the log's end: the midnight nearest to its last event.

    Days without plays count as zero. Null intervals mean that the log is too short to judge them;
    with less than two complete days there is no forecast.
    """
    is_play = F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False))
    # One row per day.
    days = staged_logs.where("ts is not null").groupBy(utc_day("ts").alias("day")).agg(
        F.count_if(is_play).alias("plays"), utc_day(F.max("ts") + F.expr("interval 12 hours")).alias("end")).collect()
    found = {r["day"]: r["plays"] for r in days}
    first, end = min(found, default=dt.date.min), max((r["end"] for r in days), default=dt.date.min)
    counts = np.array([found.get(first + dt.timedelta(days=i), 0) for i in range((end - first).days)], dtype=float)
    rows = []
    if len(counts) > 1:
        expected, low, high, coverage = forecast_days(counts)
        rows = [(end + dt.timedelta(days=i), *(None if np.isnan(v) else float(v) for v in values), coverage)
                for i, values in enumerate(zip(expected, low, high))]
    return staged_logs.sparkSession.createDataFrame(rows, SCHEMA)


def daily_plays_forecast_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return daily_plays_forecast(StarInputs(spark, root).logs)
