"""The forecast and the user groups on made-up series and habits with a known answer."""

import datetime as dt

import numpy as np
from conftest import data_dir
from helpers import duck

from playmart.plans import forecast
from playmart.plans.reference_sql import with_staging


def test_trend_and_weekdays_are_found():
    random = np.random.default_rng(2)
    days = np.arange(200)
    truth = 300 * np.exp(days / 400) * np.array([1, 1.1, 1, 0.9, 1.3, 2, 1.7])[days % 7]
    counts = np.round(truth * np.exp(random.normal(0, 0.05, 200)))
    expected, low, high, coverage = forecast.forecast_days(counts[:186])
    assert np.all(np.abs(expected / truth[186:] - 1) < 0.1)
    assert np.mean((counts[186:] >= low) & (counts[186:] <= high)) >= 0.7
    assert 0.8 <= coverage <= 1


def test_forecast_follows_the_log(spark):
    rows = forecast.daily_plays_forecast_from_raw(spark, data_dir("sf0.01")).collect()
    last = duck(data_dir("sf0.01")).execute(with_staging("SELECT max(ts) FROM staged_logs")).fetchone()[0]
    assert [r["day"] for r in rows] == [(last + dt.timedelta(hours=12)).date() + dt.timedelta(days=i) for i in range(14)]
    assert all(0 <= r["low"] <= r["plays"] <= r["high"] for r in rows)
    assert rows[0]["held_out_coverage"] > 0.75
    none = spark.createDataFrame([], "ts timestamp, page string")
    assert forecast.daily_plays_forecast(none).collect() == []
