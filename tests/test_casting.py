"""Typing of raw text: odd values become NULL and never stop a job."""

import datetime as dt

from pyspark.sql import functions as F

from playmart.functions.casting import epoch_ms_to_timestamp, lenient_cast
from playmart.plans.quality import late_event_report
from playmart.schemas import LOG_FIELDS


def _cast(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_integers(spark):
    values = ["123", "-4.9", "123\n", "1e3", "", None, "9999999999999999999"]
    assert _cast(spark, values, lambda c: lenient_cast(c, "bigint")) == [123, -4, None, None, None, None, None]


def test_doubles(spark):
    values = ["12.5", "1.7E+12", ".5", "12.5d", "NaN", "Infinity", "1e999", "n/a", "3\n", None]
    assert _cast(spark, values, lambda c: lenient_cast(c, "double")) == [12.5, 1.7e12, 0.5] + [None] * 7


def test_extreme_times(spark):
    values = ["-9223372036854775808", "9223372036854775807", "-1", "1700000000999"]
    got = _cast(spark, values, lambda c: epoch_ms_to_timestamp(c).cast("bigint"))
    assert got == [None, None, -1, 1700000000]


def test_a_file_without_a_date_is_not_late(spark):
    row = {f: None for f in LOG_FIELDS} | {"ts": "1700000000000", "page": "NextSong"}
    columns = [*LOG_FIELDS, "src_path"]
    rows = [tuple((row | {"src_path": p})[c] for c in columns) for p in ("log_data/other.json", "log_data/2023-11-16-a.json")]
    report = late_event_report(spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))).collect()
    assert [tuple(r) for r in report] == [(dt.date(2023, 11, 16), 2, 1, 1)]
