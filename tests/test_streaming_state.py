"""Streaming state across a stop and a restart: windows and sessions close once, late rows count."""

import datetime as dt

from helpers import assert_same_rows
from pyspark.sql import functions as F

from playmart.plans.staging import stage_logs
from playmart.plans.users import user_sessions
from playmart.schemas import LOG_FIELDS, RAW_LOG_SCHEMA
from playmart.session import use_utc
from playmart.streaming import jobs

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _event(hours, user, session, page="NextSong", song="a"):
    values = {"ts": str(int((START + dt.timedelta(hours=hours)).timestamp() * 1000)), "userId": user, "sessionId": session,
              "page": page, "artist": "x", "song": song}
    return tuple(values.get(f) for f in LOG_FIELDS)


# Made-up events: the second part holds late rows of the first part's windows and sessions.
FIRST = [_event(0.1, "1", "1"), _event(0.2, "1", "1"), _event(0.3, "2", "2", song="b"), _event(0.4, None, "3", "Home"), _event(30, "1", "4")]
SECOND = [_event(0.5, "3", "5"), _event(0.6, "1", "1", song="B"), _event(0.6, None, "3"), _event(0.7, "1", "1", "Home"), _event(50, "2", "6")]
# It closes all that is open. What comes after it and is older than seven days is too late.
CLOSING = [_event(24 * 10, None, "-1")]
TOO_LATE = [_event(0.8, "1", "1"), _event(0.8, "9", "9")]


def _run_in_parts(spark, job, root):
    for part in (FIRST, SECOND, CLOSING, TOO_LATE):
        spark.createDataFrame(part, RAW_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        job(spark.readStream.schema(RAW_LOG_SCHEMA).parquet(f"{root}/in"), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def test_hourly_plays(spark, tmp_out):
    use_utc(spark)
    got = _run_in_parts(spark, jobs.hourly_plays, tmp_out).select(F.unix_seconds("window_start"), "plays", "listeners").collect()
    start = int(START.timestamp())
    assert_same_rows(got, [(start, 6, 3), (start + 30 * 3600, 1, 1), (start + 50 * 3600, 1, 1)])


def test_sessions(spark, tmp_out):
    use_utc(spark)
    got = _run_in_parts(spark, jobs.session_summary, tmp_out)
    expected = user_sessions(stage_logs(spark.createDataFrame(FIRST + SECOND, RAW_LOG_SCHEMA)))
    assert_same_rows(got.collect(), expected.select(*got.columns).collect())


def test_session_takes_rows_of_exactly_seven_days_ago(spark, tmp_out):
    """Only older rows are too late. The events are made up."""
    use_utc(spark)
    parts = [[_event(0, "1", "1")], [_event(24 * 7, "2", "2")], [_event(0, "1", "1", song="b")], [_event(24 * 15, None, "-1")]]
    for part in parts:
        spark.createDataFrame(part, RAW_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_out}/in")
        jobs.session_summary(spark.readStream.schema(RAW_LOG_SCHEMA).parquet(f"{tmp_out}/in"), f"{tmp_out}/out", f"{tmp_out}/checkpoint")
    got = spark.read.parquet(f"{tmp_out}/out").select("user_id", "session_id", "events", "distinct_songs").collect()
    assert_same_rows(got, [(1, 1, 2, 2), (2, 2, 1, 1)])
