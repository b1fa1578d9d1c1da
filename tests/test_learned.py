"""The churn model: population, labels and held-out ranking quality."""

import datetime as dt

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from playmart.plans import learned
from playmart.plans.context import StarInputs


def test_churn_scores_beat_chance_on_held_out_users(spark):
    scored, auc = learned.churn_scores(StarInputs(spark, data_dir("sf0.01")).logs)
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.held_out == (r.user_id % 5 == 0) for r in rows)
    assert len({r.user_id for r in rows}) == len(rows)
    assert auc is not None and auc >= 0.5


def test_upgrade_scores_cover_free_users(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.01')}/listen_log.parquet").select("userId", "ts", "level", "page").collect()
    last, paid, gone = {}, set(), set()
    for r in rows:
        if not (r["userId"] or "").strip() or not (r["ts"] or "").strip():
            continue
        user, second = int(r["userId"]), int(r["ts"]) // 1000
        if second < 1767225600:  # 2026-01-01
            last[user] = max(last.get(user, (0, "")), (second, (r["level"] or "").strip()))
            if (r["page"] or "").strip() == "Cancellation Confirmation":
                gone.add(user)
        elif second < 1769904000 and (r["level"] or "").strip() == "paid":  # 2026-02-01
            paid.add(user)
    scored, _ = learned.upgrade_scores(StarInputs(spark, data_dir("sf0.01")).logs)
    assert {r["user_id"]: r["label"] for r in scored.collect()} == {
        u: int(u in paid) for u, (_, level) in last.items() if level == "free" and u not in gone}


@pytest.mark.parametrize("scores", [learned.churn_scores, learned.upgrade_scores])
def test_log_is_read_once_for_features_and_once_for_labels(spark, scores):
    """Learning, scoring and judging use stored features. The users are made up."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def counted(page):
        read.add(1)
        return page

    days = [dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)]
    rows = [(user, day, user * 10 + i, "paid" if i and user % 2 else "free",
             "Cancellation Confirmation" if i and user % 2 else "NextSong") for user in range(40) for i, day in enumerate(days)]
    logs = spark.createDataFrame(rows, "user_id long, ts timestamp, session_id long, level string, page string")
    scored, _ = scores(logs.withColumn("page", counted.asNondeterministic()("page")))
    assert scored.count() == 40
    assert read.value <= 2 * len(rows)
