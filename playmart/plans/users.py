"""User behaviour: sessions, activity, retention, funnels, churn, streaks and histories.

Per-user sequences (gaps, level switches, attribute stretches) use the bucketed helpers of
:mod:`playmart.operators.sequences`, so a user producing a tenth of all events is split
over hourly buckets rather than sorted in one task. Where only distinct times matter, rows
are first reduced to one per (user, second).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import month_start, utc_day
from playmart.functions.text import upper_key
from playmart.operators.sequences import hour_bucket, previous_in_order, running_count
from playmart.plans.context import StarInputs
from playmart.schemas import PLAY_PAGE

SESSION_GAP_SECONDS = 1800


def _known(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def _is_play() -> F.Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def _song_key() -> F.Column:
    artist, song = upper_key("artist"), upper_key("song")
    return F.when(artist.isNotNull() & song.isNotNull(), F.struct(artist, song))


def user_sessions(logs: DataFrame) -> DataFrame:
    """One row per logged (user_id, session_id); guests (NULL user) form their own group."""
    rows = logs.where(F.col("session_id").isNotNull() & F.col("ts").isNotNull())
    agg = rows.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"),
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count(F.when(_is_play(), F.lit(1))).cast("bigint").alias("plays"),
        F.count_distinct(F.when(_is_play(), _song_key())).cast("bigint").alias("distinct_songs"))
    return agg.withColumn(
        "duration_s", (F.unix_seconds("ended") - F.unix_seconds("started")).cast("bigint"))


def session_gap_sessions(logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's plays: a new session after more than ``gap_seconds`` idle.

    Sessions are cut on the distinct play seconds of each user (equal times stay together),
    then every play joins its session by (user, second).
    """
    plays = _known(logs).where(_is_play())
    seconds = plays.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    prev = previous_in_order(seconds, "user_id", ["ts"], ["ts"], hour_bucket("ts"))
    flagged = prev.withColumn(
        "_new", F.col("prev_ts").isNull()
        | ((F.unix_seconds("ts") - F.unix_seconds("prev_ts")) > F.lit(gap_seconds)))
    numbered = running_count(flagged, "user_id", ["ts"], "_new", hour_bucket("ts"), "session_no")
    keyed = plays.join(numbered.select("user_id", "ts", "session_no"), ["user_id", "ts"])
    return keyed.groupBy("user_id", F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"),
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.count_distinct("session_id").cast("bigint").alias("logged_sessions"))


def daily_active_users(logs: DataFrame) -> DataFrame:
    """DAU, WAU (7 days ending that day) and MAU (30 days) for every day of the span.

    An active day makes a user count on that day and those after it, up to the window's length. Where
    this overlaps with the user's previous active day, only the new part is added, so the
    starts and ends of these parts sum up to distinct users.
    """
    active = _known(logs).select("user_id", utc_day("ts").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    windows = {"dau": 1, "wau": 7, "mau": 30}
    changes = active.withColumn("before", before).select(F.inline(F.array(*[
        F.struct(day.alias("day"), *[F.lit(by if name == other else 0).alias(other) for other in windows])
        for name, length in windows.items()
        for day, by in ((F.greatest("day", F.date_add("before", length)), 1), (F.date_add("day", length), -1))])))
    daily = changes.groupBy("day").agg(*[F.sum(name).alias(name) for name in windows])
    span = active.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name) for name in windows])


def retention_cohorts(logs: DataFrame) -> DataFrame:
    """Of users registered in a month, how many are active in each later month."""
    rows = _known(logs).where(F.col("registration").isNotNull())
    cohorts = rows.groupBy("user_id").agg(month_start(F.min("registration")).alias("cohort"))
    activity = rows.select("user_id", month_start("ts").alias("active_month")).distinct()
    joined = activity.join(cohorts, "user_id")
    since = (F.months_between("active_month", "cohort")).cast("int")
    active = joined.groupBy("cohort", since.alias("months_since")).agg(
        F.count_distinct("user_id").cast("bigint").alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).alias("rate"))


def _level_rank() -> F.Column:
    # 'free' sorts before 'paid'; NULL last.
    return F.when(F.col("level").isNull(), F.lit(2)).when(F.col("level") == "paid", F.lit(1)) \
        .otherwise(F.lit(0))


def conversion_funnel(logs: DataFrame) -> DataFrame:
    """Per month, among users whose first row is 'free': played, visited Upgrade,
    submitted an upgrade (or had a later paid row), and ended the month paid."""
    rows = _known(logs).withColumn("month", month_start("ts"))
    order = F.struct(F.col("ts"), _level_rank())
    per_user = rows.groupBy("user_id", "month").agg(
        F.min_by("level", order).alias("first_level"),
        F.max_by("level", order).alias("last_level"),
        F.max(_is_play()).alias("played"),
        F.max(F.col("page") == "Upgrade").alias("visited"),
        F.max((F.col("page") == "Submit Upgrade") | (F.col("level") == "paid")).alias("submitted"))
    free = per_user.where(F.col("first_level") == "free")
    steps = free.select("user_id", "month", F.explode(F.array(
        F.when(F.col("played"), F.lit("played")),
        F.when(F.col("visited"), F.lit("visited")),
        F.when(F.col("submitted"), F.lit("submitted")),
        F.when(F.col("last_level") == "paid", F.lit("converted")))).alias("step"))
    return steps.where(F.col("step").isNotNull()).groupBy("month", "step").agg(
        F.count_distinct("user_id").cast("bigint").alias("users"))


def churned_users(logs: DataFrame) -> DataFrame:
    """Users with a 'Cancellation Confirmation', with when, level and history length."""
    rows = _known(logs)
    cancel = rows.where(F.col("page") == "Cancellation Confirmation").groupBy("user_id").agg(
        F.min(F.struct("ts", "level")).alias("_c"))
    churn = cancel.select("user_id", F.col("_c.ts").alias("churned_at"),
                          F.col("_c.level").alias("level"))
    history = rows.join(churn.select("user_id", "churned_at"), "user_id")
    stats = history.groupBy("user_id").agg(
        F.count(F.when(_is_play() & (F.col("ts") < F.col("churned_at")), F.lit(1)))
        .cast("bigint").alias("plays_before"),
        F.count_distinct(F.when(F.col("ts") <= F.col("churned_at"), utc_day("ts")))
        .cast("bigint").alias("active_days"),
        F.min("ts").alias("first_seen"))
    return churn.join(stats, "user_id").select(
        "user_id", "churned_at", "level", "plays_before", "active_days", "first_seen")


def listening_streaks(logs: DataFrame) -> DataFrame:
    """Runs of consecutive UTC days with a play per user, flagging each user's longest.

    Works on one row per (user, day), so a user's window is bounded by the days in the span.
    """
    days = _known(logs).where(_is_play()).groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_plays"))
    w = Window.partitionBy("user_id").orderBy("day")
    islands = days.withColumn("_grp", F.date_sub("day", F.row_number().over(w)))
    streaks = islands.groupBy("user_id", "_grp").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("_plays").cast("bigint").alias("plays"))
    longest = F.max("days").over(Window.partitionBy("user_id"))
    return streaks.select("user_id", "start_day", "end_day", "days", "plays",
                          (F.col("days") == longest).alias("is_longest"))


def user_first_last_seen(logs: DataFrame) -> DataFrame:
    """Per user: first and last event and play, plays, distinct songs and sessions."""
    return _known(logs).groupBy("user_id").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.min(F.when(_is_play(), F.col("ts"))).alias("first_play"),
        F.max(F.when(_is_play(), F.col("ts"))).alias("last_play"),
        F.count(F.when(_is_play(), F.lit(1))).cast("bigint").alias("plays"),
        F.count_distinct(F.when(_is_play(), _song_key())).cast("bigint").alias("distinct_songs"),
        F.count_distinct("session_id").cast("bigint").alias("sessions"))


def user_level_changes(logs: DataFrame) -> DataFrame:
    """Every switch between free and paid per user, ordered by time then 'free' first."""
    rows = _known(logs).where(F.col("level").isNotNull()).select(
        "user_id", "ts", "level").distinct()
    order = ["ts", "level"]
    prev = previous_in_order(rows, "user_id", order, ["level"], hour_bucket("ts"))
    return prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level"))
                      ).select("user_id", F.col("prev_level").alias("from_level"),
                               F.col("level").alias("to_level"), F.col("ts").alias("changed_at"))


HISTORY_ATTRS = ["first_name", "last_name", "gender", "level"]


def dim_users_history(logs: DataFrame) -> DataFrame:
    """Type-2 history: one row per stretch of unchanged attributes per user."""
    rows = _known(logs).select("user_id", "ts", *HISTORY_ATTRS).distinct().withColumn(
        "_row", F.lit(1))
    order = [F.col("ts"), _level_rank(), F.col("level"), F.col("first_name"),
             F.col("last_name"), F.col("gender")]
    prev = previous_in_order(rows, "user_id", order, [*HISTORY_ATTRS, "_row"], hour_bucket("ts"))
    changed = F.col("prev__row").isNull()
    for a in HISTORY_ATTRS:
        changed = changed | ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = prev.where(changed).select("user_id", "ts", *HISTORY_ATTRS)
    # Stretches are few per user: one per change, not per event.
    nxt = starts.withColumn("next_ts", F.lead("ts").over(Window.partitionBy("user_id").orderBy(*order)))
    return nxt.select("user_id", *HISTORY_ATTRS, F.col("ts").alias("valid_from"),
                      F.col("next_ts").alias("valid_to"),
                      F.col("next_ts").isNull().alias("is_current"))


def heavy_listener_flags(logs: DataFrame, max_daily_plays: int = 500,
                         max_concurrent_sessions: int = 3, overlap_seconds: int = 30) -> DataFrame:
    """Flag accounts whose plays are too dense or spread over too many sessions at once."""
    plays = _known(logs).where(_is_play())
    per_second = plays.groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    prev = previous_in_order(per_second, "user_id", ["ts"], ["ts"], hour_bucket("ts"))
    gap = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    per_second_overlaps = prev.groupBy("user_id").agg(
        F.sum("_n").alias("plays"),
        (F.sum(F.col("_n") - 1) + F.count(F.when(gap < overlap_seconds, F.lit(1))))
        .alias("_overlaps"))
    daily = plays.groupBy("user_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_daily")).groupBy("user_id").agg(
        F.max("_daily").cast("bigint").alias("max_daily"))
    hourly = plays.groupBy("user_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_distinct("session_id").alias("_sessions")).groupBy("user_id").agg(
        F.max("_sessions").cast("bigint").alias("concurrent_sessions"))
    joined = per_second_overlaps.join(daily, "user_id").join(hourly, "user_id")
    return joined.select(
        "user_id", F.col("plays").cast("bigint").alias("plays"), "max_daily",
        F.when(F.col("plays") > 1, F.col("_overlaps") / (F.col("plays") - 1))
        .alias("overlap_share"),
        "concurrent_sessions",
        ((F.col("max_daily") > max_daily_plays)
         | (F.col("concurrent_sessions") > max_concurrent_sessions)).alias("flagged"))


# Entry points over a folder of raw tables.

def _logs(spark: SparkSession, root: str) -> DataFrame:
    return StarInputs(spark, root).logs


def user_sessions_from_raw(spark, root):
    return user_sessions(_logs(spark, root))


def session_gap_sessions_from_raw(spark, root):
    return session_gap_sessions(_logs(spark, root))


def daily_active_users_from_raw(spark, root):
    return daily_active_users(_logs(spark, root))


def retention_cohorts_from_raw(spark, root):
    return retention_cohorts(_logs(spark, root))


def conversion_funnel_from_raw(spark, root):
    return conversion_funnel(_logs(spark, root))


def churned_users_from_raw(spark, root):
    return churned_users(_logs(spark, root))


def listening_streaks_from_raw(spark, root):
    return listening_streaks(_logs(spark, root))


def user_first_last_seen_from_raw(spark, root):
    return user_first_last_seen(_logs(spark, root))


def user_level_changes_from_raw(spark, root):
    return user_level_changes(_logs(spark, root))


def dim_users_history_from_raw(spark, root):
    return dim_users_history(_logs(spark, root))


def heavy_listener_flags_from_raw(spark, root):
    return heavy_listener_flags(_logs(spark, root))
