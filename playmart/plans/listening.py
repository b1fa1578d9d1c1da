"""Business figures on listening: capacity, subscriber balance, royalty shares and skipped songs.

One user produces a large share of all events, so nothing here orders a user's whole history in
one task: intervals are cut at midnight, levels reduced to one per month, sessions kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import month_start
from playmart.functions.text import fields_digest, upper_key
from playmart.plans import star
from playmart.plans.context import StarInputs
from playmart.plans.staging import stage
from playmart.schemas import LOG_FIELDS, LOG_STAGING
from playmart.sources.tables import raw_logs

DAY_SECONDS = 86_400
LEVELS = ("free", "paid")
LEFT = "Cancellation Confirmation"


def peak_concurrent_listeners(plays: DataFrame) -> DataFrame:
    """Per UTC day: the most users listening in one second, the first such second, and hours listened.

    A play lasts from its time for its length, over 0 and up to a day; a user listens while at
    least one of their plays lasts. Plays without a user or such a length are left out.
    """
    start = F.unix_seconds("ts")
    spans = plays.where(F.col("user_id").isNotNull() & (F.col("length") > 0) & (F.col("length") <= DAY_SECONDS)).select(
        "user_id", start.alias("start"), (start + F.ceil("length")).alias("end"))
    first, last = F.floor(F.col("start") / DAY_SECONDS), F.floor((F.col("end") - 1) / DAY_SECONDS)
    midnight = F.col("day") * DAY_SECONDS
    daily = spans.withColumn("day", F.explode(F.sequence(first, last))).select(
        "user_id", "day", F.greatest("start", midnight).alias("start"), F.least("end", midnight + DAY_SECONDS).alias("end"))
    # From here on a user has at most one row for each second of a day.
    daily = daily.groupBy("user_id", "day", "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy("user_id", "day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    heard = F.greatest("start", F.coalesce(F.max("end").over(before), F.col("start")))
    apart = daily.select("day", heard.alias("start"), "end").where("start < end")

    # And a day has one row for each second in which the number of listeners changes.
    changes = apart.select("day", F.inline(F.array(
        F.struct(F.col("start").alias("second"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("day", "second").agg(F.sum("change").alias("change"))
    listening = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    peaks = changes.withColumn("listening", listening).groupBy("day").agg(
        F.max(F.struct("listening", -F.col("second"))).alias("best"), (-F.sum(F.col("second") * F.col("change"))).alias("seconds"))
    return peaks.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
        F.col("best")["listening"].alias("peak"), F.timestamp_seconds(-F.col("best")["col2"]).alias("reached_at"),
        (F.col("seconds") / 3600).alias("listening_hours"))


def subscriber_movements(staged_logs: DataFrame) -> DataFrame:
    """Per month and level: users at the beginning, joined, switched, cancelled and at the end.

    A user's level at the end of a month is that of their latest second so far in which the log
    names exactly one level. Whoever confirms a cancellation has left for good.
    """
    events = staged_logs.where("user_id is not null and ts is not null")
    seconds = events.groupBy("user_id", "ts").agg(
        *[F.max(F.col("level").eqNullSafe(F.lit(level))).alias(level) for level in LEVELS],
        F.max(F.col("page").eqNullSafe(F.lit(LEFT))).alias("left"))
    level = F.when(F.col("free") != F.col("paid"), F.when(F.col("free"), F.lit("free")).otherwise(F.lit("paid")))
    months = seconds.withColumn("level", level).groupBy("user_id", month_start("ts").alias("month")).agg(
        F.max(F.when(F.col("level").isNotNull(), F.struct("ts", "level")))["level"].alias("level"),
        F.max("left").alias("left"))

    # One row per user and month with events; the level carries over months without.
    history = Window.partitionBy("user_id").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    placed = months.select(
        "user_id", "month", F.max("left").over(so_far).alias("gone"), F.last("level", ignorenulls=True).over(so_far).alias("known"))
    after = F.when(~F.col("gone"), F.col("known"))
    moves = placed.withColumn("after", after).withColumn("before", F.lag("after").over(history)).where(
        "not (before <=> after)").groupBy("month", "before", "after").agg(F.count("*").alias("users"))

    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    grid = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")).select(
        "month", F.explode(F.array(*map(F.lit, LEVELS))).alias("level"))

    def users(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("users"))), F.lit(0))

    counted = grid.join(moves.withColumnRenamed("month", "moved"), F.expr(
        "month = moved and (level = before or level = after)"), "left").groupBy("month", "level").agg(
        users("before is null").alias("joined"), users("before is not null and after = level").alias("switched_in"),
        users("before = level and after is not null").alias("switched_out"), users("after is null").alias("cancelled"))
    change = F.expr("joined + switched_in - switched_out - cancelled")
    # Two rows per month.
    closing = F.sum(change).over(Window.partitionBy("level").orderBy("month"))
    return counted.withColumn("closing", closing).select(
        "month", "level", (F.col("closing") - change).alias("opening"), "joined", "switched_in", "switched_out", "cancelled",
        "closing")


def artist_royalty_shares(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per month and artist: plays, listeners and two shares of the month's listening.

    ``events`` are raw log rows; equal ones are one play. A play is split evenly among the artists
    of the catalog records that match it. ``pro_rata_share`` weighs plays equally,
    ``user_centric_share`` listeners.
    """
    digested = events.where(F.trim("page") == star.PLAY_PAGE).withColumn("event", fields_digest(LOG_FIELDS))
    # Equal events have equal columns, so these are all that is shuffled to find them.
    unique = star.plays(stage(digested, LOG_STAGING, keep=["event"])).where("user_id is not null").select(
        "event", month_start("ts").alias("month"), "user_id", upper_key("artist").alias("name"), upper_key("song").alias("title")).distinct()
    plays = unique.groupBy("month", "user_id", "name", "title").agg(F.count("*").alias("plays"))
    records = staged_songs.where("artist_id is not null").groupBy(
        upper_key("artist_name").alias("name"), upper_key("title").alias("title")).agg(F.collect_set("artist_id").alias("artists"))
    parts = plays.join(records, ["name", "title"]).select(
        "month", "user_id", (F.col("plays") / F.size("artists")).alias("part"), F.explode("artists").alias("artist_id")).groupBy(
        "month", "user_id", "artist_id").agg(F.sum("part").alias("part"))
    by_user = parts.groupBy("month", "user_id").agg(F.sum("part").alias("all_parts"))
    by_month = by_user.groupBy("month").agg(F.sum("all_parts").alias("month_plays"), F.count("*").alias("month_listeners"))
    shares = parts.join(by_user, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("part").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("part") / F.col("all_parts")).alias("weight"))
    return shares.join(by_month, "month").select(
        "month", "artist_id", "plays", "listeners", (F.col("plays") / F.col("month_plays")).alias("pro_rata_share"),
        (F.col("weight") / F.col("month_listeners")).alias("user_centric_share"))


def song_skip_rates(plays: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per catalog song: plays that something followed in their session, and how many it cut off.

    A play is skipped if the session's next play begins before the song could end. Plays of one
    song in the same second are one, with the greatest length.
    """
    session = ["user_id", "session_id"]
    unique = plays.where("user_id is not null and session_id is not null").groupBy(
        *session, "ts", upper_key("artist").alias("name"), upper_key("song").alias("title")).agg(F.max("length").alias("length"))
    seconds = unique.groupBy(*session, "ts").agg(F.collect_list(F.struct("name", "title", "length")).alias("played"))
    later = F.lead("ts").over(Window.partitionBy(*session).orderBy("ts"))
    counted = seconds.withColumn("next", later).where("next is not null").select("ts", "next", F.inline("played")).where(
        "length > 0").groupBy("name", "title").agg(
        F.count("*").alias("plays"), F.count_if(F.unix_seconds("next") - F.unix_seconds("ts") < F.col("length")).alias("skipped"))
    records = staged_songs.where("song_id is not null").select(
        upper_key("artist_name").alias("name"), upper_key("title").alias("title"), "song_id").distinct()
    return counted.join(records, ["name", "title"]).groupBy("song_id").agg(
        F.sum("plays").alias("plays"), F.sum("skipped").alias("skipped")).withColumn(
        "skip_rate", F.col("skipped") / F.col("plays"))


# Entry points over a folder of raw tables.

def peak_concurrent_listeners_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return peak_concurrent_listeners(StarInputs(spark, root).plays)


def subscriber_movements_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return subscriber_movements(StarInputs(spark, root).logs)


def artist_royalty_shares_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return artist_royalty_shares(raw_logs(spark, root), StarInputs(spark, root).songs)


def song_skip_rates_from_raw(spark: SparkSession, root: str) -> DataFrame:
    inputs = StarInputs(spark, root)
    return song_skip_rates(inputs.plays, inputs.songs)
