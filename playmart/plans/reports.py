"""Listening reports over the song-play fact and the staged log.

Calendar slices are computed from ``start_time`` directly: every fact time is a key of
dim_time and its parts are a function of that time, so joining dim_time would add a
shuffle without changing a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import calendar_parts, utc_day
from playmart.functions.text import state_codes
from playmart.plans.context import StarInputs

def _listeners():
    return F.count_distinct("user_id").cast("bigint").alias("listeners")


def _plays():
    return F.count(F.lit(1)).cast("bigint").alias("plays")


def plays_by_hour(fact: DataFrame) -> DataFrame:
    """Plays and listeners per UTC hour of day and subscription level (NULL a group)."""
    return fact.groupBy(F.hour("start_time").alias("hour"), "level").agg(_plays(), _listeners())


def plays_by_weekday(fact: DataFrame) -> DataFrame:
    """Plays and listeners per calendar year, ISO week and weekday (Sunday 1)."""
    parts = calendar_parts("start_time")
    return fact.groupBy(parts["year"].alias("year"), parts["week"].alias("week"),
                        parts["weekday"].alias("weekday")).agg(_plays(), _listeners())


def daily_plays(fact: DataFrame) -> DataFrame:
    """Per UTC day: plays, matched plays, listeners, sessions and the paid share."""
    return fact.groupBy(utc_day("start_time").alias("day")).agg(
        _plays(),
        F.count("song_id").cast("bigint").alias("matched"),
        _listeners(),
        F.count_distinct("user_id", "session_id").cast("bigint").alias("sessions"),
        (F.count(F.when(F.col("level") == "paid", F.lit(1))) /
         F.count("level")).alias("paid_share"),
    )


def top_songs(fact: DataFrame, dim_songs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played songs, ties at the cut kept (rank with gaps).

    Counts are combined map-side; the cut is found with a top-n (per-task tops merged), so
    no task ranks the whole catalog.
    """
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(_plays(), _listeners())
    cut = counts.orderBy(F.desc("plays")).limit(n).agg(F.min("plays")).first()[0]
    kept = counts.where(F.col("plays") >= F.lit(cut if cut is not None else 0))
    ranked = kept.withColumn("rank", F.rank().over(Window.orderBy(F.desc("plays"))).cast("int"))
    names = dim_songs.groupBy("song_id").agg(
        F.min(F.struct("title", "artist_name")).alias("_name"))
    return ranked.join(names, "song_id", "left").select(
        "rank", "song_id", F.col("_name.title").alias("title"),
        F.col("_name.artist_name").alias("artist_name"), "plays", "listeners")


def top_artists_per_month(fact: DataFrame, dim_artists: DataFrame, n: int = 10) -> DataFrame:
    """Per calendar month the ``n`` artists with most plays, ties at the cut kept."""
    counts = fact.where(F.col("artist_id").isNotNull()).groupBy("year", "month", "artist_id").agg(
        _plays())
    w = Window.partitionBy("year", "month").orderBy(F.desc("plays"))
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.join(dim_artists.select("artist_id", "artist_name"), "artist_id", "left").select(
        "year", "month", "rank", "artist_id", "artist_name", "plays")


def plays_by_level(fact: DataFrame) -> DataFrame:
    """Plays, listeners and plays per listener per month and level (NULL level a group)."""
    agg = fact.groupBy("year", "month", "level").agg(
        _plays(), _listeners(), F.count("user_id").alias("_user_plays"))
    return agg.select("year", "month", "level", "plays", "listeners",
                      F.when(F.col("listeners") > 0, F.col("_user_plays") / F.col("listeners"))
                      .alias("plays_per_listener"))


def plays_by_state(fact: DataFrame) -> DataFrame:
    """Plays and listeners per state code; a multi-state metro counts in every state."""
    exploded = fact.select("user_id", F.explode_outer(state_codes("location")).alias("state"))
    return exploded.groupBy("state").agg(_plays(), _listeners())


def page_mix_daily(logs: DataFrame) -> DataFrame:
    """Events and users per UTC day, page and auth, all pages and guests included."""
    return logs.where(F.col("ts").isNotNull()).groupBy(
        utc_day("ts").alias("day"), "page", "auth").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("user_id").cast("bigint").alias("users"))


def error_rate_daily(logs: DataFrame) -> DataFrame:
    """Events, errors (404 or 5xx), redirects (3xx) and error rate per day and method."""
    status = F.col("status")
    errors = F.count(F.when((status == "404") | status.startswith("5"), F.lit(1)))
    return logs.where(F.col("ts").isNotNull()).groupBy(
        utc_day("ts").alias("day"), "method").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        errors.cast("bigint").alias("errors"),
        F.count(F.when(status.startswith("3"), F.lit(1))).cast("bigint").alias("redirects"),
    ).withColumn("error_rate", F.col("errors") / F.col("events"))


# Platform markers, checked in this order (case-sensitive), and browser markers with their
# family names, checked in this order after the app prefix.
PLATFORMS = ["iPhone", "iPad", "Android", "Windows", "Mac OS X", "Linux"]
BROWSERS = [("Edg/", "Edge"), ("Firefox/", "Firefox"), ("Chrome/", "Chrome"), ("Safari/", "Safari")]
APP_PREFIX = "TunerApp/"


def agent_platform(agent):
    expr = F.lit("other")
    for name in reversed(PLATFORMS):
        expr = F.when(F.instr(agent, name) > 0, F.lit(name)).otherwise(expr)
    return F.when(agent.isNotNull(), expr)


def agent_family(agent):
    expr = F.lit("other")
    for marker, name in reversed(BROWSERS):
        expr = F.when(F.instr(agent, marker) > 0, F.lit(name)).otherwise(expr)
    expr = F.when(agent.startswith(APP_PREFIX), F.lit("app")).otherwise(expr)
    return F.when(agent.isNotNull(), expr)


def user_agent_families(fact: DataFrame) -> DataFrame:
    """Plays and listeners per client family and platform parsed from the agent text."""
    agent = F.regexp_replace(F.regexp_replace("user_agent", r'^"', ""), r'"$', "")
    # A user has few agents, each of which is parsed once.
    by_agent = fact.groupBy("user_id", "user_agent").agg(F.count(F.lit(1)).alias("n"))
    return by_agent.select("user_id", "n", agent_family(agent).alias("family"),
                           agent_platform(agent).alias("platform")).groupBy(
        "family", "platform").agg(F.sum("n").alias("plays"), _listeners())


def rolling_7day_plays(fact: DataFrame) -> DataFrame:
    """Daily plays with trailing 7-day sum and average over a gap-free day range.

    The per-day table has one row per day of the span, so its window is bounded by time.
    """
    daily = fact.groupBy(utc_day("start_time").alias("day")).agg(_plays())
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(daily, "day", "left").select(
        "day", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "plays", F.sum("plays").over(w).cast("bigint").alias("sum_7d")
                         ).withColumn("avg_7d", F.col("sum_7d") / F.lit(7.0))


def song_year_profile(fact: DataFrame, dim_songs: DataFrame) -> DataFrame:
    """Plays and distinct played songs per release decade (NULL decade a group)."""
    per_song = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(_plays())
    years = dim_songs.groupBy("song_id").agg(F.max("year").alias("year"))
    joined = per_song.join(years, "song_id", "left")
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count(F.lit(1)).cast("bigint").alias("songs"))


def artist_geo_grid(fact: DataFrame, dim_artists: DataFrame) -> DataFrame:
    """Artists and their plays per 10-degree cell of the artist dimension's coordinates."""
    located = dim_artists.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "artist_id",
        (F.floor(F.col("latitude") / 10) * 10).cast("int").alias("lat_cell"),
        (F.floor(F.col("longitude") / 10) * 10).cast("int").alias("lon_cell"))
    per_artist = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(_plays())
    joined = located.join(per_artist, "artist_id", "left")
    return joined.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).cast("bigint").alias("artists"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("bigint").alias("plays"))


# Entry points over a folder of raw tables.

def plays_by_hour_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_hour(StarInputs(spark, root).fact_rows)


def plays_by_weekday_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_weekday(StarInputs(spark, root).fact_rows)


def daily_plays_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return daily_plays(StarInputs(spark, root).fact_rows)


def top_songs_from_raw(spark: SparkSession, root: str) -> DataFrame:
    s = StarInputs(spark, root)
    return top_songs(s.fact_rows, s.dim_songs)


def top_artists_per_month_from_raw(spark: SparkSession, root: str) -> DataFrame:
    s = StarInputs(spark, root)
    return top_artists_per_month(s.fact_rows, s.dim_artists)


def plays_by_level_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_level(StarInputs(spark, root).fact_rows)


def plays_by_state_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return plays_by_state(StarInputs(spark, root).fact_rows)


def page_mix_daily_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return page_mix_daily(StarInputs(spark, root).logs)


def error_rate_daily_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return error_rate_daily(StarInputs(spark, root).logs)


def user_agent_families_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return user_agent_families(StarInputs(spark, root).fact_rows)


def rolling_7day_plays_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_plays(StarInputs(spark, root).fact_rows)


def song_year_profile_from_raw(spark: SparkSession, root: str) -> DataFrame:
    s = StarInputs(spark, root)
    return song_year_profile(s.fact_rows, s.dim_songs)


def artist_geo_grid_from_raw(spark: SparkSession, root: str) -> DataFrame:
    s = StarInputs(spark, root)
    return artist_geo_grid(s.fact_rows, s.dim_artists)
