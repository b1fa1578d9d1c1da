"""The star schema: four dimensions and the song-play fact, built from staged inputs.

Builders take staged DataFrames (see :mod:`playmart.plans.staging`) and return lazy
DataFrames. Only numbering the fact runs a job, which stores its rows in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import calendar_parts
from playmart.functions.casting import sentinel_to_null
from playmart.operators.dedup import distinct_rows, first_row_per_key, latest_rows_per_key
from playmart.operators.ids import native_ids, sequential_ids
from playmart.operators.joins import left_join_ignore_case
from playmart.operators.scratch import Scratch
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_ORDER,
    FACT_SONGPLAYS,
    PLAY_PAGE,
)


def plays(staged_logs: DataFrame) -> DataFrame:
    """Song plays: page exactly 'NextSong' (case-sensitive, after trimming) with a time."""
    return staged_logs.where((F.col("page") == F.lit(PLAY_PAGE)) & F.col("ts").isNotNull())


def dim_songs(staged_songs: DataFrame) -> DataFrame:
    """Distinct song records with a song_id; release year 0 becomes NULL.

    Only identical rows collapse, so a song_id whose records differ keeps several rows.
    """
    projected = staged_songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "artist_name",
        sentinel_to_null("year").alias("year"), "duration")
    return distinct_rows(projected).select(*DIM_SONGS.columns)


def dim_artists(staged_songs: DataFrame) -> DataFrame:
    """One row per artist_id from its record with the greatest staged year.

    Year descending with NULL last (so 0 beats NULL), then name, location, latitude and
    longitude ascending with NULL last. Records without a song_id take part.
    """
    renamed = staged_songs.select(
        "artist_id", "artist_name", F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
        "year")
    order = [-F.col("year").cast("int"), F.col("artist_name"), F.col("location"),
             F.col("latitude"), F.col("longitude")]
    return first_row_per_key(renamed, "artist_id", order, DIM_ARTISTS.columns)


def dim_users(staged_logs: DataFrame) -> DataFrame:
    """Each user's distinct attribute rows at their latest logged second, over all pages."""
    cols = DIM_USERS.columns
    latest = latest_rows_per_key(staged_logs.select(*cols, "ts"), "user_id", "ts")
    return distinct_rows(latest, cols)


def dim_time(staged_logs: DataFrame) -> DataFrame:
    """Each distinct second with a play, with its UTC calendar parts."""
    seconds = distinct_rows(plays(staged_logs).select(F.col("ts").alias("start_time")))
    parts = calendar_parts("start_time")
    return seconds.select("start_time", *[parts[c].alias(c) for c in DIM_TIME.columns[1:]])


def matched_plays_rows(staged_logs: DataFrame, staged_songs: DataFrame,
                       extra: list[str] = ()) -> DataFrame:
    """Plays left-joined to every catalog record with equal upper-cased artist and title."""
    play_rows = plays(staged_logs).select(
        F.col("ts").alias("start_time"), "user_id", "level", "session_id", "location",
        "user_agent", "artist", "song", *extra)
    return left_join_ignore_case(
        play_rows, staged_songs,
        keys=[("artist", "artist_name"), ("song", "title")],
        right_columns=["song_id", "artist_id"])


def fact_rows(staged_logs: DataFrame, staged_songs: DataFrame,
              extra: list[str] = ()) -> DataFrame:
    """Fact rows before numbering: one per play and matching catalog record.

    ``extra`` names staged log columns carried along (such as a load date).
    """
    joined = matched_plays_rows(staged_logs, staged_songs, extra)
    return joined.select(
        "start_time", F.year("start_time").alias("year"), F.month("start_time").alias("month"),
        "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        *extra)


def number_fact(rows: DataFrame, repeatable_ids: bool = True, scratch: Scratch | None = None) -> DataFrame:
    """Give fact rows their songplay_id and the fact's column order."""
    if repeatable_ids:
        numbered = sequential_ids(rows, FACT_ORDER, "songplay_id", scratch)
    else:
        numbered = native_ids(rows, "songplay_id")
    return numbered.select(*FACT_SONGPLAYS.columns)


def fact_songplays(staged_logs: DataFrame, staged_songs: DataFrame,
                   repeatable_ids: bool = True, scratch: Scratch | None = None) -> DataFrame:
    """Every play matched to the staged catalog by artist and title, ignoring case.

    Unmatched and guest plays stay; several matching records multiply a play. songplay_id
    is the 0-based position in (start_time, user_id, level, song_id, artist_id, session_id,
    location, user_agent) ascending with NULLs last; ``repeatable_ids=False`` uses the
    cheaper partition-dependent ids instead. The ordered rows are kept in ``scratch``.
    """
    return number_fact(fact_rows(staged_logs, staged_songs), repeatable_ids, scratch)


def matched_plays(fact: DataFrame) -> DataFrame:
    """Fact rows whose play found a catalog song."""
    return fact.where(F.col("song_id").isNotNull())
