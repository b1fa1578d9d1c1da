"""Staged inputs read from a folder of raw tables (``song_catalog``, ``listen_log``) or of JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.sql import register_views
from playmart.plans.ingest import dataset_of, is_glob_data_file
from playmart.plans.staging import stage, stage_logs, stage_songs
from playmart.schemas import LOG_FIELDS, LOG_STAGING, SONG_FIELDS, SONG_STAGING
from playmart.session import use_utc
from playmart.sources.json_lines import LOG_FILES, SONG_FILES, json_records, read_json_lines
from playmart.sources.tables import raw_lines, raw_logs, raw_songs

STAGED_LOGS = "stage_log_data"
STAGED_SONGS = "stage_song_data"


def staged_songs_at(spark: SparkSession, root: str) -> DataFrame:
    """The catalog under ``root`` staged; sets the session to UTC."""
    use_utc(spark)
    return stage_songs(raw_songs(spark, root).select(*SONG_FIELDS))


def staged_logs_at(spark: SparkSession, root: str) -> DataFrame:
    """The log under ``root`` staged; sets the session to UTC."""
    use_utc(spark)
    return stage_logs(raw_logs(spark, root).select(*LOG_FIELDS))


def stage_json(spark: SparkSession, source: str | list[str] | DataFrame, spec: list[tuple[str, str, str]],
               view: str | None = None) -> DataFrame:
    """Read JSON Lines, clean and type their fields, and register the result for later SQL.

    ``source`` is a path or pattern, a list of them, or a DataFrame with the lines in ``line``.
    ``spec`` lists (raw field, staged name, type). Every line that is not blank gives a row, of
    NULLs if it is not one JSON object. A table already registered as ``view`` is replaced.
    """
    use_utc(spark)
    fields = [field for field, _, _ in spec]
    raw = json_records(source, fields) if isinstance(source, DataFrame) else read_json_lines(spark, source, fields)
    staged = stage(raw, spec)
    if not view:
        return staged
    register_views({view: staged})
    return spark.table(view)


def staged_songs_from_json(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """The catalog's JSON files under ``root`` read and staged; ``view`` names it for later SQL."""
    return stage_json(spark, f"{root.rstrip('/')}/{SONG_FILES}", SONG_STAGING, view)


def staged_logs_from_json(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """The log's JSON files under ``root`` read and staged; ``view`` names it for later SQL."""
    return stage_json(spark, f"{root.rstrip('/')}/{LOG_FILES}", LOG_STAGING, view)


def staged_landing_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(logs, songs) of the data files kept as text lines in ``raw_lines``, registered for SQL."""
    lines = raw_lines(spark, root).where(is_glob_data_file("path"))
    return (stage_json(spark, lines.where(dataset_of("path") == "log"), LOG_STAGING, STAGED_LOGS),
            stage_json(spark, lines.where(dataset_of("path") == "song"), SONG_STAGING, STAGED_SONGS))


def staged_landing_logs(spark: SparkSession, root: str) -> DataFrame:
    """The landed log events as :data:`STAGED_LOGS` holds them; the songs are registered too."""
    return staged_landing_lines(spark, root)[0]
