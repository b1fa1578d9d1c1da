"""Staging: clean and type raw text records in one projection, dropping nothing.

Every text field is trimmed of spaces and blank text becomes NULL; typed fields then go
through the lenient casts, so a bad value is NULL rather than a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.functions.casting import checked_value, parsed_value
from playmart.schemas import LOG_STAGING, SONG_STAGING


def stage(raw: DataFrame, spec: list[tuple[str, str, str]], blank_as_null: bool = True,
          keep: list[str] = ()) -> DataFrame:
    """Two selects built from a (raw field, staged name, type) spec.

    The first parses each text once; the checks of the second name the parsed value several times.
    """
    parsed = raw.select(*[parsed_value(src, type_name, blank_as_null).alias(name) for src, name, type_name in spec], *keep)
    return parsed.select(*[checked_value(name, type_name).alias(name) for _, name, type_name in spec], *keep)


def stage_songs(raw_songs: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Typed catalog records: num_songs int, coordinates and duration double, year smallint."""
    return stage(raw_songs, SONG_STAGING, blank_as_null)


def stage_logs(raw_logs: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Typed, snake_case log events; ts and registration become whole-second timestamps."""
    return stage(raw_logs, LOG_STAGING, blank_as_null)
