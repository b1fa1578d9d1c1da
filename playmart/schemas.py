"""Declared schemas of the raw inputs, the staging specs and the star-schema tables.

Raw JSON is always read with a declared all-text schema (never inferred); types are
applied afterwards by staging, so a bad value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw log-event fields, in declared order, all nullable text.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

# Raw song-catalog fields, in declared order, all nullable text.
SONG_FIELDS = [
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
]


def text_schema(fields: list[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


RAW_LOG_SCHEMA = text_schema(LOG_FIELDS)
RAW_SONG_SCHEMA = text_schema(SONG_FIELDS)

# Staging specs: (raw field, staged name, staged type). Types are
# string, smallint, int, bigint, double, or epoch_ms (milliseconds to a timestamp).
LOG_STAGING = [
    ("artist", "artist", "string"),
    ("auth", "auth", "string"),
    ("firstName", "first_name", "string"),
    ("gender", "gender", "string"),
    ("itemInSession", "item_in_session", "int"),
    ("lastName", "last_name", "string"),
    ("length", "length", "double"),
    ("level", "level", "string"),
    ("location", "location", "string"),
    ("method", "method", "string"),
    ("page", "page", "string"),
    ("registration", "registration", "epoch_ms"),
    ("sessionId", "session_id", "bigint"),
    ("song", "song", "string"),
    ("status", "status", "string"),
    ("ts", "ts", "epoch_ms"),
    ("userAgent", "user_agent", "string"),
    ("userId", "user_id", "bigint"),
]

SONG_STAGING = [
    ("num_songs", "num_songs", "int"),
    ("artist_id", "artist_id", "string"),
    ("artist_latitude", "artist_latitude", "double"),
    ("artist_longitude", "artist_longitude", "double"),
    ("artist_location", "artist_location", "string"),
    ("artist_name", "artist_name", "string"),
    ("song_id", "song_id", "string"),
    ("title", "title", "string"),
    ("duration", "duration", "double"),
    ("year", "year", "smallint"),
]


@dataclass(frozen=True)
class TableSpec:
    """Layout of one star-schema table."""

    name: str
    schema: T.StructType
    key: str
    partition_by: tuple[str, ...]
    sort_by: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "SMALLINT": T.ShortType(), "INT": T.IntegerType(),
    "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "TIMESTAMP": T.TimestampType(),
    "DATE": T.DateType(), "BOOLEAN": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from 'name TYPE, ...' text (usable before any session exists)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name.upper()], True))
    return T.StructType(fields)


DIM_SONGS = TableSpec(
    "dim_songs",
    _schema("song_id STRING, title STRING, artist_id STRING, artist_name STRING, "
            "year SMALLINT, duration DOUBLE"),
    key="song_id",
    partition_by=("year", "artist_name"),
    sort_by=("song_id",),
)

DIM_ARTISTS = TableSpec(
    "dim_artists",
    _schema("artist_id STRING, artist_name STRING, location STRING, latitude DOUBLE, "
            "longitude DOUBLE"),
    key="artist_id",
    partition_by=(),
    sort_by=("artist_id",),
)

DIM_USERS = TableSpec(
    "dim_users",
    _schema("user_id BIGINT, first_name STRING, last_name STRING, gender STRING, level STRING"),
    key="user_id",
    partition_by=(),
    sort_by=("user_id",),
)

DIM_TIME = TableSpec(
    "dim_time",
    _schema("start_time TIMESTAMP, hour INT, day INT, weekday INT, week INT, month INT, year INT"),
    key="start_time",
    partition_by=("year", "month"),
    sort_by=("start_time",),
)

FACT_SONGPLAYS = TableSpec(
    "fact_songplays",
    _schema("songplay_id BIGINT, start_time TIMESTAMP, year INT, month INT, user_id BIGINT, "
            "level STRING, song_id STRING, artist_id STRING, session_id BIGINT, "
            "location STRING, user_agent STRING"),
    key="songplay_id",
    partition_by=("year", "month"),
    sort_by=("songplay_id",),
)

STAR_TABLES = (DIM_SONGS, DIM_ARTISTS, DIM_USERS, DIM_TIME, FACT_SONGPLAYS)
TABLES_BY_NAME = {t.name: t for t in STAR_TABLES}

# Columns that order fact rows for their repeatable id, after start_time.
FACT_ORDER = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
              "location", "user_agent"]

# Page value that marks a song play, compared exactly after trimming.
PLAY_PAGE = "NextSong"
