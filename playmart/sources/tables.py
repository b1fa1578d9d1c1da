"""Tables stored as Parquet under one folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_SONGS = "song_catalog"
RAW_LOGS = "listen_log"
LANDED_FILES = "landed_files"
RAW_LINES = "raw_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def raw_songs(spark: SparkSession, root: str) -> DataFrame:
    """Catalog records as read from JSON: all text, plus ``src_path``."""
    return read_table(spark, root, RAW_SONGS)


def raw_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log events as read from JSON: all text, plus ``src_path``."""
    return read_table(spark, root, RAW_LOGS)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of landed data files: path, dataset ('song' or 'log'), landed_at."""
    return read_table(spark, root, LANDED_FILES)


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Text lines of a landing area: path, line_no, line."""
    return read_table(spark, root, RAW_LINES)
