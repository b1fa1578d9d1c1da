"""Staged inputs and star-schema tables of one raw folder, built lazily and shared."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.plans.inputs import staged_logs_at, staged_songs_at


class StarInputs:
    """The staged catalog and log under ``root`` and the tables derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def logs(self) -> DataFrame:
        return staged_logs_at(self.spark, self.root)

    @cached_property
    def songs(self) -> DataFrame:
        return staged_songs_at(self.spark, self.root)

    @cached_property
    def plays(self) -> DataFrame:
        return star.plays(self.logs)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The fact without its ids, which take a job of their own to assign."""
        return star.fact_rows(self.logs, self.songs)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_songplays(self.logs, self.songs)

    @cached_property
    def dim_songs(self) -> DataFrame:
        return star.dim_songs(self.songs)

    @cached_property
    def dim_artists(self) -> DataFrame:
        return star.dim_artists(self.songs)

    @cached_property
    def dim_users(self) -> DataFrame:
        return star.dim_users(self.logs)

    @cached_property
    def dim_time(self) -> DataFrame:
        return star.dim_time(self.logs)
