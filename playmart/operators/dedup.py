"""Three kinds of deduplication, each planned to survive a hot key.

* :func:`distinct_rows` removes identical rows (hash aggregate with map-side combine).
* :func:`first_row_per_key` keeps exactly one row per key, chosen by an order. It is an
  aggregate over a struct, so a key holding a third of all rows is combined map-side
  instead of being sorted in one window task.
* :func:`latest_rows_per_key` keeps the distinct rows at their key's greatest time. Equal
  rows are combined map-side first, so the window sees a key's distinct rows, not its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over the given columns; NULLs compare equal."""
    return (df.select(*columns) if columns else df).distinct()


def first_row_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: the row first by ``order`` (each ascending, nulls last).

    For a descending numeric order pass its negation. Rows equal in every order expression
    are broken by the payload columns, so the pick is repeatable.
    """
    sort_fields = []
    for i, expr in enumerate(order):
        sort_fields.append(expr.isNull().alias(f"_n{i}"))
        sort_fields.append(expr.alias(f"_v{i}"))
    payload = [F.col(c).alias(c) for c in columns if c != key]
    best = F.min(F.struct(*sort_fields, F.struct(*payload).alias("_row"))).alias("_best")
    picked = df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best._row.{c}").alias(c) for c in columns if c != key]
                         ).select(*columns)


def max_per_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """Greatest non-NULL value per key."""
    return df.groupBy(key).agg(F.max(value).alias(alias or f"max_{value}"))


def latest_rows_per_key(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Distinct rows at their key's greatest ``ts``, ties kept; NULL key or time never qualifies."""
    valid = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    newest = valid.groupBy(*[c for c in df.columns if c != ts]).agg(F.max(ts).alias(ts))
    latest = F.max(ts).over(Window.partitionBy(key))
    return newest.withColumn("_latest", latest).where(F.col(ts) == F.col("_latest")).select(*df.columns)
