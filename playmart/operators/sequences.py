"""Per-key ordered operations (previous row, running count) that survive a hot key.

A window partitioned by user alone would put a user with a tenth of all events into one
task. Here rows are windowed per (key, time bucket), and what crosses bucket borders (the
last row of the previous bucket, the running total of earlier buckets) comes from a
per-(key, bucket) aggregate whose size is bounded by the number of buckets in the time
span, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def previous_in_order(df: DataFrame, key: str, order: list[str | Column], values: list[str],
                      bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: its value on the key's previous row in ``order``.

    ``order`` (ascending, NULLs first) must be a total order of the rows of one key, or
    rows equal in it must be interchangeable. ``bucket`` must not decrease along the order
    (for example the hour of the time that leads the order). The first row of a key gets
    NULLs. ``key`` must not be NULL.
    """
    with_b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*_cols(order))
    lagged = with_b.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        *[F.lag(v).over(w).alias(f"_lag_{v}") for v in values])
    payload = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))],
                       *[F.col(v).alias(v) for v in values])
    last = with_b.groupBy(key, "_bucket").agg(F.max(payload).alias("_last"))
    prev_last = last.select(
        key, "_bucket",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("_prev_last"))
    joined = lagged.join(prev_last, [key, "_bucket"])
    first_in_bucket = F.col("_pos") == F.lit(1)
    out = joined.select(
        *df.columns,
        *[F.when(first_in_bucket, F.col(f"_prev_last.{v}")).otherwise(F.col(f"_lag_{v}"))
          .alias(f"{prefix}{v}") for v in values])
    return out


def running_count(df: DataFrame, key: str, order: list[str | Column], flag: str, bucket: Column,
                  alias: str) -> DataFrame:
    """Add ``alias``: the number of rows with a true ``flag`` up to and including this row,
    per key in ``order``. Same requirements as :func:`previous_in_order`."""
    with_b = df.withColumn("_bucket", bucket)
    as_int = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0))
    w = (Window.partitionBy(key, "_bucket").orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = with_b.withColumn("_within", F.sum(as_int).over(w))
    totals = with_b.groupBy(key, "_bucket").agg(F.sum(as_int).alias("_bucket_total"))
    before = totals.select(
        key, "_bucket",
        F.coalesce(F.sum("_bucket_total").over(
            Window.partitionBy(key).orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    joined = within.join(before, [key, "_bucket"])
    return joined.select(*df.columns, (F.col("_before") + F.col("_within")).alias(alias))


def hour_bucket(ts: str | Column) -> Column:
    """Hours since the epoch: a bucket that never decreases along time."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(col) / F.lit(3600)).cast("bigint")
