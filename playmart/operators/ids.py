"""Row ids: positions in a total order, or cheap gapped ones.

A plain ``row_number()`` over an unpartitioned window would pull the whole table into one
task. Instead the rows are range-partitioned and sorted once, and each task's places are
moved on by the number of rows in the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.scratch import Scratch

ORDERED = "ordered"


def sequential_ids(df: DataFrame, order_cols: list[str], id_col: str, scratch: Scratch | None = None) -> DataFrame:
    """Add ``id_col``: each row's 0-based position in ``order_cols`` ascending, nulls last.

    Identical rows are interchangeable, so the ids are the same on every run. Runs a job that
    writes the ordered rows to the shared work area, which the result reads. A caller that
    passes ``scratch`` can drop the table ``ORDERED`` once the result is stored.
    """
    scratch = scratch or Scratch(df.sparkSession, "numbered-rows")
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    # The lower 33 bits of this id count the rows of a task.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = scratch.write(ranged.select("*", F.spark_partition_id().alias("_range"), place.alias("_place")), ORDERED)
    # One row per task of the sort.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg(F.count("*").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return rows.join(F.broadcast(offsets), "_range").select(
        (F.col("_offset") + F.col("_place")).alias(id_col), *df.columns)


def native_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Unique but gapped ids that depend on partitioning; the cheapest option."""
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)
