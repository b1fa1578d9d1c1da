"""Intermediate tables in the cluster's shared work area.

Writing a table cuts lineage and survives lost executors, because every executor can read
it. A job removes the tables that it no longer needs; only tables written through the same
object are ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.session import new_run_dir


class Scratch:
    """Tables of one run of a job."""

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = new_run_dir(spark, job)
        self._written: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` and return it read back."""
        if name in self._written:
            raise ValueError(f"{name} is already written")
        path = f"{self._root}/{name}"
        self._written[name] = path
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that :meth:`write` stored; no DataFrame may still read them."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(conf).delete(path, True)
