"""Session settings the library relies on, and the shared work area for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "playmart.work.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in this data model are UTC; calendar parts and partitions depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables.

    Taken from ``playmart.work.dir`` if set, else from the checkpoint folder the cluster
    names in ``spark.checkpoint.dir`` (or one set with ``setCheckpointDir``). Every executor
    must be able to read it, so there is no fallback to a machine-local folder.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        raise RuntimeError(
            "set spark.checkpoint.dir (or playmart.work.dir) to a shared folder first")
    return checkpoint.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared work area for one run of a job."""
    return f"{shared_dir(spark)}/playmart/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work area when the session has no folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/playmart/checkpoints")
