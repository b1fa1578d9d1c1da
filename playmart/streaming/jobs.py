"""Structured Streaming jobs over log events arriving as raw text records.

Each job takes a streaming DataFrame of raw log rows (the 18 declared text fields) and
output and checkpoint folders, and runs until the available input is processed
(``availableNow``). Checkpoints make restarts neither lose nor repeat rows: the file sink
commits each micro-batch exactly once, and the ``foreachBatch`` upserts write one version
folder per batch id, so a replayed batch rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.plans import star
from playmart.plans.maintenance import merge_user_dimension
from playmart.plans.staging import stage, stage_logs
from playmart.schemas import DIM_USERS, FACT_SONGPLAYS, LOG_FIELDS, LOG_STAGING, PLAY_PAGE

LATE_LIMIT = "7 days"
LATE_SECONDS = 7 * 86_400
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SESSION_IDLE_SECONDS = 1800


def _staged_with_raw(raw: DataFrame) -> DataFrame:
    """Staged columns next to the raw fields they came from (raw names prefixed '_raw_')."""
    kept = [f"_raw_{f}" for f in LOG_FIELDS]
    return stage(raw.select(*LOG_FIELDS, *[F.col(f).alias(k) for f, k in zip(LOG_FIELDS, kept)]), LOG_STAGING, keep=kept)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fact_append(raw_stream: DataFrame, staged_songs: DataFrame, output_path: str,
                checkpoint_path: str) -> None:
    """Append song-play fact rows, partitioned by year and month, as events arrive.

    Copies of a play, equal in all 18 raw fields, are dropped however late they arrive. The
    state therefore keeps a checksum per play for good, in RocksDB on the workers' disks. The
    catalog is a static table (stream-static left join).
    """
    conf = raw_stream.sparkSession.conf
    store = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    staged = _staged_with_raw(raw_stream)
    plays = staged.where((F.col("page") == F.lit(PLAY_PAGE)) & F.col("ts").isNotNull())
    fields = F.to_json(F.struct(*[f"_raw_{f}" for f in LOG_FIELDS]))
    unique = plays.withColumn("_copy", F.sha2(fields, 256)).dropDuplicates(["_copy"])
    rows = star.fact_rows(unique.select(*[name for _, name, _ in LOG_STAGING]), staged_songs)
    query = (rows.select(*FACT_SONGPLAYS.columns[1:]).writeStream.format("parquet")
             .option("path", output_path).option("checkpointLocation", checkpoint_path)
             .partitionBy("year", "month").outputMode("append")
             .trigger(availableNow=True).start())
    try:
        _run(query)
    finally:
        if store is None:
            conf.unset(STATE_STORE)
        else:
            conf.set(STATE_STORE, store)


def hourly_plays(raw_stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Append plays and distinct listeners of each one-hour event-time window once it closes.

    The watermark trails the newest play by seven days: later rows are dropped, and a window is
    written when it has passed its end. Windows still open when the input ends stay in the
    checkpoint's state, where the next run takes them up.
    """
    plays = star.plays(stage_logs(raw_stream)).withWatermark("ts", LATE_LIMIT)
    by_user = plays.groupBy(F.window("ts", "1 hour"), "user_id").agg(F.count("*").alias("n"))
    hourly = by_user.groupBy(F.window(F.window_time("window"), "1 hour")).agg(
        F.sum("n").alias("plays"), F.count("user_id").alias("listeners"))
    _append(hourly.select(F.col("window.start").alias("window_start"), "plays", "listeners"), output_path, checkpoint_path)


def _append(result: DataFrame, output_path: str, checkpoint_path: str) -> None:
    _run(result.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint_path)
         .outputMode("append").trigger(availableNow=True).start())


def _latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    """Folder of the newest committed version below batch ``before``, if any."""
    from pyspark.errors import AnalysisException

    try:
        done = spark.read.parquet(f"{root}/_versions").where(F.col("batch_id") < before)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise
    latest = done.agg(F.max("batch_id")).first()[0]
    return None if latest is None else f"{root}/v{latest}"


def _commit_version(spark: SparkSession, root: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(
        f"{root}/_versions")


def user_latest(raw_stream: DataFrame, table_root: str, checkpoint_path: str) -> None:
    """Upsert the user dimension per micro-batch: a user's rows change only when the batch
    holds a later second (ties add rows). Each batch writes version ``v<batch_id>``."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logs = stage_logs(batch)
        previous = _latest_version(spark, table_root, batch_id)
        if previous is None:
            current = spark.createDataFrame([], DIM_USERS.schema)
            latest = spark.createDataFrame([], "user_id bigint, latest_ts timestamp")
        else:
            current = spark.read.parquet(f"{previous}/users")
            latest = spark.read.parquet(f"{previous}/latest")
        merged, newest = merge_user_dimension(current, latest, logs)
        merged.write.mode("overwrite").parquet(f"{table_root}/v{batch_id}/users")
        newest.write.mode("overwrite").parquet(f"{table_root}/v{batch_id}/latest")
        _commit_version(spark, table_root, batch_id)

    query = (raw_stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    _run(query)


def read_user_latest(spark: SparkSession, table_root: str) -> DataFrame:
    path = _latest_version(spark, table_root, 2 ** 62)
    if path is None:
        return spark.createDataFrame([], DIM_USERS.schema)
    return spark.read.parquet(f"{path}/users").select(*DIM_USERS.columns)


OPEN_SESSION = ("user_id long, session_id long, started long, ended long, events long, plays long, songs array<string>, "
                "idle boolean")
SESSION = "user_id long, session_id long, started timestamp, ended timestamp, events long, plays long, distinct_songs long, duration_s long"


def _session_parts(logs: DataFrame) -> DataFrame:
    """What a batch of staged events adds to each session."""
    is_play = F.coalesce(F.col("page") == PLAY_PAGE, F.lit(False))
    # One digest per artist and title, so that an open session stays small.
    song = F.when(is_play & F.col("artist").isNotNull() & F.col("song").isNotNull(),
                  F.md5(F.to_json(F.array(F.upper("artist"), F.upper("song")))))
    second = F.unix_seconds("ts")
    return logs.groupBy("user_id", "session_id").agg(
        F.min(second).alias("started"), F.max(second).alias("ended"), F.count("*").alias("events"),
        F.count_if(is_play).alias("plays"), F.collect_set(song).alias("songs"))


def session_summary(raw_stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Append a summary of each logged (user_id, session_id) session once it has been idle for 30 minutes.

    Time trails the newest event by seven days; rows older than that are ignored. Each batch merges
    its events with the open sessions, which it stores as version ``v<batch_id>`` below the checkpoint
    folder together with those that it closes. The closed ones are then appended by a stream of their own,
    so that a batch that is run again repeats none. Sessions still open when the input ends stay
    there, where the next run takes them up.
    """
    store, closed = f"{checkpoint_path}/sessions", f"{checkpoint_path}/closed"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logs = stage_logs(batch).where("session_id is not null and ts is not null")
        previous, here = _latest_version(spark, store, batch_id), f"{store}/v{batch_id}"
        newest = logs.agg(F.max(F.unix_seconds("ts"))).first()[0]
        parts = [logs]
        if previous is not None:
            before = spark.read.parquet(f"{previous}/newest").first()[0]
            if before is not None:
                parts = [logs.where(F.unix_seconds("ts") >= before - LATE_SECONDS)]
                newest = before if newest is None else max(before, newest)
            parts.append(spark.read.schema(OPEN_SESSION).parquet(f"{previous}/merged").where("not idle").drop("idle"))
        merged = _session_parts(parts[0])
        if len(parts) > 1:
            merged = merged.unionByName(parts[1]).groupBy("user_id", "session_id").agg(
                F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"),
                F.sum("plays").alias("plays"), F.array_distinct(F.flatten(F.collect_list("songs"))).alias("songs"))
        idle = F.col("ended") + SESSION_IDLE_SECONDS <= F.lit(newest).cast("long") - LATE_SECONDS
        merged.withColumn("idle", idle).write.mode("overwrite").partitionBy("idle").parquet(f"{here}/merged")
        merged = spark.read.schema(OPEN_SESSION).parquet(f"{here}/merged")
        merged.where("idle").select(
            "user_id", "session_id", F.timestamp_seconds("started").alias("started"), F.timestamp_seconds("ended").alias("ended"),
            "events", "plays", F.size("songs").cast("long").alias("distinct_songs"),
            (F.col("ended") - F.col("started")).alias("duration_s")).write.mode("overwrite").parquet(f"{closed}/v{batch_id}")
        spark.createDataFrame([(newest,)], "newest long").write.mode("overwrite").parquet(f"{here}/newest")
        _commit_version(spark, store, batch_id)

    _run(raw_stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{checkpoint_path}/events")
         .trigger(availableNow=True).start())
    _append(raw_stream.sparkSession.readStream.schema(SESSION).parquet(f"{closed}/*"), output_path, f"{checkpoint_path}/output")
