"""Data-quality checks of the raw inputs, the catalog and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import timestamp_text, utc_day
from playmart.functions.casting import stage_value, trim_spaces
from playmart.functions.text import fields_digest, normal_text, upper_key
from playmart.plans import star
from playmart.plans.context import StarInputs
from playmart.plans.staging import stage_logs
from playmart.schemas import LOG_FIELDS, LOG_STAGING, SONG_FIELDS, SONG_STAGING
from playmart.session import use_utc
from playmart.sources.tables import landed_files, raw_logs, raw_songs


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _cast_failures(raw: DataFrame, dataset: str, spec) -> DataFrame:
    """One wide aggregate over the raw table, then one small row per typed field."""
    typed = [(src, t) for src, _, t in spec if t != "string"]
    aggs = []
    for src, t in typed:
        text = trim_spaces(src)
        present = text.isNotNull() & (text != F.lit(""))
        failed = present & stage_value(F.col(src), t).isNull()
        aggs += [F.count(F.when(present, F.lit(1))).alias(f"{src}__present"),
                 F.count(F.when(failed, F.lit(1))).alias(f"{src}__failed"),
                 F.min(F.when(failed, text)).alias(f"{src}__example")]
    wide = raw.agg(*aggs)
    return _union([wide.select(
        F.lit(dataset).alias("dataset"), F.lit(src).alias("field"),
        F.col(f"{src}__present").cast("bigint").alias("present"),
        F.col(f"{src}__failed").cast("bigint").alias("failed"),
        F.col(f"{src}__example").alias("example")) for src, _ in typed])


def cast_failure_report(songs_raw: DataFrame, logs_raw: DataFrame) -> DataFrame:
    """Per typed field: present values and those that staging turns into NULL."""
    return _cast_failures(songs_raw, "song", SONG_STAGING).unionByName(
        _cast_failures(logs_raw, "log", LOG_STAGING))


def _profile(raw: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [F.count(F.when(col.isNull(), F.lit(1))).alias(f"{c}__nulls"),
                 F.count(F.when(trim_spaces(col) == F.lit(""), F.lit(1))).alias(f"{c}__blanks"),
                 F.count_distinct(col).alias(f"{c}__distinct"),
                 F.min(F.length(col)).alias(f"{c}__min_len"),
                 F.max(F.length(col)).alias(f"{c}__max_len")]
    wide = raw.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return _union([wide.select(
        F.lit(dataset).alias("dataset"), F.lit(c).alias("column"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
        F.col(f"{c}__blanks").cast("bigint").alias("blanks"),
        F.col(f"{c}__distinct").cast("bigint").alias("distinct_values"),
        F.col(f"{c}__min_len").cast("int").alias("min_len"),
        F.col(f"{c}__max_len").cast("int").alias("max_len")) for c in columns])


def column_profile(songs_raw: DataFrame, logs_raw: DataFrame) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every raw column."""
    return _profile(songs_raw, "song", [*SONG_FIELDS, "src_path"]).unionByName(
        _profile(logs_raw, "log", [*LOG_FIELDS, "src_path"]))


def orphan_fact_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact values missing from their dimension's key, with the fact rows carrying them.

    Fact values are counted first (map-side combined), so the anti-join sees one row per
    distinct value.
    """
    refs = [("dim_time", "start_time", timestamp_text("start_time")),
            ("dim_users", "user_id", F.col("user_id").cast("string")),
            ("dim_songs", "song_id", F.col("song_id")),
            ("dim_artists", "artist_id", F.col("artist_id"))]
    parts = []
    for dim, col, text in refs:
        counts = fact.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).cast("bigint").alias("fact_rows"))
        keys = dims[dim].select(col).distinct()
        missing = counts.join(keys, col, "left_anti")
        parts.append(missing.select(F.lit(dim).alias("dimension"), text.alias("fact_value"),
                                    "fact_rows"))
    return _union(parts)


CONFLICT_FIELDS = ["artist_id", "artist_name", "duration", "title", "year"]


def song_conflicts(dim_songs: DataFrame) -> DataFrame:
    """Song ids with several dimension rows and the fields that disagree among them."""
    aggs = [F.count(F.lit(1)).cast("bigint").alias("records")]
    # A struct around the value makes NULL count as a value of its own.
    aggs += [F.count_distinct(F.struct(F.col(c))).alias(f"_{c}") for c in CONFLICT_FIELDS]
    per_song = dim_songs.groupBy("song_id").agg(*aggs).where(F.col("records") > 1)
    fields = F.array_compact(F.array(*[F.when(F.col(f"_{c}") > 1, F.lit(c))
                                       for c in CONFLICT_FIELDS]))
    return per_song.select("song_id", "records", fields.alias("fields"))


def artist_name_variants(staged_songs: DataFrame) -> DataFrame:
    """Artist ids with several names, and upper-cased names used by several ids."""
    rows = staged_songs.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    pairs = rows.select("artist_id", "artist_name").distinct()
    by_id = pairs.groupBy("artist_id").agg(
        F.array_sort(F.collect_list("artist_name")).alias("variants")).where(
        F.size("variants") > 1).select(F.lit("id").alias("kind"), F.col("artist_id").alias("value"),
                                        "variants")
    by_name = pairs.select(upper_key("artist_name").alias("value"), "artist_id").distinct() \
        .groupBy("value").agg(F.array_sort(F.collect_list("artist_id")).alias("variants")) \
        .where(F.size("variants") > 1).select(F.lit("name").alias("kind"), "value", "variants")
    return by_id.unionByName(by_name).select(
        "kind", "value", F.size("variants").cast("bigint").alias("n"), "variants")


def exact_duplicate_events(logs_raw: DataFrame) -> DataFrame:
    """Groups of raw log rows equal in all 18 event fields (their file ignored).

    Rows are compared by a digest of their fields, so that only reported fields are shuffled.
    """
    shown = ["ts", "userId", "sessionId", "itemInSession", "page"]
    groups = logs_raw.select(fields_digest(LOG_FIELDS).alias("_event"), *shown, "src_path").groupBy("_event", *shown).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.count_distinct("src_path").cast("bigint").alias("files"))
    return groups.where(F.col("copies") >= 2).select(*shown, "copies", "files")


FILE_DAY = r"(\d{4}-\d{2}-\d{2})[^/]*$"


def late_event_report(logs_raw: DataFrame) -> DataFrame:
    """Events whose log file is dated on another day than the event, per file day and lag."""
    ts = stage_value(F.col("ts"), "epoch_ms")
    file_day = F.try_to_date(F.regexp_extract("src_path", FILE_DAY, 1), "yyyy-MM-dd")
    rows = logs_raw.select(ts.alias("ts"), file_day.alias("file_day"),
                           trim_spaces("page").alias("page")).where(F.col("ts").isNotNull())
    lagged = rows.withColumn("lag_days", F.datediff("file_day", utc_day("ts")))
    return lagged.where(F.col("lag_days") != 0).groupBy("file_day", "lag_days").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count(F.when(F.col("page") == "NextSong", F.lit(1))).cast("bigint").alias("plays"))


def landed_file_audit(listing: DataFrame, logs_raw: DataFrame, songs_raw: DataFrame) -> DataFrame:
    """Listed files without rows, and rows whose file is not listed."""
    loaded = logs_raw.groupBy(F.col("src_path").alias("path")).agg(
        F.count(F.lit(1)).alias("_rows")).withColumn("_from", F.lit("log")).unionByName(
        songs_raw.groupBy(F.col("src_path").alias("path")).agg(
            F.count(F.lit(1)).alias("_rows")).withColumn("_from", F.lit("song")))
    loaded = loaded.groupBy("path").agg(F.sum("_rows").alias("_rows"), F.min("_from").alias("_from"))
    joined = listing.select("path", "dataset").join(loaded, "path", "full_outer")
    issue = (F.when(F.col("_rows").isNull(), F.lit("listed_without_rows"))
             .when(F.col("dataset").isNull(), F.lit("rows_without_listing")))
    return joined.where(issue.isNotNull()).select(
        "path", F.coalesce("dataset", "_from").alias("dataset"), issue.alias("issue"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"))


def catalog_keys(staged_songs: DataFrame) -> DataFrame:
    """Matching keys of catalog records with their number of records."""
    return staged_songs.select(upper_key("artist_name").alias("_ak"), upper_key("title").alias("_tk")) \
        .where(F.col("_ak").isNotNull() & F.col("_tk").isNotNull()) \
        .groupBy("_ak", "_tk").agg(F.count(F.lit(1)).alias("_records"))


def _play_keys(plays: DataFrame) -> DataFrame:
    return plays.withColumn("_ak", upper_key("artist")).withColumn("_tk", upper_key("song"))


def catalog_match_rate_daily(staged_logs: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per day: plays, plays matching at least one catalog record, and several records.

    The catalog is reduced to one row per key with its record count before the join, so
    a play is never multiplied.
    """
    plays = _play_keys(star.plays(staged_logs))
    joined = plays.join(catalog_keys(staged_songs), ["_ak", "_tk"], "left")
    return joined.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.count(F.when(F.col("_records") >= 1, F.lit(1))).cast("bigint").alias("matched"),
        F.count(F.when(F.col("_records") >= 2, F.lit(1))).cast("bigint").alias("multi_matched"),
    ).withColumn("match_rate", F.col("matched") / F.col("plays"))


def unmatched_plays(staged_logs: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays with no catalog record under the exact case-insensitive rule."""
    plays = _play_keys(star.plays(staged_logs))
    return plays.join(catalog_keys(staged_songs), ["_ak", "_tk"], "left_anti")


def unmatched_song_demand(staged_logs: DataFrame, staged_songs: DataFrame,
                          min_plays: int = 3) -> DataFrame:
    """Most played artist-and-title pairs that match no catalog record."""
    rows = unmatched_plays(staged_logs, staged_songs).where(
        F.col("_ak").isNotNull() & F.col("_tk").isNotNull())
    return rows.groupBy(F.col("_ak").alias("artist_key"), F.col("_tk").alias("song_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.count_distinct("user_id").cast("bigint").alias("listeners"),
        F.min("ts").alias("first_played")).where(F.col("plays") >= min_plays)


def play_length_mismatch(staged_logs: DataFrame, staged_songs: DataFrame,
                         tolerance: float = 1.0) -> DataFrame:
    """Matched plays whose reported length differs from the catalog duration by > tolerance."""
    plays = _play_keys(star.plays(staged_logs).where(F.col("length").isNotNull()))
    catalog = staged_songs.where(F.col("duration").isNotNull()).select(
        upper_key("artist_name").alias("_ak"), upper_key("title").alias("_tk"), "song_id",
        "duration")
    joined = plays.join(catalog, ["_ak", "_tk"])
    diff = F.col("length") - F.col("duration")
    return joined.where(F.abs(diff) > tolerance).select(
        "ts", "user_id", "song_id", "length", "duration", diff.alias("diff"))


def normalized_catalog_match(staged_logs: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Plays missed by the exact rule that match after Unicode normalization.

    Normal form: NFKC, full case folding, white space collapsed and trimmed. Only the
    unmatched plays and the distinct catalog keys go through the normalizing helper.
    """
    misses = unmatched_plays(staged_logs, staged_songs).select(
        F.monotonically_increasing_id().alias("_play"), "ts", "user_id", "session_id",
        "artist", "song")
    misses = misses.withColumn("_na", normal_text("artist")).withColumn("_nt", normal_text("song"))
    catalog = staged_songs.where(F.col("song_id").isNotNull()).select(
        "artist_name", "title", "song_id").distinct()
    catalog = catalog.select(normal_text("artist_name").alias("_na"),
                             normal_text("title").alias("_nt"), "song_id").distinct()
    joined = misses.join(catalog.where(F.col("_na").isNotNull() & F.col("_nt").isNotNull()),
                         ["_na", "_nt"])
    return joined.dropDuplicates(["_play", "song_id"]).select(
        "ts", "user_id", "session_id", "artist", "song", "song_id")


def fact_dedup_redelivered(spark: SparkSession, logs_raw: DataFrame,
                           staged_songs: DataFrame) -> DataFrame:
    """The fact over log rows counted once per distinct 18-field event."""
    distinct_events = logs_raw.select(*LOG_FIELDS).distinct()
    return star.fact_songplays(stage_logs(distinct_events), staged_songs)


# Entry points over a folder of raw tables.

def cast_failure_report_from_raw(spark, root):
    use_utc(spark)
    return cast_failure_report(raw_songs(spark, root), raw_logs(spark, root))


def column_profile_from_raw(spark, root):
    return column_profile(raw_songs(spark, root), raw_logs(spark, root))


def orphan_fact_keys_from_raw(spark, root):
    s = StarInputs(spark, root)
    dims = {"dim_time": s.dim_time, "dim_users": s.dim_users, "dim_songs": s.dim_songs,
            "dim_artists": s.dim_artists}
    return orphan_fact_keys(s.fact_rows, dims)


def song_conflicts_from_raw(spark, root):
    return song_conflicts(StarInputs(spark, root).dim_songs)


def artist_name_variants_from_raw(spark, root):
    return artist_name_variants(StarInputs(spark, root).songs)


def exact_duplicate_events_from_raw(spark, root):
    return exact_duplicate_events(raw_logs(spark, root))


def late_event_report_from_raw(spark, root):
    use_utc(spark)
    return late_event_report(raw_logs(spark, root))


def landed_file_audit_from_raw(spark, root):
    return landed_file_audit(landed_files(spark, root), raw_logs(spark, root),
                             raw_songs(spark, root))


def catalog_match_rate_daily_from_raw(spark, root):
    s = StarInputs(spark, root)
    return catalog_match_rate_daily(s.logs, s.songs)


def unmatched_song_demand_from_raw(spark, root):
    s = StarInputs(spark, root)
    return unmatched_song_demand(s.logs, s.songs)


def play_length_mismatch_from_raw(spark, root):
    s = StarInputs(spark, root)
    return play_length_mismatch(s.logs, s.songs)


def normalized_catalog_match_from_raw(spark, root):
    s = StarInputs(spark, root)
    return normalized_catalog_match(s.logs, s.songs)


def fact_dedup_redelivered_from_raw(spark, root):
    s = StarInputs(spark, root)
    return fact_dedup_redelivered(spark, raw_logs(spark, root), s.songs)
