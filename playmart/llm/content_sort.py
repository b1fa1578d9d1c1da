"""Exact duplicates found by sorting texts by content.

Sampled splitters deal the texts, without their white space, into ranges of content; each task
sorts its range on disk, so equal texts lie next to each other and one full comparison with the
neighbour tells where a group begins. A text that fills more than a task's share is dealt in
pieces, whose few findings are merged afterwards.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.scratch import Scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Splitters are sent to the driver, so only the beginning of a text orders the ranges.
SPLITTER_CHARS = 32
# Copies of one text are not dealt in pieces smaller than this.
PIECE_CHARS = 1 << 20


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without white space (U+0020 and U+0009 to U+000D); a
    null text is equal to an empty one. The row with the longest original text stays, of several
    the one with the smallest id (null last), and exactly one of repeated rows. ``text_sha256``
    is the digest of the text without white space. Other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(F.col(id_column).alias("id"), F.length(text).alias("chars"), content.alias("content"),
                       F.xxhash64(content).alias("mark"))

    # At most as many texts as there are tasks fill more than a task's share.
    share = max(piece_chars, (docs.select(F.sum(F.length(text_column))).first()[0] or 0) // tasks)
    large = rows.groupBy("mark").agg(F.sum("chars").alias("total")).where(F.col("total") > share).select(
        "mark", F.ceil(F.col("total") / share).alias("pieces"))
    dealt = rows.join(F.broadcast(large), "mark", "left").select(
        "*", F.substring("content", 1, SPLITTER_CHARS).alias("head"),
        F.when(F.col("pieces").isNotNull(), F.pmod(F.xxhash64("id"), "pieces")).alias("piece"))

    # The ranges keep equal texts of a piece together, so the window adds no shuffle.
    ranged = dealt.repartitionByRange(tasks, "head", "mark", "piece")
    equal = Window.partitionBy("head", "mark", "piece", "content")
    best_first = equal.orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    best = F.struct((-F.col("chars")).alias("order"), F.col("id").isNull().alias("no_id"), "id", "piece")
    grouped = ranged.select(
        "id", "piece", F.row_number().over(best_first).alias("place"), F.first(best).over(best_first).alias("best"),
        F.count("*").over(equal).alias("size"), F.sha2("content", 256).alias("text_sha256"))
    found = Scratch(spark, "exact-duplicates").write(grouped, "found")

    # One row per piece of a large text.
    merged = found.where("piece is not null and place = 1").groupBy("text_sha256").agg(
        F.min("best").alias("all_best"), F.sum("size").alias("all_size"))
    best = F.coalesce("all_best", "best")
    return found.join(F.broadcast(merged), "text_sha256", "left").select(
        F.col("id").alias(id_column), best["id"].alias("keep_id"), F.coalesce("all_size", "size").alias("group_size"),
        ((F.col("place") == 1) & best["piece"].eqNullSafe(F.col("piece"))).alias("kept"), "text_sha256")
