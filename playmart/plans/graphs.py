"""Play-sequence graphs: next-song transitions, song components and artist PageRank.

Transitions pair each play with the next play of the same logged session (a window per
session, which is bounded by a session's length). The iterative jobs keep their state as
DataFrames and checkpoint it every round, so lineage stays short and a lost executor
recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.plans.context import StarInputs
from playmart.session import ensure_checkpoint_dir

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-12


def _next_in_session(fact: DataFrame, column: str) -> DataFrame:
    rows = fact.where(F.col("session_id").isNotNull())
    w = Window.partitionBy("user_id", "session_id").orderBy("start_time", "songplay_id")
    return rows.select("user_id", "session_id", F.col(column).alias("_from"),
                       F.lead(column).over(w).alias("_to"))


def song_transitions(fact: DataFrame) -> DataFrame:
    """(from_song, to_song) counts of directly consecutive plays within a session."""
    pairs = _next_in_session(fact.where("song_id is not null and user_id is not null"), "song_id").where(
        F.col("_to").isNotNull())
    return pairs.groupBy(F.col("_from").alias("from_song"), F.col("_to").alias("to_song")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct("user_id", "session_id").cast("bigint").alias("sessions"))


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def song_graph_components(fact: DataFrame) -> DataFrame:
    """Connected components of songs linked by back-to-back plays (self-loops ignored)."""
    nodes = fact.where(F.col("song_id").isNotNull()).select(F.col("song_id").alias("node"))
    edges = song_transitions(fact).where(F.col("from_song") != F.col("to_song")).select(
        F.col("from_song").alias("src"), F.col("to_song").alias("dst"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("song_id"), "component", "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = PAGERANK_TOLERANCE) -> DataFrame:
    """(node, rank): PageRank over weighted directed edges (src, dst, w).

    Mass of nodes without out-edges is spread over all nodes; iterates until the largest
    change is below ``tolerance``. Ranks sum to 1.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = _checkpointed(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    share = _checkpointed(edges.join(out_w, "src").select(
        "src", "dst", (F.col("w") / F.col("_out")).alias("_share")))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has_out"))
    ranks = _checkpointed(nodes.join(has_out, "node", "left").select(
        "node", F.coalesce("_has_out", F.lit(False)).alias("_has_out"),
        F.lit(1.0 / n).alias("rank")))
    while True:
        dangling = ranks.where(~F.col("_has_out")).agg(F.sum("rank")).first()[0] or 0.0
        contrib = share.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "node", "left").select(
            "node", "_has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("_old"))
        new = _checkpointed(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = new.drop("_old")
        if delta is None or delta < tolerance:
            return ranks.select("node", "rank")


def artist_pagerank(fact: DataFrame) -> DataFrame:
    """Artists ranked by PageRank over back-to-back plays from one artist to another."""
    pairs = _next_in_session(fact, "artist_id").where(
        F.col("_from").isNotNull() & F.col("_to").isNotNull() & (F.col("_from") != F.col("_to")))
    edges = pairs.groupBy(F.col("_from").alias("src"), F.col("_to").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    nodes = fact.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("node"))
    ranks = pagerank(nodes, edges)
    return ranks.select(
        F.col("node").alias("artist_id"), "rank",
        F.rank().over(Window.orderBy(F.desc("rank"))).cast("int").alias("position"))


# Entry points over a folder of raw tables.

def song_transitions_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return song_transitions(StarInputs(spark, root).fact)


def song_graph_components_from_raw(spark: SparkSession, root: str) -> DataFrame:
    return song_graph_components(StarInputs(spark, root).fact)


def artist_pagerank_from_raw(spark: SparkSession, root: str) -> DataFrame:
    fact = StarInputs(spark, root).fact
    ensure_checkpoint_dir(spark)
    return artist_pagerank(fact.checkpoint(eager=True))
