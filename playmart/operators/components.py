"""Connected components of an undirected graph kept in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node, itself included.

    ``nodes`` has ``node``, ``edges`` has ``src`` and ``dst`` of the same type; edges with an
    end that is not in ``nodes`` or is NULL have no effect. In each round a node takes the
    smallest label among its neighbours and then that label's own label, so a chain of n
    nodes needs about log2(n) rounds. Rounds go on until no label changes. Each round is
    checkpointed, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = edges.where("src is not null and dst is not null and src != dst").select("src", "dst")
    both = links.union(links.select("dst", "src")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label"), F.lit(True).alias("moved")).distinct()
    if both.isEmpty():
        return labels.select("node", F.col("label").alias("component"))
    labels = labels.checkpoint()
    while True:
        offers = both.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        offered = labels.join(offers, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offer").alias("label"))
        further = offered.where("label != node").select(
            F.col("node").alias("label"), F.col("label").alias("next"))
        labels = offered.join(further, "label", "left").select(
            "node", F.least("label", "next").alias("label"),
            (F.least("label", "next") != F.col("old")).alias("moved")).checkpoint()
        if labels.where("moved").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
