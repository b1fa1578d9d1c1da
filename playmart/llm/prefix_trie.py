"""The trie of conversation beginnings, with sizes for sharing the work on common prefixes.

Conversations are dealt into shards of some thousand. A shard's index is vertical: for each
position and turn, a bitset of the conversations that have that turn there. Going down the trie,
a node's children are the intersections of its bitset with these postings. Nodes of different
shards are the same if their turns are, which a digest chained over the turns tells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.scratch import Scratch

SHARD = 4096
ROOT = b""

_NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("first", pa.int64()),
                    ("members", pa.int64()), ("chars", pa.int64()), ("ends", pa.list_(pa.int64()))])
_NODES_SQL = "node binary, parent binary, depth long, first long, members long, chars long, ends array<long>"
_TOTALS = pa.schema([("node", pa.binary()), ("weight", pa.int64()), ("leaves", pa.int64())])


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _positions(bits: int) -> list[int]:
    found = []
    while bits:
        found.append(_lowest(bits))
        bits &= bits - 1
    return found


def _walk(turns: list[list[bytes]]) -> Iterator[tuple[int, bytes, int, int, int]]:
    """Nodes as (index of the parent, digest, depth, members, ended members), parents first."""
    postings: dict[tuple[int, bytes | None], int] = {}
    for i, marks in enumerate(turns):
        for place in (*enumerate(marks), (len(marks), None)):
            postings[place] = postings.get(place, 0) | 1 << i
    stack = [(-1, ROOT, 0, (1 << len(turns)) - 1)]
    count = 0
    while stack:
        parent, node, depth, members = stack.pop()
        ended = members & postings.get((depth, None), 0)
        yield parent, node, depth, members, ended
        rest = members ^ ended
        while rest:
            turn = turns[_lowest(rest)][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((count, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, child))
        count += 1


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[dict]]:
    rows: list[dict] = []
    for batch in batches:
        rows += batch.to_pylist()
        while len(rows) >= size:
            yield rows[:size]
            rows = rows[size:]
    if rows:
        yield rows


def _nodes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches, size):
            found, digests = [], []
            for parent, node, depth, members, ended in _walk([row["marks"] for row in rows]):
                digests.append(node)
                first = rows[_lowest(members)]
                found.append((node, digests[parent] if depth else None, depth, first["id"], members.bit_count(),
                              first["chars"][depth - 1] if depth else 0,
                              [rows[i]["id"] for i in _positions(ended)] if ended else None))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), _NODES)], schema=_NODES)
    return run


def _subtree_totals(size: int):
    """Each node's sum of ``weight`` and number of ``leaf`` over its members."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _shards(batches, size):
            leaves = sum(1 << i for i, row in enumerate(rows) if row["leaf"])
            parents, nodes, weights, counts = [], [], [], []
            for parent, node, _, members, ended in _walk([row["marks"] for row in rows]):
                parents.append(parent)
                nodes.append(node)
                weights.append(sum(rows[i]["weight"] for i in _positions(ended)))
                counts.append((members & leaves).bit_count())
            for i in range(len(nodes) - 1, 0, -1):
                weights[parents[i]] += weights[i]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip((nodes, weights, counts), _TOTALS)], schema=_TOTALS)
    return run


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over each node's ids, which arrive in order and are never held together."""
    node, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            text = ",".join(map(str, row["ends"])).encode()
            if row["node"] == node:
                digest.update(b"," + text)
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = row["node"], hashlib.sha256(text)
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def ordered_turns(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                  text_column: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (mark, chars).

    ``mark`` is a digest of role and text, null counting as empty; ``chars`` is the text's length
    in code points. Turns are ordered by number, null first, then by role and text; repeated
    turns count each. Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    mark = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)), 1, 16)
    placed = rows.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text")).select(
        "id", F.row_number().over(order).alias("place"), mark.alias("mark"), F.length("text").cast("long").alias("chars"))
    turns = F.transform(F.array_sort(F.collect_list(F.struct("place", "mark", "chars"))),
                        lambda t: F.struct(t["mark"].alias("mark"), t["chars"].alias("chars")))
    return placed.groupBy(F.col("id").alias(id_column)).agg(turns.alias("turns"))


def _with_parents(nodes: DataFrame, parents: DataFrame, column: str, children: Column, share: int) -> DataFrame:
    """``nodes`` with ``column`` of their row in ``parents``, however many children a parent has.

    Only as many parents as there are tasks have more than ``share`` children. They are broadcast,
    and their children's keys replaced by ones that spread.
    """
    large = parents.where(children > share).select(F.col("node").alias("parent"), F.col(column).alias("_large"))
    small = parents.where(children <= share).select(F.col("node").alias("_parent"), F.col(column).alias("_small"))
    found = nodes.join(F.broadcast(large), "parent", "left").withColumn(
        "_key", F.when(F.col("_large").isNull(), F.coalesce("parent", "node")).otherwise(F.col("node")))
    return found.join(small, found["_key"] == small["_parent"], "left").withColumn(
        column, F.when(F.col("parent").isNotNull(), F.coalesce("_large", "_small"))).drop("_large", "_small", "_key", "_parent")


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns",
                shard: int = SHARD) -> DataFrame:
    """One row per distinct beginning of the conversations that :func:`ordered_turns` returns.

    A node is a sequence of turns with which a conversation starts; the root has none. Columns, all
    long but the last: the id column with the smallest member, ``depth``, ``parent_`` and the id
    column's name, ``n_convs`` members, ``n_children``, ``n_leaves`` in the node's subtree,
    ``saved_tokens`` and ``ends_sha256``. ``saved_tokens`` sums, over the subtree, the length of a
    node's last turn for each member but one: what a cache of prefixes spares. ``ends_sha256`` is
    the digest of the members without further turns: their ids ascending, joined by commas.

    Ids are distinct whole numbers. A conversation without turns (or null) belongs to the root;
    without conversations there is no root either.
    """
    spark = conversations.sparkSession
    scratch = Scratch(spark, "prefix-trie")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = F.col(turns_column)
    stored = scratch.write(conversations.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(turns["mark"], F.array().cast("array<binary>")).alias("marks"),
        F.coalesce(turns["chars"], F.array().cast("array<long>")).alias("chars")), "conversations")

    # Shards hold ascending ids, so that lists of ids can be joined end to end.
    in_shards = scratch.write(stored.repartitionByRange(tasks, "id").sortWithinPartitions("id").mapInArrow(
        _nodes(shard), _NODES_SQL), "shards")
    merged = scratch.write(in_shards.groupBy("node", "parent", "depth", "chars").agg(
        F.min("first").alias("first"), F.sum("members").alias("members")), "nodes")
    share = merged.count() // tasks + 1
    children = merged.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))

    # A node's own saving is booked on its first member. Of the first member of a subtree, the
    # savings above the subtree have to be taken off again.
    above = Window.partitionBy("first").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    saving = (F.col("members") - 1) * F.col("chars")
    nodes = scratch.write(merged.join(children, "node", "left").fillna(0, ["children"]).withColumn("saving", saving).withColumn(
        "above", F.coalesce(F.sum("saving").over(above), F.lit(0))), "savings")
    booked = nodes.groupBy(F.col("first").alias("id")).agg(
        F.sum("saving").alias("weight"), F.max(F.col("children") == 0).alias("leaf"))
    weighted = stored.select("id", "marks").join(booked, "id", "left").fillna(0, ["weight"]).fillna(False, ["leaf"])
    totals = weighted.mapInArrow(_subtree_totals(shard), "node binary, weight long, leaves long").groupBy("node").agg(
        F.sum("weight").alias("weight"), F.sum("leaves").alias("leaves"))

    ends = in_shards.where("ends is not null").select("node", "ends").repartition(tasks, "node").sortWithinPartitions(
        "node", F.get("ends", F.lit(0))).mapInArrow(_end_digests, "node binary, ends_sha256 string")
    parents = nodes.where("children > 0").select("node", F.col("first").alias("parent_first"), "children")
    found = _with_parents(nodes, parents, "parent_first", F.col("children"), share)
    return found.join(totals, "node").join(ends, "node", "left").select(
        F.col("first").alias(id_column), "depth", F.col("parent_first").alias(f"parent_{id_column}"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("weight") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
