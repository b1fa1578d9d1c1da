"""The trie of conversation beginnings against a plain dictionary of all beginnings."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from playmart.llm.prefix_trie import ordered_turns, prefix_trie
from tests.helpers import assert_same_rows

SCHEMA = "conv_id long, turn long, role string, text string, id int, first int"


def _plain(conversations):
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    expected = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m != n and m[:len(n)] == n for m in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        expected.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return expected


def _conversations():
    """Made-up chats that branch at every turn, most of them copies of a few."""
    random.seed(8)
    said = ["yes", "no", "née", ""]
    chats = {c: [(random.choice(["user", "assistant"]), random.choice(said)) for _ in range(random.randint(1, 6))]
             for c in range(0, 300, 2)}
    return chats | {1001 + c: [("user", "hello"), ("assistant", "hello")] for c in range(100)}


@pytest.mark.parametrize("shard", [7, 4096])
def test_nodes(spark, shard):
    chats = _conversations()
    rows = [(c, t, role, text, 1, 2) for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert_same_rows(prefix_trie(ordered_turns(frame), shard=shard).collect(), _plain(chats))


def test_odd_turns(spark):
    rows = [(5, 2, "user", "b"), (5, None, None, None), (5, 1, "user", "a"), (5, 1, "user", "a"), (None, 1, "user", "x"),
            (7, 0, "", ""), (9, 0, "us", "era"), (11, 0, "user", "a")]
    frame = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    turns = ordered_turns(frame).union(spark.createDataFrame([(13,)], "conv_id long").select(
        "conv_id", F.lit(None).alias("turns")))
    expected = {5: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 7: [("", "")], 9: [("us", "era")],
                11: [("user", "a")], 13: []}
    assert_same_rows(prefix_trie(turns).collect(), _plain(expected))


def test_no_conversations(spark):
    assert prefix_trie(ordered_turns(spark.createDataFrame([], SCHEMA))).collect() == []
