"""Near-duplicate texts by word shingles, found with parity sketches.

A text's set holds its distinct runs of five words, lower-cased. Two texts are linked when
their sets' Jaccard similarity reaches the threshold. For linked sets of sizes s <= t, s is
at least the threshold times t, and they differ in at most (s + t) * (1 - j) / (1 + j) shingles.

* Each shingle flips one bit of a long bit vector. The number of bits in which two vectors
  differ is never more than the number of shingles in which the sets differ.
* Per band of set sizes the vector is cut into one block more than linked sets can differ in,
  so at least one block is equal (pigeonhole); on average more than a third are. A block's key
  is the XOR of codes of its set bits. Blocks of long texts beyond the first ``KEYS``
  are left out, and short texts use several cuts, so that each text has about as many keys; a
  pair at the very threshold then shares no key with a probability below one in 10**9.
* Texts with a key in common are compared by a short sketch, whose distance again bounds the
  difference from below, and then by their full sets.

A group of copies must not cause all its pairs to be compared. Equal sets count as one node. Each
text is first compared with one other, with which it shares most keys. Then, ``ROUNDS`` times, one
text of each component is compared with one of the larger component that it shares most keys with,
which leaves few texts of a group apart. What is left is compared across components.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.exchange import deal, gather, regroup, run_starts
from playmart.llm.words import find_words, hash_windows, hash_words, mix, slices, window_starts
from playmart.operators.components import connected_components
from playmart.operators.scratch import Scratch

SHINGLE_WORDS = 5
PERCENT = 75
KEYS = 64
SKETCH_BITS = 1024
ROUNDS = 2
CHOICES = 4
CROWDED = 20
FEW = 3
_HASH_BITS = np.uint64(53)
_TEXT_SHIFT = np.uint64(11)
_SALT = 0x9FB21C651E98DF25


class Bands:
    """Set-size bands: a linked partner is in the same band or the next one."""

    def __init__(self, percent: int, exact: bool = False):
        self.exact = exact
        self.keys = 1 << 31 if exact else KEYS
        ratio, edge = Fraction(100, percent), Fraction(1)
        self.edges: list[int] = []
        blocks = []
        while edge < 1 << 31:
            self.edges.append(-(-edge.numerator // edge.denominator))
            # The smaller set is below ratio * edge, the larger one below ratio times that.
            most = edge * ratio * (1 + ratio) * (100 - percent) / (100 + percent)
            blocks.append(int(most) + 1)
            edge *= max(ratio, Fraction(101, 100))
        self.blocks = np.array(blocks)
        self.cuts = -(-KEYS // np.minimum(self.blocks, KEYS))

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.edges, sizes, side="right") - 1


def shingle_sets(part, words=SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a slice's texts: 53-bit hashes, ascending per text, and bounds."""
    found = find_words(part)
    hashes = hash_words(part.data, found, fold_case=True)
    counts = np.diff(found.bounds)
    text = np.arange(part.texts)
    at = window_starts(found.bounds, words)
    values, owners = [hash_windows(hashes, words)[at]], [np.repeat(text, np.maximum(counts - words + 1, 0))]
    for size in range(1, words):
        short = text[counts == size]
        if len(short):
            values.append(mix(hash_windows(hashes, size)[found.bounds[short]] + np.uint64(size)))
            owners.append(short)
    both = (np.concatenate(owners).astype(np.uint64) << _HASH_BITS) | (np.concatenate(values) >> _TEXT_SHIFT)
    both.sort()
    both = both[run_starts(both)]
    return both, np.searchsorted(both, np.arange(part.texts + 1, dtype=np.uint64) << _HASH_BITS)


def _sum_per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def set_nodes(both: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash per text that depends on its set only."""
    low = both & np.uint64((1 << 53) - 1)
    return mix(_sum_per_text(mix(low + np.uint64(1)), bounds) + np.diff(bounds).astype(np.uint64))


def sketches(both: np.ndarray, texts: int) -> np.ndarray:
    """Parity of the shingles that fall on each of ``SKETCH_BITS`` bits, packed per text."""
    spot = mix(both & np.uint64((1 << 53) - 1)) & np.uint64(SKETCH_BITS - 1)
    spot += (both >> _HASH_BITS) * np.uint64(SKETCH_BITS)
    hits = np.bincount(spot.astype(np.int64), minlength=texts * SKETCH_BITS)
    return np.packbits((hits & 1).astype(np.uint8).reshape(texts, SKETCH_BITS), axis=1)


def block_keys(both: np.ndarray, bounds: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the texts' blocks and the text of each key."""
    sizes = np.diff(bounds)
    text = np.flatnonzero(sizes)
    band = bands.of(sizes[text])
    text, band = np.concatenate([text, text[band > 0]]), np.concatenate([band, band[band > 0] - 1])
    some = bands.blocks[band] > 1
    text, band = text[some], band[some]
    cuts = bands.cuts[band]
    first = np.cumsum(cuts) - cuts
    cut = np.arange(int(cuts.sum())) - np.repeat(first, cuts)
    text, band = np.repeat(text, cuts), np.repeat(band, cuts)
    blocks = bands.blocks[band]
    # A long text's first blocks hold its smallest hashes, which come first.
    share = np.minimum(np.ceil(bands.keys / blocks * 2.0**53), 2.0**53 - 1).astype(np.uint64)
    ends = np.where(blocks > bands.keys, np.searchsorted(
        both, (text.astype(np.uint64) << _HASH_BITS) | share, side="right"), bounds[text + 1])
    lengths = ends - bounds[text]
    owner = np.repeat(np.arange(len(text)), lengths)
    at = np.arange(int(lengths.sum())) + np.repeat(bounds[text] - (np.cumsum(lengths) - lengths), lengths)
    low = both[at] & np.uint64((1 << 53) - 1)
    code = mix(low + (cut[owner].astype(np.uint64) + np.uint64(1)) * np.uint64(_SALT))
    spread = np.where(cut[owner] == 0, low, code >> _TEXT_SHIFT)
    block = (((spread >> np.uint64(21)) * blocks[owner].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
    kept = np.minimum(blocks, bands.keys)
    base = np.cumsum(kept) - kept
    inside = block < kept[owner]
    keys = np.zeros(int(kept.sum()), dtype=np.uint64)
    np.bitwise_xor.at(keys, (base[owner] + block)[inside], mix(code[inside]))
    owner = np.repeat(np.arange(len(text)), kept)
    place = np.arange(len(keys)) - base[owner]
    tag = (band[owner] * 4096 + cut[owner]) * 4096 + place
    full = (keys != 0) | bands.exact  # blocks without shingles say little
    return mix(keys[full] ^ mix(tag[full].astype(np.uint64))), text[owner[full]]


_FOUND = pa.schema([("kind", pa.string()), ("key", pa.int64()), ("node", pa.int64()),
                    ("leader", pa.int64()), ("id", pa.int64()), ("size", pa.int64()),
                    ("sketch", pa.list_(pa.int64()))])
_FOUND_SQL = "kind string, key long, node long, leader long, id long, size long, sketch array<long>"
_NO_ID = np.uint64(1 << 62)
_WORDS = SKETCH_BITS // 64


def _read_texts(batches: Iterator[pa.RecordBatch], parts: int, bands: Bands) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id")
        id_values = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        no_id = np.asarray(ids.is_null())
        texts, keys = [], []
        for part in slices(batch.column("text")):
            both, bounds = shingle_sets(part)
            nodes = set_nodes(both, bounds)
            here = slice(part.first, part.first + part.texts)
            sizes = np.diff(bounds).astype(np.uint64)
            sketch = sketches(both, part.texts).view(np.uint64)
            texts.append([nodes, id_values[here], sizes | np.where(no_id[here], _NO_ID, np.uint64(0)), *sketch.T])
            key, text = block_keys(both, bounds, bands)
            keys.append([key, nodes[text]])
        if texts:
            yield deal([np.concatenate(c) for c in zip(*texts)], parts, 0)
            yield deal([np.concatenate(c) for c in zip(*keys)], parts, 1)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _rows(kind: str, n: int, **columns: pa.Array) -> Iterator[pa.RecordBatch]:
    whole = pa.record_batch(
        [pa.array([kind] * n) if f.name == "kind" else columns.get(f.name, pa.nulls(n, f.type)) for f in _FOUND],
        schema=_FOUND)
    for at in range(0, n, 20_000):
        yield whole.slice(at, 20_000)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, (keys, members) = gather(batches, [3 + _WORDS, 2])
    nodes, ids, sizes = texts[:3]
    no_id, sizes = (sizes & _NO_ID) != 0, sizes & ~_NO_ID
    yield from _rows("text", len(nodes), node=_long(nodes), size=_long(sizes),
                     id=pa.array(ids.view(np.int64), mask=no_id))
    _, one = np.unique(nodes, return_index=True)
    one = one[sizes[one] > 0]
    sketch = np.stack([c[one] for c in texts[3:]], axis=1).reshape(-1)
    yield from _rows("node", len(one), node=_long(nodes[one]), size=_long(sizes[one]), sketch=pa.ListArray.from_arrays(
        pa.array(np.arange(len(one) + 1) * _WORDS, pa.int32()), _long(sketch)))
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (members[1:] != members[:-1])
    keys, members = keys[fresh], members[fresh]
    first = run_starts(keys)
    counts = np.diff(np.append(first, len(keys)))
    leaders, shared = np.repeat(members[first], counts), np.repeat(counts > 1, counts)
    yield from _rows("key", int(shared.sum()), key=_long(keys[shared]), node=_long(members[shared]),
                     leader=_long(leaders[shared]))


def _led(members: DataFrame) -> DataFrame:
    """Each text (b) beside the leader with which it shares most keys (a)."""
    shared = members.where("node != leader").groupBy("node", "leader").agg(F.count("*").alias("keys"))
    return shared.groupBy("node").agg(F.min(F.struct(-F.col("keys"), "leader"))["leader"].alias("a")).select(
        "a", F.col("node").alias("b"))


def _shares(keys: DataFrame, components: DataFrame, turn: int) -> DataFrame:
    """For each key in several components: its part in each (component, one member) and in the largest (main).

    ``keys`` has an array of keys per text, so that texts, not keys, are joined with components.
    The member stands for its component. Which one it is changes with ``turn`` and, in ``CHOICES`` ways,
    with the key, so that components with many common keys still make few pairs.
    """
    placed = keys.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.explode("keys").alias("key"))
    choice = F.pmod("key", F.lit(CHOICES))
    parts = placed.groupBy("key", "component").agg(
        F.count("*").alias("members"), F.min(F.struct(F.xxhash64(choice, "node", F.lit(turn)), "node"))["node"].alias("one"))
    by_key = parts.groupBy("key").agg(F.max(F.struct("members", "component", "one")).alias("main"), F.count("*").alias("components"))
    return parts.join(by_key.where("components > 1"), "key")


def _with_main(shares: DataFrame, last: bool) -> DataFrame:
    """One text of each component beside one of the larger component with which it shares most keys.

    The ``last`` time there is a pair for each member that stands for a component, so that a text of a
    large group that has no link with one member has a chance with others. Components with
    at most ``FEW`` keys in common are left to the comparison of all that is still apart.
    """
    outside = shares.where("component != main.component")
    if last:
        pairs = outside.groupBy("component", "main.component", "main.one", F.col("one").alias("b")).agg(
            F.count("*").alias("keys")).toDF("component", "larger", "a", "b", "keys")
        common = F.sum("keys").over(Window.partitionBy("component", "larger"))
        return pairs.withColumn("common", common).where(F.col("common") > FEW).select("a", "b").distinct()
    between = outside.groupBy("component", "main.component").agg(
        F.count("*").alias("keys"), F.min(F.struct("key", "main.one", F.col("one").alias("other"))).alias("pair")).toDF(
        "component", "larger", "keys", "pair")
    best = between.groupBy("component").agg(F.min(F.struct(-F.col("keys"), "larger", "pair"))["pair"].alias("pair"))
    return best.select(F.col("pair.one").alias("a"), F.col("pair.other").alias("b")).distinct()


def _apart(keys: DataFrame, components: DataFrame) -> DataFrame:
    """Members of keys that join several components; ``main`` is the key's largest one."""
    shares = _shares(keys, components, ROUNDS)
    mixed = shares.groupBy("key").agg(F.first("main.component").alias("main"), F.first("components").alias("components"))
    placed = keys.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.explode("keys").alias("key"))
    return placed.join(mixed, "key")


def _allows(percent: int) -> Column:
    """Whether the set sizes and sketches of a and b allow the similarity."""
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(_WORDS)),
                    F.lit(0))
    return (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent) & (
        differing * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))


def _close(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the given pairs (a, b) that may be similar enough."""
    return pairs.join(nodes.selectExpr("node as a", "size as size_a", "sketch as sketch_a"), "a").join(
        nodes.selectExpr("node as b", "size as size_b", "sketch as sketch_b"), "b").where(
        _allows(percent)).select("a", "b")


def _all_close(apart: DataFrame, nodes: DataFrame, percent: int, exact: bool) -> DataFrame:
    """Pairs in different components that share a key and may be similar enough.

    A key shared by many components mostly stands for a passage that they quote. Linked texts
    share more than ``FEW`` keys (fewer with a probability below one in 10**8), so a text with
    at most ``FEW`` crowded keys meets its partners at another key and leaves the crowded ones,
    unless the search is ``exact``.
    """
    crowded = apart.where((F.col("components") > CROWDED) & ~F.lit(exact)).groupBy("node").agg(F.count("*").alias("crowded"))
    rows = apart.join(crowded, "node", "left").where(
        (F.col("components") <= CROWDED) | (F.col("crowded") > FEW) | F.lit(exact)).join(nodes, "node")
    a = rows.where("component != main").selectExpr(
        "key", "node as a", "component as component_a", "size as size_a", "sketch as sketch_a")
    b = rows.selectExpr("key", "node as b", "component as component_b", "main", "size as size_b", "sketch as sketch_b")
    return a.join(b, (a["key"] == b["key"]) & F.expr(
        "component_a != component_b and (component_b = main or a < b)") & _allows(percent)).selectExpr(
        "least(a, b) as a", "greatest(a, b) as b").distinct()


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wanted = batch.column("node").to_numpy().view(np.uint64)
        for part in slices(batch.column("text")):
            both, bounds = shingle_sets(part)
            # Rows may repeat an id with another text.
            right = np.flatnonzero(set_nodes(both, bounds) == wanted[part.first:part.first + part.texts])
            low = both & np.uint64((1 << 53) - 1)
            yield pa.record_batch([_long(wanted[right + part.first]), pa.array(
                [low[bounds[i]:bounds[i + 1]].tobytes() for i in right], pa.binary())], names=["node", "shingles"])


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
            merged = np.sort(np.concatenate([x, y]))
            common = int(np.count_nonzero(merged[1:] == merged[:-1]))
            kept.append(100 * common >= percent * (len(merged) - common))
        yield batch.select(["src", "dst"]).filter(pa.array(kept, pa.bool_()))


def _links(pairs: DataFrame, found: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) whose full sets reach the similarity."""
    nodes = pairs.selectExpr("explode(array(a, b)) as node").distinct()
    wanted = found.where("kind = 'text'").join(nodes, "node").groupBy("node").agg(F.min("id").alias("want"))
    texts = docs.join(wanted, F.col("id").eqNullSafe(F.col("want"))).select("node", "text")
    sets = texts.mapInArrow(_node_sets, "node long, shingles binary").groupBy("node").agg(
        F.first("shingles").alias("shingles"))
    sides = pairs.join(sets.selectExpr("node as a", "shingles as x"), "a").join(
        sets.selectExpr("node as b", "shingles as y"), "b").selectExpr("a as src", "b as dst", "x", "y")
    return sides.mapInArrow(partial(_verify, percent=percent), "src long, dst long")


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("explode(array(src, dst)) as node"), links)


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links, which are few and join whole components."""
    ends = links.selectExpr("explode(array(src, dst)) as node").distinct().join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    between = links.join(ends.selectExpr("node as src", "component as a"), "src").join(
        ends.selectExpr("node as dst", "component as b"), "dst").selectExpr("a as src", "b as dst")
    joined = _components(between).selectExpr("node as component", "component as least")
    return components.union(ends).distinct().join(joined, "component", "left").select(
        "node", F.coalesce("least", "component").alias("component"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = PERCENT, exact: bool = False) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own included. Texts
    without words (null, empty or white space) have an empty set and no links: their
    component is their own id. Rows that repeat an id or a text are returned as often as they
    occur. A null id is returned as null; it belongs to its text's component, whose id is null
    only if no member has an id. Other columns are ignored. ``percent`` is the least Jaccard
    similarity, from 50 to 99. ``exact`` looks at all blocks of every text and at all texts of a
    block, which leaves no chance of a lost link but takes far longer on large tables.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must be from 50 to 99")
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scratch = Scratch(spark, "parity-join")
    bands = Bands(percent, exact)
    found = scratch.write(regroup(docs, partial(_read_texts, bands=bands), _meet, _FOUND_SQL), "found")
    members = found.where("kind = 'key'").select("key", "node", "leader")
    nodes = found.where("kind = 'node'").select("node", "size", "sketch")
    # A text has a bounded number of keys.
    keys = scratch.write(members.groupBy("node").agg(F.collect_list("key").alias("keys")), "keys")

    pairs = scratch.write(_close(_led(members), nodes, percent), "pairs")
    links = scratch.write(_links(pairs, found, docs, percent), "links")
    components = scratch.write(_components(links), "components")
    scratch.drop("pairs", "links")
    for turn in range(ROUNDS):
        shares = scratch.write(_shares(keys, components, turn), f"shares_{turn}")
        pairs = scratch.write(_close(_with_main(shares, turn == ROUNDS - 1), nodes, percent), f"pairs_{turn}")
        more = scratch.write(_links(pairs, found, docs, percent), f"links_{turn}")
        if not more.isEmpty():
            components = scratch.write(_merged(components, more), f"components_{turn}")
        scratch.drop(f"shares_{turn}", f"pairs_{turn}", f"links_{turn}")
    apart = scratch.write(_apart(keys, components), "apart")
    pairs = scratch.write(_all_close(apart, nodes, percent, exact), "last_pairs")
    more = scratch.write(_links(pairs, found, docs, percent), "last_links")
    if not more.isEmpty():
        components = scratch.write(_merged(components, more), "last_components")
    scratch.drop("keys", "apart", "last_pairs", "last_links")

    texts = found.where("kind = 'text'").select("id", "node", "size")
    placed = texts.where("size > 0").join(components, "node", "left").select(
        "id", "size", F.coalesce("component", "node").alias("component"))
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(least, "component").select("id", "size", "component_id").union(
        texts.where("size = 0").select("id", "size", F.col("id").alias("component_id"))).select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), "component_id")
