"""Removal of long byte strings that occur more than once, by suffix arrays of shards.

Equal strings of ``LENGTH`` bytes have the same smallest hash among their runs of ``SEED``
bytes. Stretches of text are therefore dealt to shards by that hash: strings that are equal
always meet, whichever texts they come from. Only hashes that occur at two places or more
are followed up, which leaves out most text. A shard sorts the suffixes of its stretches,
computes the common prefix of each with its neighbours, permuted to text order, and reports
where it reaches ``LENGTH`` bytes. Copies of a stretch are sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.exchange import DEALT, answer, ask, deal, gather, run_starts
from playmart.llm.suffixes import common_prefixes, sort_suffixes
from playmart.llm.words import Slice, hash_bytes, mix, slices

LENGTH = 200
SEED = 32
_RUNS = LENGTH - SEED + 1
_SHARD_BYTES = 1 << 20


def _sliding(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` of each run of ``size`` values."""
    width, out = 1, values
    while width * 2 <= size:
        out = best(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return best(out[:len(out) - rest], out[rest:]) if rest else out


def _smallest(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``SEED`` bytes, and the smallest in each string of ``LENGTH``
    bytes; 0 for strings that reach into the next text."""
    if len(part.data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = hash_bytes(part.data, SEED) | np.uint64(1)
    least = _sliding(np.minimum, hashes, _RUNS)
    cut = np.zeros(len(least) + 1, dtype=np.int32)
    np.add.at(cut, np.clip(part.bounds[1:-1] - LENGTH + 1, 0, len(least)), 1)
    np.add.at(cut, np.minimum(part.bounds[1:-1], len(least)), -1)
    least[np.cumsum(cut[:-1]) > 0] = 0
    return hashes, least


def _seeds(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        refs, found = batch.column("ref").to_numpy(), []
        for part in slices(batch.column("text")):
            hashes, least = _smallest(part)
            if len(least):
                edge = np.zeros(_RUNS - 1, dtype=np.uint64)
                at = np.flatnonzero(hashes == _sliding(np.maximum, np.concatenate([edge, least, edge]), _RUNS))
                found.append([mix(hashes[at]), refs[np.searchsorted(part.bounds, at, side="right") - 1 + part.first]])
        if found:
            yield deal([np.concatenate(c) for c in zip(*found)], parts)


def _common_seeds(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    ((seeds, refs),) = gather(batches, [2])
    order = np.lexsort((refs, seeds))
    seeds, refs = seeds[order], refs[order]
    counts = np.diff(np.append(run_starts(seeds), len(seeds)))
    fresh = np.ones(len(seeds), dtype=bool)
    fresh[1:] = (seeds[1:] != seeds[:-1]) | (refs[1:] != refs[:-1])
    fresh &= np.repeat(counts > 1, counts)
    yield answer(refs[fresh], seeds[fresh], parts)


def _stretches(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of (seed, ref, start, length) with the stretches' bytes behind them."""
    for batch in batches:
        refs, common = batch.column("ref").to_numpy(), batch.column("found")
        for part in slices(batch.column("text")):
            _, least = _smallest(part)
            if not len(least):
                continue
            wanted = np.unique(np.concatenate([np.frombuffer(common[part.first + i].as_py(), np.uint64)
                                               for i in range(part.texts)]))
            first = run_starts(least)
            size = np.diff(np.append(first, len(least))) + LENGTH - 1
            # Smallest hashes are all low; mixed again, they spread over the shards.
            seed = mix(least[first])
            hit = np.isin(seed, wanted) & (seed > 0)
            first, size, seed = first[hit], size[hit], seed[hit]
            order = np.argsort(seed)
            first, size, seed = first[order], size[order], seed[order]
            text = np.searchsorted(part.bounds, first, side="right") - 1
            head = np.stack([seed, refs[text + part.first].view(np.uint64),
                             (first - part.bounds[text]).astype(np.uint64), size.astype(np.uint64)])
            place = ((seed >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
            cuts = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            blocks = [np.uint64(cuts[p + 1] - cuts[p]).tobytes() + head[:, cuts[p]:cuts[p + 1]].tobytes() + b"".join(
                part.data[a:a + n].tobytes() for a, n in zip(first[cuts[p]:cuts[p + 1]], size[cuts[p]:cuts[p + 1]]))
                for p in full]
            yield pa.record_batch([pa.array(full, pa.int32()), pa.array(np.zeros(len(full)), pa.int32()),
                                   pa.array(blocks, pa.binary())], schema=DEALT)


def repeated_starts(stretches: list[bytes]) -> list[np.ndarray]:
    """For each stretch, where strings of ``LENGTH`` bytes begin that also begin elsewhere in them."""
    sizes = np.array([len(s) for s in stretches])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(stretches) + bytes(8), dtype=np.uint8)
    n = int(bounds[-1])
    symbols = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        symbols = (symbols << np.uint64(8)) | data[i:n + i]
    ends = np.repeat(bounds[1:], sizes)
    order, levels = sort_suffixes(symbols, ends, step=8, depth=LENGTH)
    whole = order + LENGTH <= ends[order]
    near = np.flatnonzero((levels[0][order[1:]] == levels[0][order[:-1]]) & whole[1:] & whole[:-1])
    a, b = order[near], order[near + 1]
    same = common_prefixes(a, b, levels, ends, step=8) >= LENGTH
    repeated = np.zeros(n, dtype=bool)
    repeated[a[same]] = True
    repeated[b[same]] = True
    return [np.flatnonzero(repeated[x:y]) for x, y in zip(bounds[:-1], bounds[1:])]


def thinned(stretches: list[bytes]) -> list[tuple[int, int, int]]:
    """Parts (stretch, start, end) of stretches that hold all strings whose hash is repeated.

    Many texts that quote one passage differ around it. Without those surroundings the parts
    are mostly equal, so a large shard shrinks to few suffixes.
    """
    sizes = np.array([len(s) for s in stretches])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b"".join(stretches), dtype=np.uint8)
    hashes = np.concatenate([hash_bytes(data[at:at + _SHARD_BYTES + LENGTH - 1], LENGTH)
                             for at in range(0, len(data) - LENGTH + 1, _SHARD_BYTES)])
    inside = np.repeat(np.arange(len(sizes)), sizes)[:len(hashes)]
    starts = np.flatnonzero(np.arange(len(hashes)) + LENGTH <= bounds[inside + 1])
    ranked = np.sort(hashes[starts])
    first = run_starts(ranked)
    repeated = ranked[first[np.diff(np.append(first, len(ranked))) > 1]]
    at = np.minimum(np.searchsorted(repeated, hashes[starts]), max(len(repeated) - 1, 0))
    starts = starts[repeated[at] == hashes[starts]] if len(repeated) else starts[:0]
    cut = np.flatnonzero((np.diff(starts) > 1) | (np.diff(inside[starts]) > 0))
    lows, highs = starts[np.append(0, cut + 1)] if len(starts) else starts, np.append(starts[cut], starts[-1:])
    owners = inside[lows]
    return list(zip(owners.tolist(), (lows - bounds[owners]).tolist(), (highs + LENGTH - bounds[owners]).tolist()))


def _spans(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first = np.flatnonzero(np.concatenate(([True], np.diff(starts) > LENGTH)))
    return starts[first], starts[np.append(first[1:], len(starts)) - 1] + LENGTH


def _shard(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each text, the repeated spans of its stretches, packed as start << 32 | length."""
    heads, bodies = [np.zeros((4, 0), np.uint64)], []
    for batch in batches:
        for value in batch.column("block"):
            block = value.as_buffer()
            n = int(np.frombuffer(block, np.uint64, 1)[0])
            heads.append(np.frombuffer(block, np.uint64, 4 * n, 8).reshape(4, n))
            ends = np.cumsum(heads[-1][3]).astype(np.int64) + 8 + 32 * n
            bodies += [block[int(e - s):int(e)] for e, s in zip(ends, heads[-1][3].astype(np.int64))]
    seeds, refs, starts, _ = np.concatenate(heads, axis=1)
    order = np.argsort(seeds)
    owners, spans = [], []

    def report(distinct: dict[bytes, list[tuple[int, int]]]) -> None:
        for (body, places), found in zip(distinct.items(), repeated_starts(list(distinct))):
            if len(places) > 1:
                low, high = np.array([0]), np.array([len(body)])
            elif len(found):
                low, high = _spans(found)
            else:
                continue
            at = np.array(places, dtype=np.int64)
            begin = (starts[at[:, 0]].astype(np.int64) + at[:, 1])[:, None] + low
            owners.append(np.repeat(refs[at[:, 0]], len(low)))
            spans.append(((begin << 32) | (high - low)).reshape(-1).astype(np.uint64))

    def finish(distinct: dict[bytes, list[tuple[int, int]]], size: int) -> None:
        if size > 2 * _SHARD_BYTES:
            stretches, smaller = list(distinct), {}
            for k, low, high in thinned(stretches):
                smaller.setdefault(stretches[k][low:high], []).extend((i, at + low) for i, at in distinct[stretches[k]])
            # A stretch that is repeated as a whole may hold no string found elsewhere.
            for body, places in distinct.items():
                if len(places) > 1:
                    smaller.setdefault(body, places)
            distinct = smaller
        if distinct:
            report(distinct)

    distinct: dict[bytes, list[tuple[int, int]]] = {}
    size = 0
    for at, i in enumerate(order):
        if size > _SHARD_BYTES and seeds[i] != seeds[order[at - 1]]:
            finish(distinct, size)
            distinct, size = {}, 0
        body = bodies[i].to_pybytes()
        if body not in distinct:
            size += len(body)
        distinct.setdefault(body, []).append((i, 0))
    finish(distinct, size)
    if owners:
        yield answer(np.concatenate(owners), np.concatenate(spans), parts)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, packed in zip(batch.column("text"), batch.column("found")):
            data = np.frombuffer(text.as_buffer() or b"", dtype=np.uint8)
            spans = np.sort(np.frombuffer(packed.as_py() or b"", dtype=np.uint64))
            out = np.zeros(len(data) + 1, dtype=np.int32)
            if len(spans):
                start = (spans >> np.uint64(32)).astype(np.int64)
                np.add.at(out, start, 1)
                np.add.at(out, start + (spans & np.uint64(0xFFFFFFFF)).astype(np.int64), -1)
            gone = np.cumsum(out[:-1]) > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            kept.append(data[~gone].tobytes())
        yield pa.record_batch([batch.column("id"), *[pa.array(v, pa.int64()) for v in (sizes, removed, runs)],
                               pa.array(kept, pa.binary())],
                              names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of a text's UTF-8 form is removed when it lies in a string of ``LENGTH`` bytes that
    also begins anywhere else, in the same row or another; every occurrence goes, the first
    included. Strings are judged on the input. ``kept`` holds the other bytes, which can begin
    or end within a character, and ``n_spans`` counts the removed runs. Null texts are empty.
    Repeated rows are further occurrences of their text. Null ids stay null and other columns
    are ignored. A text may have up to 4 GB.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.select(F.xxhash64("id", "text").alias("ref"), "id", "text")
    common = ask(rows.select("ref", "text"), _seeds, _common_seeds).withColumnRenamed("owner", "ref")
    spans = ask(rows.select("ref", "text").join(common, "ref"), _stretches, _shard).withColumnRenamed("owner", "ref")
    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(spans, "ref", "left").mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_column)
