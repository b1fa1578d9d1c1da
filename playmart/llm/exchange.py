"""Grouping of many small numeric records by hash, moved as packed arrays.

A map task turns its texts into arrays of 64-bit columns whose first column is a hash.
``deal`` cuts them by hash range into one binary value per range, so Spark shuffles a few
large rows in place of millions of small ones, and ``gather`` puts the arrays of one range
together again in the reducing task. Equal hashes always meet in the same task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import mix

DEALT = pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("block", pa.binary())])
DEALT_SQL = "part int, kind int, block binary"


def deal(columns: list[np.ndarray], parts: int, kind: int = 0) -> pa.RecordBatch:
    """Rows of records given as equally long columns of 64-bit values, the hash first.

    ``kind`` tells records of different width apart.
    """
    order = np.argsort(columns[0])
    columns = [c.view(np.uint64)[order] for c in columns]
    part = ((columns[0] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    blocks = [np.stack([c[cuts[p]:cuts[p + 1]] for c in columns]).tobytes() for p in full]
    return pa.record_batch([pa.array(full, pa.int32()), pa.array(np.full(len(full), kind), pa.int32()),
                            pa.array(blocks, pa.binary())], schema=DEALT)


def deal_set(hashes: np.ndarray, parts: int, kind: int) -> pa.RecordBatch:
    """Rows of a set of hashes, ascending, of which the upper 48 bits are sent.

    Their steps are stored byte plane by byte plane, which the shuffle's compression shrinks
    to less than half.
    """
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    short = hashes >> np.uint64(16)
    blocks = []
    for p in full:
        steps = np.diff(short[cuts[p]:cuts[p + 1]], prepend=np.uint64(0))
        blocks.append(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes())
    return pa.record_batch([pa.array(full, pa.int32()), pa.array(np.full(len(full), kind), pa.int32()),
                            pa.array(blocks, pa.binary())], schema=DEALT)


def gather(batches: Iterator[pa.RecordBatch], widths: list[int]) -> list[list[np.ndarray]]:
    """All records of a task's blocks: per kind its columns, in no particular order.

    A width of 0 stands for sets from :func:`deal_set`, whose lower 16 bits are zero.
    """
    blocks: list[list[np.ndarray]] = [[np.zeros((max(width, 1), 0), dtype=np.uint64)] for width in widths]
    for batch in batches:
        for kind, value in zip(batch.column("kind").to_pylist(), batch.column("block")):
            if widths[kind]:
                blocks[kind].append(np.frombuffer(value.as_buffer(), dtype=np.uint64).reshape(widths[kind], -1))
            else:
                planes = np.frombuffer(value.as_buffer(), dtype=np.uint8).reshape(8, -1)
                steps = np.ascontiguousarray(planes.T).view(np.uint64).reshape(1, -1)
                blocks[kind].append(np.cumsum(steps, axis=1, dtype=np.uint64) << np.uint64(16))
    return [list(np.concatenate(each, axis=1)) for each in blocks]


def regroup(df: DataFrame, split, join, schema: str) -> DataFrame:
    """Run ``split(batches, parts)`` where the rows are, then ``join(batches)`` on each hash range.

    ``split`` yields what :func:`deal` returns; there is a range for each of the session's
    shuffle partitions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.mapInArrow(lambda batches: split(batches, parts), DEALT_SQL)
    return dealt.repartitionById(parts, F.col("part")).mapInArrow(join, schema)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Positions at which a run of equal values begins in a sorted array."""
    if not len(values):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def answer(owners: np.ndarray, values: np.ndarray, parts: int) -> pa.RecordBatch:
    """Records that a hash range found for the texts ``owners``, dealt by owner."""
    return deal([mix(owners.view(np.uint64)), owners, values], parts)


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ((_, owners, values),) = gather(batches, [3])
    order = np.argsort(owners, kind="stable")
    owners, values = owners[order], values[order]
    first = run_starts(owners)
    packed = [v.tobytes() for v in np.split(values, first[1:])] if len(first) else []
    yield pa.record_batch([pa.array(owners[first].view(np.int64)), pa.array(packed, pa.binary())],
                          names=["owner", "found"])


def ask(df: DataFrame, split, join) -> DataFrame:
    """Like :func:`regroup`, with the findings brought back to the texts that they are for.

    ``join(batches, parts)`` yields what :func:`answer` returns. The result has one row per
    owner with findings: (owner, found), the latter as packed 64-bit values.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = regroup(df, split, lambda batches: join(batches, parts), DEALT_SQL)
    return found.repartitionById(parts, F.col("part")).mapInArrow(_owned, "owner long, found binary")
