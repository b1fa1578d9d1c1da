"""Product quantization of integer-scaled vectors, searched through remembered grid cells.

Each vector is cut into equal parts, and each part is replaced by the index of the nearest entry
of its position's codebook. A part's coarse grid cell tells which entries can be nearest
anywhere in the cell: those whose least distance to its box is within the smallest greatest
distance of any entry. They are found once per cell and remembered, and only they are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.scratch import Scratch

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Keeps sums of squared distances within 64 bits.
LARGEST = 1 << 24
# Grid cells along the codebook's extent.
CELLS = 12


@dataclass
class CompressedVectors:
    """``codes`` has one row per vector; ``codebooks`` is indexed by part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all entries' components as decimal text, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


class NearestEntries:
    """Nearest codebook entries of one part position."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._cell = max(1, int(np.ptp(entries, axis=0).max()) // CELLS)
        self._known: dict[bytes, np.ndarray] = {}

    def _candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """Per grid cell the entries that are nearest to some point in it, ascending."""
        keys = [cell.tobytes() for cell in cells]
        new = [i for i, key in enumerate(keys) if key not in self._known]
        for start in range(0, len(new), 4096):
            some = new[start:start + 4096]
            low = (cells[some] * self._cell)[:, None, :]
            high = low + self._cell - 1
            outside = np.maximum(np.maximum(low - self._entries, self._entries - high), 0)
            least = (outside ** 2).sum(axis=2)
            greatest = (np.maximum(np.abs(self._entries - low), np.abs(self._entries - high)) ** 2).sum(axis=2)
            useful = least <= greatest.min(axis=1, keepdims=True)
            self._known.update((keys[i], np.flatnonzero(row)) for i, row in zip(some, useful))
        return [self._known[key] for key in keys]

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, squared distance) of the nearest entry to each point, the lower index on ties."""
        cells = np.ascontiguousarray(points // self._cell)
        _, first, cell_of = np.unique(cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel(),
                                      return_index=True, return_inverse=True)
        candidates = self._candidates(cells[first])
        counts = np.array([len(c) for c in candidates])
        begins = np.cumsum(counts) - counts
        many = counts[cell_of]
        starts = np.cumsum(many) - many
        point = np.repeat(np.arange(len(points)), many)
        entry = np.concatenate(candidates)[np.arange(len(point)) - np.repeat(starts - begins[cell_of], many)]
        distance = ((points[point] - self._entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance * len(self._entries) + entry, starts)
        return best % len(self._entries), best // len(self._entries)


def _scaled(vectors: pa.ListArray, parts: int) -> np.ndarray:
    """Integer components, indexed by vector, part and position."""
    flat = np.asarray(vectors.flatten(), dtype=np.float64)
    whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1)


def _sums(codebooks: np.ndarray):
    """A task's sum and number of the parts nearest to each entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        search = [NearestEntries(book) for book in codebooks]
        sums = np.zeros((parts * entries, width), dtype=np.int64)
        counts = np.zeros(parts * entries, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                points = _scaled(batch.column("vector"), parts)
                for p in range(parts):
                    slot = p * entries + search[p].find(points[:, p])[0]
                    np.add.at(sums, slot, points[:, p])
                    np.add.at(counts, slot, 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch([
            pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
            pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))],
            names=["slot", "position", "sum", "count"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [NearestEntries(book) for book in codebooks]
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _scaled(batch.column("vector"), len(codebooks))
            found = [s.find(points[:, p]) for p, s in enumerate(search)]
            indexes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            yield pa.record_batch([
                batch.column("id"), batch.column("label"), pa.array([row.tobytes().hex() for row in indexes]),
                pa.array(sum(f[1] for f in found))], names=["id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS) -> CompressedVectors:
    """Codes of all vectors: id, ``code``, ``error`` and ``label_error``.

    Components are scaled by 256 and floored. The codebooks start as the vectors with the
    ``entries`` smallest ids, at most 256, and move to the floored means of their parts in each
    of ``rounds``. ``code`` holds the entries' indexes, two hexadecimal digits each, ``error``
    the squared distance, and ``label_error`` its sum over the vectors with an equal label, nulls
    together. Left out are null vectors, those with null, infinite or NaN components, and those
    whose length differs from that of the vector with the smallest id. Repeated rows
    count each. Components beyond 65,536 in size count as that. Without
    any vector, codes and codebooks are empty.
    """
    bad = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & ~bad).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    seeds = [r["vector"] for r in rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    if not seeds:
        nothing = F.lit(0).cast("long")
        return CompressedVectors(rows.limit(0).select(
            F.col("id").alias(id_column), F.lit("").alias("code"), nothing.alias("error"), nothing.alias("label_error")),
            np.zeros((parts, 0, 0), dtype=np.int64))
    if len(seeds[0]) % parts:
        raise ValueError(f"vectors of {len(seeds[0])} components don't divide into {parts} parts")
    rows = rows.where(F.size("vector") == len(seeds[0]))
    seeds = [s for s in seeds if len(s) == len(seeds[0])]
    books = _scaled(pa.array(seeds, pa.list_(pa.float64())), parts).transpose(1, 0, 2).copy()
    width = books.shape[2]
    for _ in range(rounds):
        sums = rows.select("vector").mapInArrow(_sums(books), "slot long, position long, sum long, count long")
        moved = books.reshape(-1, width).copy()
        # One row per component of the codebooks.
        for slot, position, total, count in sums.groupBy("slot", "position").agg(F.sum("sum"), F.sum("count")).collect():
            moved[slot, position] = total // count
        books = moved.reshape(books.shape)

    scratch = Scratch(vectors.sparkSession, "vector-codes")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    codes = scratch.write(rows.mapInArrow(
        _codes(books), f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "codes")
    # Stored, so that Spark knows its size when it plans the join.
    by_label = scratch.write(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "labels")
    joined = codes.join(by_label, codes["label"].eqNullSafe(by_label["label"]))
    return CompressedVectors(joined.select(codes["id"].alias(id_column), "code", "error", "label_error"), books)
