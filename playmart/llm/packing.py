"""Packing of tokenized documents into training sequences of several lengths.

Documents longer than the longest window fill such windows alone; what remains is routed to
the smallest window length that holds it. Each length is packed with whole documents as far
as they fit; the gap is filled with documents of shorter windows, and only then by cutting
one. A task's last tokens go to windows of falling powers of two, so no window needs padding.
Windows are put into step groups with equally many tokens.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import find_words, hash_words, slices

WINDOWS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
END_ID = 2
_KNOWN_WORDS = 1_000_000
_OUT_TOKENS = 2_000_000


class WordTokens:
    """Token ids of texts, for tokenizers that never join across white space.

    Each distinct word is tokenized once; texts are then put together from its ids.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        # The end id stands at the front, for the hash 0.
        self._hashes = np.zeros(1, dtype=np.uint64)
        self._starts, self._counts = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64)
        self._ids = np.array([END_ID], dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch(words, add_special_tokens=False)]
        counts = np.array([len(ids) for ids in found])
        starts = np.cumsum(counts) - counts + len(self._ids)
        self._ids = np.concatenate([self._ids, np.array([i for ids in found for i in ids], dtype=np.uint32)])
        every = np.concatenate([self._hashes, hashes])
        order = np.argsort(every)
        self._hashes = every[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._counts = np.concatenate([self._counts, counts])[order]

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text with ``END_ID`` behind them."""
        for part in slices(column):
            words = find_words(part)
            distinct, first, which = np.unique(hash_words(part.data, words), return_index=True, return_inverse=True)
            if len(self._hashes) > _KNOWN_WORDS:
                self._clear()
            at = np.minimum(np.searchsorted(self._hashes, distinct), len(self._hashes) - 1)
            new = np.flatnonzero(self._hashes[at] != distinct)
            if len(new):
                self._learn(distinct[new], [part.data[words.starts[i]:words.ends[i]].tobytes().decode() for i in first[new]])
                at = np.searchsorted(self._hashes, distinct)
            place = np.insert(at[which], words.bounds[1:], 0)
            counts = self._counts[place]
            ends = np.cumsum(counts)
            ids = self._ids[np.repeat(self._starts[place] - (ends - counts), counts) + np.arange(int(ends[-1]))]
            yield from np.split(ids, ends[words.bounds[1:-1] + np.arange(part.texts - 1)])


@cache
def word_tokens(path: str) -> WordTokens:
    """One instance per worker process, which keeps its words from task to task."""
    return WordTokens(path)


class Packer:
    """Fills windows with pieces (document, start, ids, tokens of the document)."""

    def __init__(self, windows: tuple[int, ...]):
        self._windows = sorted(windows)
        self._waiting = {w: deque() for w in self._windows}
        self._tokens = dict.fromkeys(self._windows, 0)

    def _put(self, piece: tuple) -> None:
        window = next(w for w in self._windows if w >= len(piece[2]))
        self._waiting[window].append(piece)
        self._tokens[window] += len(piece[2])

    def _take(self, window: int) -> tuple:
        piece = self._waiting[window].popleft()
        self._tokens[window] -= len(piece[2])
        return piece

    def _cut(self, piece: tuple, size: int) -> tuple:
        document, start, ids, total = piece
        self._put((document, start + size, ids[size:], total))
        return document, start, ids[:size], total

    def _fill(self, window: int, size: int) -> list[tuple]:
        pieces, gap = [], size
        for tier in [w for w in reversed(self._windows) if w <= window]:
            while gap and self._waiting[tier] and len(self._waiting[tier][0][2]) <= gap:
                pieces.append(self._take(tier))
                gap -= len(pieces[-1][2])
        while gap:
            tier = next(w for w in reversed(self._windows) if self._waiting[w])
            piece = self._take(tier)
            pieces.append(piece if len(piece[2]) <= gap else self._cut(piece, gap))
            gap -= len(pieces[-1][2])
        return pieces

    def add(self, document, ids: np.ndarray) -> Iterator[tuple[int, list[tuple]]]:
        longest, at = self._windows[-1], 0
        while len(ids) - at >= longest:
            yield longest, [(document, at, ids[at:at + longest], len(ids))]
            at += longest
        if at < len(ids):
            self._put((document, at, ids[at:], len(ids)))
        for window in self._windows:
            while self._tokens[window] >= 2 * window:
                yield window, self._fill(window, window)

    def finish(self) -> Iterator[tuple[int, list[tuple]]]:
        while left := sum(self._tokens.values()):
            size = min(self._windows[-1], 1 << (left.bit_length() - 1))
            yield size, self._fill(self._windows[-1], size)


_COLUMNS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]
_TYPES = ["long", "long", "binary", "long", "long", "long", "long", "long"]


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, windows: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    tokens, packer = word_tokens(tokenizer), Packer(windows)
    first = TaskContext.get().partitionId() << 32
    made = dict.fromkeys(range(64), 0)
    rows, size, sequence, kind = [], 0, first, None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        return pa.record_batch([pa.array(columns[0], kind), *[
            pa.array(c, pa.binary() if t == "binary" else pa.int64()) for c, t in zip(columns[1:], _TYPES)]],
            names=["id", *_COLUMNS])

    def sequences() -> Iterator[tuple[int, list[tuple]]]:
        nonlocal kind
        for batch in batches:
            kind = batch.column("id").type
            for document, ids in zip(batch.column("id").to_pylist(), tokens.encode(batch.column("text"))):
                yield from packer.add(document, ids)
        yield from packer.finish()

    for window, pieces in sequences():
        tier = window.bit_length() - 1
        group = first + (made[tier] * window // STEP_TOKENS) * 64 + tier
        made[tier] += 1
        offset = 0
        for document, start, ids, total in pieces:
            rows.append((document, start, len(ids), ids.tobytes(), total, sequence, offset, window, group))
            offset += len(ids)
        sequence += 1
        size += window
        if size >= _OUT_TOKENS:
            yield batch_of(rows)
            rows, size = [], 0
    if rows:
        yield batch_of(rows)


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                   windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``tokenizer`` is the path, on every worker, of a ``tokenizers`` file that drops white
    space. A document's tokens are its text's ids and ``END_ID``; a null or empty text has the
    latter only. ``start`` counts the document's tokens before the piece, ``ids`` holds its ids
    as little-endian 32-bit values and ``doc_tokens`` the document's length. A sequence's
    pieces follow each other from ``offset`` 0 to its ``window``, a power of two. Sequences with
    the same ``step_group`` have the same window and together ``STEP_TOKENS`` tokens, apart from
    a task's last group of each window. Repeated rows are packed as often as they occur, null
    ids stay null and other columns are ignored.
    """
    if any(w < 1 or w & (w - 1) for w in windows):
        raise ValueError("windows are powers of two")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_pack, tokenizer=tokenizer, windows=tuple(windows)), f"id {kind}, " + ", ".join(
        f"{c} {t}" for c, t in zip(_COLUMNS, _TYPES))).withColumnRenamed("id", id_column)
