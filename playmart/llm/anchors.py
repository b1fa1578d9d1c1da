"""Removal of passages that occurred earlier, found with fixed-block anchors.

Each text is cut into non-overlapping blocks of half a passage's words, so that every
passage holds a whole block. The blocks are the index; every run of as many words in every
text probes it. Around blocks that some other place repeats, the hits are extended: all
passages that hold such a block are compared, and the first place of each is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.exchange import answer, ask, deal, deal_set, gather, run_starts
from playmart.llm.words import covered, find_words, hash_windows, hash_words, slices, window_starts

PASSAGE_WORDS = 20
_LAST = (1 << 63) - 1


def _probe(batches: Iterator[pa.RecordBatch], parts: int, block: int) -> Iterator[pa.RecordBatch]:
    """Blocks with their text's id (kind 0), and all runs of the batch, once each (kind 1);
    runs that the batch holds more than once are sent a second time."""
    for batch in batches:
        ids = batch.column("id").to_numpy()
        index, runs = [], []
        for part in slices(batch.column("text")):
            words = find_words(part)
            hashes = hash_windows(hash_words(part.data, words), block)
            at = window_starts(words.bounds, block)
            text = np.repeat(np.arange(part.texts), np.maximum(np.diff(words.bounds) - block + 1, 0))
            fixed = (at - words.bounds[text]) % block == 0
            runs.append(hashes[at])
            index.append([hashes[at[fixed]], ids[text[fixed] + part.first]])
        if runs:
            yield deal([np.concatenate(c) for c in zip(*index)], parts, 0)
            every = np.sort(np.concatenate(runs))
            first = run_starts(every)
            yield deal_set(every[first], parts, 1)
            yield deal_set(every[first[np.diff(np.append(first, len(every))) > 1]], parts, 1)


def _repeated_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    (blocks, ids), (runs,) = gather(batches, [2, 0])
    runs.sort()
    first = run_starts(runs)
    repeated = runs[first[np.diff(np.append(first, len(runs))) > 1]]
    hit = np.isin(blocks & ~np.uint64(0xFFFF), repeated)
    yield answer(ids[hit], blocks[hit], parts)


def _among(values: np.ndarray, packed: bytes | None) -> np.ndarray:
    return np.isin(values, np.frombuffer(packed or b"", dtype=np.uint64))


def _extend(batches: Iterator[pa.RecordBatch], parts: int, block: int, passage: int) -> Iterator[pa.RecordBatch]:
    """Passages around hit blocks, once per text."""
    for batch in batches:
        ids, hits = batch.column("id").to_numpy(), batch.column("found")
        found = []
        for part in slices(batch.column("text")):
            words = find_words(part)
            hashes = hash_words(part.data, words)
            runs, whole = hash_windows(hashes, block), hash_windows(hashes, passage)
            for i in range(part.texts):
                low, high = words.bounds[i], words.bounds[i + 1]
                if high - low < passage:
                    continue
                fixed = np.arange(0, high - low - block + 1, block)
                hit = fixed[_among(runs[low + fixed], hits[part.first + i].as_py())]
                near = covered(np.maximum(hit - (passage - block), 0), passage - block + 1, high - low - passage + 1)
                mine = np.unique(whole[low:high - passage + 1][near])
                found.append([mine, np.full(len(mine), ids[part.first + i])])
        if found:
            yield deal([np.concatenate(c) for c in zip(*found)], parts)


def _later(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each text, its passages that a text with a smaller id has too."""
    ((passages, ids),) = gather(batches, [2])
    order = np.lexsort((ids.view(np.int64), passages))
    passages, ids = passages[order], ids[order]
    first = run_starts(passages)
    later = ids != np.repeat(ids[first], np.diff(np.append(first, len(ids))))
    yield answer(ids[later], passages[later], parts)


def _cut(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        earlier = batch.column("found")
        counts, removed, kept = [], [], []
        for part in slices(batch.column("text")):
            words = find_words(part)
            whole = hash_windows(hash_words(part.data, words), passage)
            for i in range(part.texts):
                low, high = words.bounds[i], words.bounds[i + 1]
                text = part.data[part.bounds[i]:part.bounds[i + 1]].tobytes().split()
                gone = 0
                if high - low >= passage:
                    mine = whole[low:high - passage + 1]
                    _, first = np.unique(mine, return_index=True)
                    again = np.ones(len(mine), dtype=bool)
                    again[first] = False
                    again |= _among(mine, earlier[part.first + i].as_py())
                    if again.any():
                        out = covered(np.flatnonzero(again), passage, high - low)
                        gone = int(out.sum())
                        text = [text[k] for k in np.flatnonzero(~out)]
                counts.append(high - low)
                removed.append(gone)
                kept.append(b" ".join(text))
        yield pa.record_batch([batch.column("id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                               pa.array(kept, pa.binary()).cast(pa.string())],
                              names=["id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             passage: int = PASSAGE_WORDS) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    A word is removed when it lies in a run of ``passage`` words that also begins earlier: in
    a text with a smaller id, or before in the same text. All runs are judged on the input.
    ``kept_text`` joins the other words by one space. Null and empty texts have no words. A
    null id counts as the largest one. Rows with the same id are one text's rows: neither is
    earlier than the other, so repeated rows give equal results. Other columns are ignored.
    """
    if passage < 2:
        raise ValueError("a passage has at least two words")
    block = passage // 2
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("id"),
                        F.col(text_column).alias("text"))
    hits = ask(texts, partial(_probe, block=block), _repeated_blocks).withColumnRenamed("owner", "id")
    later = ask(texts.join(hits, "id"), partial(_extend, block=block, passage=passage), _later).withColumnRenamed(
        "owner", "id")
    return texts.join(later, "id", "left").mapInArrow(
        partial(_cut, passage=passage), "id long, n_words long, n_removed long, kept_text string").select(
        F.when(F.col("id") != _LAST, F.col("id")).alias(id_column), "n_words", "n_removed", "kept_text")
