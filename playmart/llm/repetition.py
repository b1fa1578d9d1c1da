"""Quality rules on repetition within a text, from the suffix array of its words.

Neighbours in a suffix array with a common prefix of at least ``REPEAT_WORDS`` words mark
the maximal repeated passages of a text. A text fails when these cover too much of it or
when the longest one makes up too large a part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.suffixes import common_prefixes, sort_suffixes
from playmart.llm.words import Slice, Words, find_words, hash_words, slices

REPEAT_WORDS = 8
LEAST_WORDS = 20
COVERED_PERCENT = 30
LONGEST_PERCENT = 20
SYMBOLS = "#*$%&|<>"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated_lines(part: Slice, words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text, counted per text."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.unique(np.concatenate([part.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data))
    ends = ends - (part.data[ends - 1] == 10) if len(ends) else ends
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(part.bounds, starts, side="right") - 1
    hashes = hash_words(part.data, Words(starts, ends, part.bounds))
    order = np.lexsort((hashes, text))
    again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=part.texts)


def repeated_passages(hashes: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text: words within passages of ``least`` words or more that occur twice or more
    in it (the first time included), and the length of the longest such passage."""
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(bounds[1:], counts)
    symbols = (text.astype(np.uint64) << np.uint64(53)) | (hashes >> np.uint64(11))
    order, levels = sort_suffixes(symbols, ends)
    a, b = order[:-1], order[1:]
    level = min(len(levels), least.bit_length()) - 1
    tied = levels[level][a] == levels[level][b]
    a, b = a[tied], b[tied]
    length = common_prefixes(a, b, levels, ends)
    long = length >= least
    a, b, length = a[long], b[long], length[long]
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    for at in (a, b):
        np.add.at(change, at, 1)
        np.add.at(change, at + length, -1)
    longest = np.zeros(len(counts), dtype=np.int64)
    np.maximum.at(longest, text[a], length)
    return _per_text(np.cumsum(change[:-1]) > 0, bounds), longest


def _measure(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            words = find_words(part)
            hashes = hash_words(part.data, words)
            in_words = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))
            chars = in_words[words.ends] - in_words[words.starts]
            repeated, longest = repeated_passages(hashes, words.bounds, least)
            values = [np.diff(words.bounds), _per_text(chars, words.bounds), _per_text(_IS_SYMBOL[part.data], part.bounds),
                      repeated_lines(part, words), repeated, longest]
            yield pa.record_batch([batch.column("id").slice(part.first, part.texts),
                                   *[pa.array(v.astype(np.int64)) for v in values]], names=["id", *_COLUMNS])


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     least_words: int = LEAST_WORDS, covered_percent: int = COVERED_PERCENT,
                     longest_percent: int = LONGEST_PERCENT) -> DataFrame:
    """One row per input row: its id, the measures, ``base_failed`` and ``kept``.

    Words are runs of characters other than space and U+0009 to U+000D. ``word_chars`` counts
    code points in words, ``n_symbols`` characters of ``SYMBOLS``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words in passages of ``REPEAT_WORDS``
    words or more found twice or more, ``longest_repeat`` the words of the longest of them.
    Null and empty texts have no words and fail. Rows are independent of each other, so
    repeated rows give equal results; null ids stay null and other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = rows.mapInArrow(partial(_measure, least=REPEAT_WORDS),
                               f"id {kind}, " + ", ".join(f"{c} long" for c in _COLUMNS))
    failed = (F.col("n_words") < least_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * covered_percent)
    return measured.select(
        F.col("id").alias(id_column), *_COLUMNS, failed.alias("base_failed"),
        (~failed & (F.col("longest_repeat") * 100 <= F.col("n_words") * longest_percent)).alias("kept"))
