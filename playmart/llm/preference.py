"""Text quality from preference pairs (Bradley-Terry).

A model gives each text a strength, a weighted sum of its features; the better text of a pair
is preferred with the logistic of the difference in strength. Weights come from pairs of one
text labelled good and one labelled bad, in which every labelled text takes part. The cut between
the two lies at the strength below which there are as many labelled texts as were labelled bad.

The texts' features are dealt into blocks. Each step of the fit adds up what the blocks' pairs say,
so only sums of the size of the model reach the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.exchange import run_starts
from playmart.llm.words import find_words, hash_words, slices
from playmart.operators.scratch import Scratch

BLOCK_TEXTS = 10_000
# A block's texts of the rarer label, which are repeated in several blocks if there are fewer.
LEAST_TEXTS = 500
# Pairs of all blocks together, if there are fewer texts than that.
PAIRS = 100_000
CUT_SCORE = 0.3

_MARKS = b"#*$%&|<>!?.,;:-_=+/\\()[]{}\"'@~^"


def _share_table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_TABLES = [_share_table(bytes(range(65, 91))), _share_table(bytes(range(48, 58))), _share_table(b"\n"),
           *[_share_table(bytes([c])) for c in b"#*$%&|<>!.,"], _share_table(_MARKS)]

FEATURES = 2 + 2 * (len(_TABLES) + 5)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text, all of them shares or logarithms; zeros without words."""
    rows = []
    for part in slices(column):
        words = find_words(part)
        hashes = hash_words(part.data, words, fold_case=True)
        counts = np.diff(words.bounds)
        n = np.maximum(counts, 1)

        def per_word(flags: np.ndarray, bounds: np.ndarray = words.bounds, n: np.ndarray = n) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
            return (sums[bounds[1:]] - sums[bounds[:-1]]) / n

        features = [np.log1p(counts), per_word(words.ends - words.starts)]
        features += [np.minimum(per_word(table[part.data], part.bounds), 4.0) for table in _TABLES]
        last = part.data[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
        first = part.data[words.starts] if len(words.starts) else last
        features.append(per_word(_TABLES[0][last]))
        features.append(per_word(_TABLES[-1][first]))
        features.append(per_word(_share_table(b"#*$%&|<>!")[last]))
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = hashes[1:] == hashes[:-1]
        features.append(per_word(again))
        text = words.text_of.astype(np.uint64)
        keys = np.sort((text << np.uint64(53)) | (hashes >> np.uint64(11)))
        fresh = np.zeros(len(keys), dtype=bool)
        fresh[run_starts(keys)] = True
        features.append(per_word(fresh))
        table = np.stack(features, axis=1)
        shares = table[:, 2:]
        # Square roots tell a little junk from none.
        rows.append(np.concatenate([table, np.sqrt(shares)], axis=1) * (counts > 0)[:, None])
    return np.concatenate(rows) if rows else np.zeros((0, FEATURES))


@dataclass
class PreferenceModel:
    """Weights over standardized features, and the strength at which the score is ``CUT_SCORE``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def standardized(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.standardized(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        shifted = self.strength(features) - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _block(rows: pa.Table) -> pa.Table:
    """The features of a block's good and bad texts, in an order that doesn't depend on the rows'."""
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    good = rows["good"].to_numpy()
    sides = [side[np.lexsort(side.T)].tobytes() for side in (x[good], x[~good])]
    return pa.table({name: pa.array([side], pa.binary()) for name, side in zip(("good", "bad"), sides)})


def _blocks(rows: DataFrame, count: int, good: int) -> DataFrame:
    """``rows`` (good, x), of which ``good`` are good, dealt into blocks that hold both labels."""
    blocks = -(-count // BLOCK_TEXTS)
    rarer = min(good, count - good)
    copies = min(blocks, -(-LEAST_TEXTS * blocks // rarer))
    times = F.when(F.col("good") == F.lit(good == rarer), copies).otherwise(1)
    dealt = rows.select("good", "x", F.explode(F.sequence(F.lit(1), times)).alias("copy"))
    block = F.pmod(F.xxhash64("x") + F.col("copy"), F.lit(blocks))
    return dealt.select(block.alias("block"), "good", "x").groupBy("block").applyInArrow(_block, "good binary, bad binary")


def _sum_of_blocks(batches: Iterator[pa.RecordBatch], numbers: Callable) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for sides in zip(batch.column("good"), batch.column("bad")):
            total = total + numbers(*[np.frombuffer(side.as_buffer()).reshape(-1, FEATURES) for side in sides])
    if np.ndim(total):
        yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], names=["total"])


def _total(blocks: DataFrame, numbers: Callable) -> np.ndarray:
    """Sum of ``numbers(good, bad)`` over the blocks; each task returns one row."""
    return np.sum([r["total"] for r in blocks.mapInArrow(partial(_sum_of_blocks, numbers=numbers), "total array<double>").collect()], axis=0)


def _moments(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    x = np.concatenate([good, bad])
    return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])


def _slope_and_curve(good: np.ndarray, bad: np.ndarray, model: PreferenceModel, pairs: int, seed: int) -> np.ndarray:
    """Number of pairs, and the first and second derivatives of their likelihood by the weights."""
    if not len(good) or not len(bad):
        return np.zeros(1 + FEATURES + FEATURES**2)
    random = np.random.default_rng(seed)
    pairs = max(pairs, len(good), len(bad))
    good, bad = (model.standardized(side)[np.concatenate(
        [random.permutation(len(side)), random.integers(len(side), size=pairs - len(side))])] for side in (good, bad))
    gap = good - bad
    p = 1 / (1 + np.exp(np.clip(gap @ model.weights, -30, 30)))
    return np.concatenate([[pairs], gap.T @ p, ((gap * (p * (1 - p))[:, None]).T @ gap).ravel()])


def _strengths(batches: Iterator[pa.RecordBatch], model: PreferenceModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
        yield pa.record_batch([pa.array(model.strength(x))], names=["strength"])


def fit_preferences(rows: DataFrame, penalty: float = 1e-3, seed: int = 7) -> PreferenceModel:
    """Fit to pairs of all ``rows`` (good boolean, x array of features) by Newton steps.

    Without texts of both labels there is nothing to prefer: all texts then get the same score,
    which is just enough to be accepted.
    """
    model = PreferenceModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), cut=-1e-9)
    count, good = rows.agg(F.count("*"), F.count_if("good")).first()
    if good in (0, count):
        return model
    scratch = Scratch(rows.sparkSession, "preferences")
    blocks = scratch.write(_blocks(rows, count, good), "blocks")
    n, *sums = _total(blocks, _moments)
    model.mean, squares = np.array(sums).reshape(2, FEATURES) / n
    model.scale = np.sqrt(np.maximum(squares - model.mean**2, 0)) + 1e-6
    for _ in range(25):
        pairs, *sums = _total(blocks, partial(_slope_and_curve, model=model, pairs=PAIRS * BLOCK_TEXTS // max(count, BLOCK_TEXTS), seed=seed))
        slope = np.array(sums[:FEATURES]) / pairs - penalty * model.weights
        curve = np.array(sums[FEATURES:]).reshape(FEATURES, FEATURES) / pairs + penalty * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    scratch.drop("blocks")
    strengths = rows.select("x").mapInArrow(partial(_strengths, model=model), "strength double")
    bad = count - good
    below = strengths.agg(F.percentile_approx("strength", (bad - 0.5) / count, 100_000)).first()[0]
    above = strengths.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    # Interpolated, as quantiles usually are.
    model.cut = below if above is None else above - (above - below) * bad / count
    return model


def held_out(id_column: str) -> Column:
    """Every fifth id by its checksum: these labels are for measuring, not for learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> PreferenceModel:
    """Fit on all labelled texts that aren't held out.

    Null labels and labels without a text are left out. The texts' features are kept in the
    shared work area meanwhile.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~held_out(id_column)).select(
        F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good")).distinct()
    features = F.arrow_udf(lambda text: pa.array(list(text_features(text)), pa.list_(pa.float64())), "array<double>")
    # Features are joined with labels, as they are smaller than texts.
    texts = docs.where(~held_out(id_column)).select(F.col(id_column).alias("id"), features(text_column).alias("x"))
    scratch = Scratch(docs.sparkSession, "labelled-texts")
    model = fit_preferences(scratch.write(texts.join(known, "id").select("good", "x"), "features"))
    scratch.drop("features")
    return model


def quality_score(model: PreferenceModel, text: str | Column) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the score of no features."""
    return F.arrow_udf(lambda column: pa.array(model.score(text_features(column)), pa.float64()), "double")(text)
