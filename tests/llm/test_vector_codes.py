"""Vector codes against a search of all codebook entries."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from playmart.llm import jobs, vector_codes
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, label int, id int, code string"


def _plain(rows, parts, entries, rounds):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda k: kept[k][0])[:entries]
    books = [[cut[k][p] for k in first] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for vector in cut:
                members[nearest(vector[p], books[p])[1]].append(vector[p])
            for e, inside in members.items():
                books[p][e] = [sum(c) // len(inside) for c in zip(*inside)]
    found = [[nearest(vector[p], books[p]) for p in range(parts)] for vector in cut]
    by_label = defaultdict(int)
    for (_, _, label), f in zip(kept, found):
        by_label[label] += sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return [(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), by_label[label])
            for (i, _, label), f in zip(kept, found)], digest


def _vectors(count):
    random = np.random.default_rng(5)
    vectors = np.round(random.normal(0, 0.1, (count, 8)), 2).astype(np.float32).tolist()
    rows = [(i * 3 % 1009, v, i % 4 or None) for i, v in enumerate(vectors)]
    common = [0.25] * 8
    rows += [(2000 + i, common, 9) for i in range(80)]
    odd = [None, [None] + [0.0] * 7, [math.nan] * 8, [0.1] * 7 + [math.inf], [-math.inf] + [0.1] * 7]
    return rows + [(5000 + i, v, 1) for i, v in enumerate(odd)]


@pytest.mark.parametrize("count, entries", [(300, 12), (5, 64)])
def test_codes(spark, count, entries):
    rows = _vectors(count)
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    found = vector_codes.compress_vectors(frame, parts=4, entries=entries)
    expected, digest = _plain(rows, 4, entries, 2)
    assert_same_rows(found.codes.collect(), expected)
    assert found.digest() == digest


def test_no_vectors(spark):
    found = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, 1, "x")], SCHEMA))
    assert found.codes.collect() == []
    assert found.digest() == hashlib.sha256(b"").hexdigest()


def test_extreme_components(spark):
    frame = spark.createDataFrame([(i, [x] * 16, 1, 1, "x") for i, x in enumerate([3e38, -3e38, 0.0])], SCHEMA)
    assert [r["error"] for r in vector_codes.compress_vectors(frame).codes.collect()] == [0, 0, 0]


def test_embeddings_with_odd_rows(spark):
    root = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    expected, digest = _plain(rows, 16, 64, 2)
    assert_same_rows(jobs.vector_codes_of_embeddings(spark, root).collect(), [(*e, digest) for e in expected])
