"""Exact duplicates against SQL and a plain grouping."""

import hashlib
from importlib import resources

import duckdb
import pytest

from playmart.llm import content_sort, jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

SCHEMA = "doc_id long, text string, id int, mark int, size int"


def _plain(rows):
    groups = {}
    for doc, text in rows:
        content = (text or "").translate(dict.fromkeys([9, 10, 11, 12, 13, 32]))
        groups.setdefault(content, []).append((-len(text or ""), doc is None, doc))
    expected = []
    for content, members in groups.items():
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected += [(doc, members[0][2], len(members), place == 0, digest) for place, (_, _, doc) in enumerate(members)]
    return expected


@pytest.mark.parametrize("piece_chars", [1, 60, content_sort.PIECE_CHARS])
def test_groups(spark, piece_chars):
    rows = [(7, "a b"), (3, "ab"), (5, "a b"), (9, " a\tb "), (8, "\x0bab\x0c\r\n "), (1, None), (2, ""), (4, " \n"),
            (None, "ab"), (11, "tie"), (10, "tie"), (10, "tie"), (12, "AB"), (13, "é" * 50_000), (14, "é" * 50_000)]
    rows += [(100 + i, "copied many times" + " " * (i % 3)) for i in range(90)]
    frame = spark.createDataFrame([(*r, 1, None, 2) for r in rows], SCHEMA).repartition(3)
    assert_same_rows(content_sort.exact_duplicates(frame, piece_chars=piece_chars).collect(), _plain(rows))


def test_no_documents(spark):
    assert content_sort.exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_documents_against_sql(spark):
    root = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    sql = resources.files("playmart.llm").joinpath("sql/exact_duplicates.sql").read_text()
    assert_same_rows(jobs.exact_duplicate_documents(spark, root).collect(), con.execute(sql).fetchall())
