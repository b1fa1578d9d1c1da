"""Refreshing the star schema, from stored tables and from JSON files."""

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from playmart.operators.dedup import latest_rows_per_key
from playmart.operators.ids import sequential_ids
from playmart.plans.inputs import stage_json, staged_landing_logs, staged_logs_from_json
from playmart.schemas import LOG_STAGING


# Made up for the test; only the first three lines hold one JSON object each.
LINES = ['{"page": "Home", "registration": 1725805334722.0, "ts": 1759962480698}', ' {"page": "A", "location": {"a" : 1.50,"b":"\\u00e9"}}\t',
         '{"userID": 5, "page": true}', '[{"page": "B"}, {"page": "C"}]', '[{"page": "B"}]', '{"page": "D"} {"page": "E"}',
         '{"page": "F"} and more', "{'page': 'G'}", '{"page": "H", "length": NaN}', '{"page": "I', "null", "7"]
STAGED = [("Home", None, 1725805334, 1759962480), ("A", '{"a" : 1.50,"b":"\\u00e9"}', None, None), ("true", None, None, None)]


def test_json_lines_are_one_object_each(spark, tmp_path):
    folder = tmp_path / "log_data/2025/11"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text("\n".join([*LINES, "", " \t", ""]))
    (folder / "_b.json").write_text('{"page": "Hidden"}\n')
    query = "select page, location, unix_seconds(registration), unix_seconds(ts) from events"
    expected = STAGED + [(None,) * 4] * (len(LINES) - len(STAGED))
    staged_logs_from_json(spark, str(tmp_path), view="events")
    assert_same_rows(spark.sql(query).collect(), expected)
    lines = spark.createDataFrame([(line,) for line in [*LINES[:3], None, " "]], "line string")
    rows = stage_json(spark, lines, LOG_STAGING, view="events")
    assert_same_rows(spark.sql(query).collect(), STAGED)
    assert rows.count() == 3


def test_ids_are_positions_in_the_order(spark):
    values = [(i % 7 if i % 5 else None, str(i % 11)) for i in range(500)]
    df = spark.createDataFrame(values, "a int, b string").repartition(6)
    got = sorted(sequential_ids(df, ["a", "b"], "id").collect())
    expected = sorted(values, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(expected)]
    assert sequential_ids(df.limit(0), ["a", "b"], "id").count() == 0


def test_latest_rows_keep_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 5, "b"), (1, 4, "c"), (2, None, "d"), (None, 9, "e"), (3, 1, None)],
                               "k int, t int, v string")
    assert_same_rows(latest_rows_per_key(df, "k", "t").collect(), [(1, 5, "a"), (1, 5, "b"), (3, 1, None)])
