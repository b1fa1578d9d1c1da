"""Replacing parts of written tables."""

import datetime as dt
from pathlib import Path

import pytest

from playmart.operators.components import connected_components
from playmart.schemas import FACT_SONGPLAYS


def _fact(spark, rows):
    values = [(i, dt.datetime(2026, month, 1, tzinfo=dt.timezone.utc), 2026, month, user) for i, month, user in rows]
    short = spark.createDataFrame(values, "songplay_id long, start_time timestamp, year int, month int, user_id int")
    kinds = {f.name: f.dataType.simpleString() for f in FACT_SONGPLAYS.schema}
    return short.selectExpr(*[f"cast({c if c in short.columns else 'null'} as {kinds[c]}) as {c}"
                              for c in FACT_SONGPLAYS.columns])


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(700).selectExpr("id as node")
    edges = spark.range(600).selectExpr("id as src", "id + 1 as dst")
    found = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert all(found[i] == (0 if i <= 600 else i) for i in range(700))
