"""The staged inputs and star-schema tables against their DuckDB reference SQL."""

import pytest
from conftest import data_dir


def test_fact_ids_do_not_depend_on_partitioning(spark):
    from playmart.plans import star
    from playmart.plans.inputs import staged_logs_at, staged_songs_at

    root = data_dir("sf0.001")
    logs, songs = staged_logs_at(spark, root), staged_songs_at(spark, root)
    a = star.fact_songplays(logs, songs).collect()
    b = star.fact_songplays(logs.repartition(7), songs.repartition(3)).collect()
    assert sorted(a) == sorted(b)
