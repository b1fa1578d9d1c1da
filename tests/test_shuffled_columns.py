"""What large jobs move between tasks, store and keep in memory."""

from conftest import data_dir
from playmart.operators.joins import left_join_ignore_case
from playmart.plans import graphs, listening, quality, reports
from playmart.plans.context import StarInputs
from playmart.schemas import LOG_FIELDS
from playmart.sources.tables import raw_logs


def test_duplicate_events_are_compared_by_digest(spark, capsys):
    """Equal rows are found in all fields, of which only the reported ones are shuffled."""
    def event(file="a.json", **fields):
        return (*[fields.get(f) for f in LOG_FIELDS], file)

    rows = [event(ts="1", artist="ab", auth="c"), event(ts="1", artist="ab", auth="c"), event("b.json", ts="1", artist="ab", auth="c"),
            event(ts="1", artist="a", auth="bc"), event(ts="1", artist="abc"), event(ts="1", artist="abc", auth=""),
            event(), event(None), event(userAgent="-")]
    logs = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in [*LOG_FIELDS, "src_path"]))
    found = quality.exact_duplicate_events(logs)
    assert sorted(map(tuple, found.collect()), key=repr) == [("1", None, None, None, None, 3, 2), (None, None, None, None, None, 2, 1)]
    found.explain()
    plan = capsys.readouterr().out
    grouped = [line for line in plan.splitlines() if "HashAggregate" in line]
    assert grouped and not any("userAgent" in line for line in grouped)


def test_plays_of_a_popular_song_are_not_sorted(spark, capsys):
    """The catalog is hashed, so that a task's memory doesn't grow with the plays of one song."""
    plays = spark.createDataFrame([("a", 1), ("A", 2), ("b", 3), (None, 4)], "song string, n long")
    songs = spark.createDataFrame([("A", "S1"), ("a", "S2"), (None, "S3")], "title string, song_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = left_join_ignore_case(plays, songs, [("song", "title")], ["song_id"])
        assert sorted(map(tuple, joined.select("n", "song_id").collect()), key=repr) == [
            (1, "S1"), (1, "S2"), (2, "S1"), (2, "S2"), (3, None), (4, None)]
        joined.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_song_components_store_no_whole_plays(spark, monkeypatch):
    """Only the graph's own columns are checkpointed."""
    stored = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a, **k: stored.append(df.columns) or checkpoint(df, *a, **k))
    assert graphs.song_graph_components_from_raw(spark, data_dir("sf0.001")).count() > 0
    assert stored and not any("user_agent" in columns for columns in stored)


def _shuffled(frame, capsys):
    capsys.readouterr()
    frame.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return [node for node in nodes if ") Exchange" in node.split("\n")[0] or ") HashAggregate" in node.split("\n")[0]]


def test_royalty_shares_find_equal_plays_by_digest(spark, capsys):
    root = data_dir("sf0.001")
    shares = listening.artist_royalty_shares(raw_logs(spark, root), StarInputs(spark, root).songs)
    nodes = _shuffled(shares, capsys)
    assert nodes and not any("userAgent" in node for node in nodes)


def test_agents_are_parsed_once_per_user(spark, capsys):
    """Plays are counted by agent text first. The agents are made up."""
    plays = spark.createDataFrame([(1, '"TunerApp/1 iPhone"'), (1, '"TunerApp/1 iPhone"'), (2, "TunerApp/1 iPhone"), (None, None)],
                                  "user_id long, user_agent string")
    found = reports.user_agent_families(plays)
    assert sorted(map(tuple, found.select("family", "platform", "plays", "listeners").collect()), key=repr) == [
        ("app", "iPhone", 3, 2), (None, None, 1, 0)]
    assert any("user_agent" in node for node in _shuffled(found, capsys))
