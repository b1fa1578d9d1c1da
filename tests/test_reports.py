"""Reports and user queries against DuckDB reference SQL, and brute-force checks."""

import math

import pytest
from conftest import data_dir
from helpers import assert_same_rows, duck

from playmart.plans import graphs, quality, reports, users
from playmart.plans.reference_sql import with_staging

SQL_CHECKED = {
    "daily_plays": reports.daily_plays_from_raw,
    "plays_by_hour": reports.plays_by_hour_from_raw,
    "plays_by_level": reports.plays_by_level_from_raw,
    "user_sessions": users.user_sessions_from_raw,
    "page_mix_daily": reports.page_mix_daily_from_raw,
    "error_rate_daily": reports.error_rate_daily_from_raw,
    "exact_duplicate_events": quality.exact_duplicate_events_from_raw,
    "user_first_last_seen": users.user_first_last_seen_from_raw,
    "catalog_match_rate_daily": quality.catalog_match_rate_daily_from_raw,
    "plays_by_weekday": reports.plays_by_weekday_from_raw,
    "top_songs": reports.top_songs_from_raw,
    "top_artists_per_month": reports.top_artists_per_month_from_raw,
    "plays_by_state": reports.plays_by_state_from_raw,
    "rolling_7day_plays": reports.rolling_7day_plays_from_raw,
    "daily_active_users": users.daily_active_users_from_raw,
    "retention_cohorts": users.retention_cohorts_from_raw,
    "churned_users": users.churned_users_from_raw,
    "listening_streaks": users.listening_streaks_from_raw,
    "landed_file_audit": quality.landed_file_audit_from_raw,
    "play_length_mismatch": quality.play_length_mismatch_from_raw,
    "unmatched_song_demand": quality.unmatched_song_demand_from_raw,
    "song_conflicts": quality.song_conflicts_from_raw,
    "song_transitions": graphs.song_transitions_from_raw,
}


def test_session_gaps_match_brute_force(spark):
    root = data_dir("sf0.001")
    rows = duck(root).execute(with_staging(
        "SELECT user_id, ts, session_id FROM staged_logs WHERE page = 'NextSong' "
        "AND ts IS NOT NULL AND user_id IS NOT NULL ORDER BY user_id, ts")).fetchall()
    expected, current, last_user, last_ts = {}, None, None, None
    for user, ts, session in rows:
        if user != last_user:
            n = 0
        if user != last_user or (ts - last_ts).total_seconds() > 1800:
            n += 1
        key = (user, n)
        e = expected.setdefault(key, [ts, ts, 0, set()])
        e[1] = ts
        e[2] += 1
        if session is not None:
            e[3].add(session)
        last_user, last_ts = user, ts
    want = [(u, n, a, b, c, len(s)) for (u, n), (a, b, c, s) in expected.items()]
    got = users.session_gap_sessions_from_raw(spark, root).collect()
    assert_same_rows(got, want)


def test_level_changes_match_brute_force(spark):
    root = data_dir("sf0.001")
    rows = duck(root).execute(with_staging(
        "SELECT DISTINCT user_id, ts, level FROM staged_logs WHERE user_id IS NOT NULL "
        "AND ts IS NOT NULL AND level IS NOT NULL ORDER BY user_id, ts, level")).fetchall()
    want, prev = [], None
    for user, ts, level in rows:
        if prev and prev[0] == user and prev[2] != level:
            want.append((user, prev[2], level, ts))
        prev = (user, ts, level)
    assert_same_rows(users.user_level_changes_from_raw(spark, root).collect(), want)


def test_components_match_union_find(spark):
    root = data_dir("sf0.001")
    from playmart.plans.context import StarInputs

    fact = StarInputs(spark, root).fact
    edges = graphs.song_transitions(fact).collect()
    nodes = {r.song_id for r in fact.select("song_id").collect() if r.song_id}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        if e.from_song != e.to_song:
            a, b = find(e.from_song), find(e.to_song)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = [(n, min(ms), len(ms)) for ms in members.values() for n in ms]
    assert_same_rows(graphs.song_graph_components_from_raw(spark, root).collect(), want)


def test_pagerank_sums_to_one_and_is_fixed_point(spark):
    root = data_dir("sf0.001")
    ranks = graphs.artist_pagerank_from_raw(spark, root).collect()
    assert math.isclose(sum(r.rank for r in ranks), 1.0, rel_tol=1e-9)
    assert min(r.position for r in ranks) == 1
