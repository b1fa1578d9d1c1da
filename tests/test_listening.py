"""Listening figures against plain loops over the staged rows."""

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import pytest
from conftest import data_dir
from helpers import assert_same_rows, duck

from playmart.plans import listening
from playmart.plans.reference_sql import with_staging

PLAYED = "page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL"


def _rows(scale, body):
    return duck(data_dir(scale)).execute(with_staging(body)).fetchall()


def _upper(*texts):
    return tuple(t and t.upper() for t in texts)


def _catalog(scale, column):
    found = defaultdict(set)
    for key, name, title in _rows(scale, f"SELECT {column}, artist_name, title FROM staged_songs"):
        if None not in (key, name, title):
            found[name.upper(), title.upper()].add(key)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_peaks_second_by_second(spark, scale):
    heard = defaultdict(set)
    for user, ts, length in _rows(scale, f"SELECT user_id, ts, length FROM staged_logs WHERE {PLAYED} AND length > 0 AND length <= 86400"):
        for s in range(math.ceil(length)):
            heard[ts + dt.timedelta(seconds=s)].add(user)
    days = defaultdict(list)
    for second, users in heard.items():
        days[second.date()].append((len(users), second))
    expected = []
    for day, seconds in days.items():
        peak = max(n for n, _ in seconds)
        expected.append((day, peak, min(s for n, s in seconds if n == peak), sum(n for n, _ in seconds) / 3600))
    assert_same_rows(listening.peak_concurrent_listeners_from_raw(spark, data_dir(scale)).collect(), expected)


def test_overlapping_plays_and_midnight(spark):
    night = dt.datetime(2026, 1, 1, 23, 59, 50, tzinfo=dt.timezone.utc)
    rows = [(1, night, 20.5), (1, night, 5.0), (1, night + dt.timedelta(seconds=3), 2.0), (2, night + dt.timedelta(seconds=9), 1.0),
            (3, night, 0.0), (3, night, 90000.0), (None, night, 5.0), (3, night, None)]
    got = listening.peak_concurrent_listeners(spark.createDataFrame(rows, "user_id long, ts timestamp, length double"))
    second = dt.datetime(2026, 1, 1, 23, 59, 59, tzinfo=dt.timezone.utc)
    assert_same_rows(got.selectExpr("day", "peak", "unix_seconds(reached_at)", "listening_hours").collect(), [
        (dt.date(2026, 1, 1), 2, int(second.timestamp()), 11 / 3600),
        (dt.date(2026, 1, 2), 1, int(second.timestamp()) + 1, 11 / 3600)])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_subscriber_balance(spark, scale):
    users = defaultdict(lambda: defaultdict(set))
    left = {}
    months = set()
    for user, ts, level, page in _rows(scale, "SELECT user_id, ts, level, page FROM staged_logs WHERE user_id IS NOT NULL AND ts IS NOT NULL"):
        users[user][ts].add(level)
        months.add((ts.year, ts.month))
        if page == "Cancellation Confirmation":
            left[user] = min(ts, left.get(user, ts))
    first, last = min(months), max(months)
    month, expected, before = first, [], {}
    while month <= last:
        following = (month[0] + month[1] // 12, month[1] % 12 + 1)
        end = dt.datetime(*following, 1)
        now = {}
        for user, seconds in users.items():
            known = [(ts, levels & {"free", "paid"}) for ts, levels in seconds.items() if ts < end and len(levels & {"free", "paid"}) == 1]
            if known and not (user in left and left[user] < end):
                now[user] = next(iter(max(known)[1]))
        for level in ("free", "paid"):
            was, has = ({u for u, lev in at.items() if lev == level} for at in (before, now))
            expected.append((dt.date(*month, 1), level, len(was), len(has - before.keys()), len(has & before.keys() - was),
                             len(was & now.keys() - has), len(was - now.keys()), len(has)))
        month, before = following, now
    assert_same_rows(listening.subscriber_movements_from_raw(spark, data_dir(scale)).collect(), expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_royalty_shares(spark, scale):
    con = duck(data_dir(scale))
    con.execute("CREATE TABLE once AS SELECT DISTINCT * EXCLUDE src_path FROM listen_log")
    con.execute("CREATE OR REPLACE VIEW listen_log AS SELECT *, 'x' AS src_path FROM once")
    plays = con.execute(with_staging(
        f"SELECT user_id, ts, artist, song FROM staged_logs WHERE {PLAYED}")).fetchall()
    artists = _catalog(scale, "artist_id")
    parts = defaultdict(lambda: defaultdict(lambda: defaultdict(Fraction)))
    for user, ts, *song in plays:
        song = _upper(*song)
        for artist in artists.get(song, ()):
            parts[ts.date().replace(day=1)][user][artist] += Fraction(1, len(artists[song]))
    expected = []
    for month, by_user in parts.items():
        total = sum(sum(p.values()) for p in by_user.values())
        for artist in {a for p in by_user.values() for a in p}:
            mine = [(p[artist], sum(p.values())) for p in by_user.values() if artist in p]
            n = sum(part for part, _ in mine)
            expected.append((month, artist, float(n), len(mine), float(n / total),
                             float(sum(part / whole for part, whole in mine) / len(by_user))))
    got = listening.artist_royalty_shares_from_raw(spark, data_dir(scale)).collect()
    assert_same_rows(got, expected)
    for month in parts:
        for share in ("pro_rata_share", "user_centric_share"):
            assert sum(r[share] for r in got if r["month"] == month) == pytest.approx(1)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_skip_rates(spark, scale):
    sessions = defaultdict(lambda: defaultdict(dict))
    for user, session, ts, name, title, length in _rows(scale, (
            f"SELECT user_id, session_id, ts, artist, song, length FROM staged_logs WHERE {PLAYED} AND session_id IS NOT NULL")):
        songs = sessions[user, session][ts]
        song = _upper(name, title)
        songs[song] = max(length or 0, songs.get(song, 0))
    found = _catalog(scale, "song_id")
    counts = defaultdict(lambda: [0, 0])
    for seconds in sessions.values():
        order = sorted(seconds)
        for ts, following in zip(order, order[1:]):
            for song, length in seconds[ts].items():
                for key in found.get(song, ()) if length > 0 else ():
                    counts[key][0] += 1
                    counts[key][1] += (following - ts).total_seconds() < length
    assert_same_rows(listening.song_skip_rates_from_raw(spark, data_dir(scale)).collect(),
                     [(key, n, skipped, skipped / n) for key, (n, skipped) in counts.items()])
