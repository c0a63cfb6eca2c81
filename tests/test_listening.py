"""Listening jobs on small made-up listens: gaps, repeats, ties, and recommendations by taste."""

from __future__ import annotations

import datetime as dt
import random

from quarry.plans import listening

SCHEMA = "listen_id long, user_id string, song_id string, played_at timestamp"


def listens(spark, rows):
    """rows: (user, song, time as text or None); ids follow their order."""
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc) if text else None
    return spark.createDataFrame([(i, user, song, at(when)) for i, (user, song, when) in enumerate(rows)], SCHEMA)


def test_retention_over_the_turn_of_the_year_and_gaps(spark):
    df = listens(spark, [("a", "s", "2015-12-31T23:59:59.999999"), ("b", "s", "2015-12-01"), ("a", "s", "2016-01-01"), ("a", "t", "2016-01-09"),
                         ("c", "s", "2016-01-31T23:59:59.999999"), ("a", "s", "2016-03-01"), (None, "s", "2016-03-02"), ("a", "s", None)])
    expected = {("2015-12-01", 2, 0, None), ("2016-01-01", 2, 1, 50.0), ("2016-03-01", 2, 0, None)}
    for rows in (df, df.unionAll(df)):
        assert {(str(r.month_start), r.listeners, r.retained, r.retention_pct) for r in listening.listener_retention(rows).collect()} == expected


def test_chart_over_missing_weeks_ties_and_repeated_loads(spark):
    weeks = {"2016-01-04": "bba", "2016-01-10T23:59:59": "a", "2016-01-11": "ccb", "2016-01-25": "cb"}
    df = listens(spark, [("u", song, when) for when, songs in weeks.items() for song in songs])
    got = listening.weekly_chart(df.unionAll(df.where("song_id = 'a'")), k=2).collect()
    assert sorted((str(r.week_start), *r[1:]) for r in got) == [
        ("2016-01-04", 1, "a", 2, None, 1), ("2016-01-04", 2, "b", 2, None, 1),
        ("2016-01-11", 1, "c", 2, None, 1), ("2016-01-11", 2, "b", 1, 2, 2),
        ("2016-01-25", 1, "b", 1, None, 3), ("2016-01-25", 2, "c", 1, None, 2)]


def test_recommendations_follow_taste_and_skip_known_songs(spark):
    draw = random.Random(2)
    songs = {kind: [f"{kind}{i}" for i in range(30)] for kind in "xy"}
    plays = [(f"{kind}-user{i}", song, "2016-05-01") for kind in "xy" for i in range(60) for song in draw.sample(songs[kind], 12)]
    everything = [("all", song, "2016-05-01") for song in songs["x"] + songs["y"][:25]]  # knows all but five songs
    later = [("new", "x1", "2016-06-01"), ("x-user1", "later", "2016-07-01"), ("x-user1", "undated", None)]
    df = listens(spark, plays + everything + later)
    got = listening.recommend_songs(df, tastes=2).collect()
    known = {(user, song) for user, song, _ in plays + everything}
    by_user = {}
    for r in sorted(got, key=lambda r: r.rank_no):
        by_user.setdefault(r.user_id, []).append(r)
    assert len(by_user) == 121 and not known & {(r.user_id, r.song_id) for r in got}
    for user, rows in by_user.items():
        assert [r.rank_no for r in rows] == list(range(1, (5 if user == "all" else 10) + 1)) and len({r.song_id for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    same_kind = [r.song_id[0] == r.user_id[0] for r in got if r.user_id != "all"]
    assert sum(same_kind) > 0.95 * len(same_kind)
    assert listening.recommend_songs(df.where("user_id = 'new'")).count() == 0
