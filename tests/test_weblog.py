"""Web-log jobs on small made-up visits, and the blocked running maximum against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.operators.aggregates import share_of_total
from quarry.operators.running import prior_running_max
from quarry.plans import weblog
from quarry.schemas import VISIT_SCHEMA
from quarry.sources.files import table_path

T0 = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def visits(spark, rows):
    """rows: (visit_id, visitor_id, minutes after T0, page_type, url)."""
    data = [(vid, who, "10.0.0.1", T0 + dt.timedelta(minutes=m), pt, url, None, None, None)
            for vid, who, m, pt, url in rows]
    return spark.createDataFrame(data, VISIT_SCHEMA)


def test_share_of_total_computed_and_fixed(spark):
    counts = spark.createDataFrame([("a", 1), ("b", 3)], "k string, n long")
    assert dict((r.k, r.pct) for r in share_of_total(counts).collect()) == {"a": 25.0, "b": 75.0}
    assert dict((r.k, r.pct) for r in share_of_total(counts, total=8).collect()) == {"a": 12.5, "b": 37.5}


def test_question_marks_prefixes_and_sections(spark):
    df = visits(spark, [
        (1, 1, 0, "101003", "http://x/a?b"), (2, 1, 0, "101003", "http://x/a？b"),
        (3, 2, 0, None, "http://x/q?"), (4, 2, 0, " 101003", None), (5, 3, 0, "10100x", "http://x/faguizt"),
        (6, 3, 0, "1999001", "http://x/faguizt?p"), (7, 3, 0, "1999001", "http://x/FAGUIZT"), (8, 4, 0, "", "u"),
        (9, 4, 0, "10", "u"),
    ])
    assert weblog.query_url_count(df).first().num == 3
    share = {r.page_type: (r.n, r.pct) for r in weblog.query_url_share(df).collect()}
    assert share == {"101003": (1, 33.33), None: (1, 33.33), "1999001": (1, 33.33)}
    prefixes = {r.prefix: r.n for r in weblog.prefix_share(df).collect()}
    assert prefixes == {"101": 3, None: 1, " 10": 1, "199": 2, "": 1, "10": 1}
    assert {r.page_type: r.n for r in weblog.subtype_share(df).collect()} == {"101003": 2, "10100x": 1}
    assert [tuple(r) for r in weblog.keyword_counts(df).collect()] == [("1999001", 1)]
    profile = {r.page_type: r for r in weblog.page_type_profile(df).collect()}
    assert profile["1999001"].keyword_visits == 1 and profile["1999001"].query_visits == 1
    assert sum(r.visits for r in profile.values()) == 9


def test_top_urls_ties_in_binary_order(spark):
    df = visits(spark, [(i, 1, 0, "1", u) for i, u in enumerate(["b", "a", "B", "a", "b", None, None, None])])
    assert [(r.rank_no, r.visiturl, r.visits) for r in weblog.top_urls(df, k=2).collect()] == [(1, "a", 2), (2, "b", 2)]


def test_daily_counts_use_the_visit_day(spark):
    df = visits(spark, [(1, 1, 60 * 23 + 59, "101", "u"), (2, 1, 60 * 24 + 1, "101", "u"), (3, 1, 5, None, "u")])
    got = {(str(r.visit_date), r.prefix): r.n for r in weblog.daily_section_counts(df).collect()}
    assert got == {("2016-01-01", "101"): 1, ("2016-01-01", None): 1, ("2016-01-02", "101"): 1}


def test_dedup_keeps_one_row_per_visit(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "weblog_visits"))
    once = weblog.dedup(raw)
    assert once.count() == raw.select("visit_id").distinct().count()
    assert weblog.dedup(once).count() == once.count()


def _brute_lateness(rows):
    ids = {}
    for vid, _, minute, _, _ in rows:
        ids.setdefault(vid, [minute, 0])
        ids[vid][1] += 1
    best, out = None, []
    for vid in sorted(ids):
        minute, mult = ids[vid]
        late = max(0, best - minute) if best is not None else 0
        out.append((late, mult))
        best = minute if best is None else max(best, minute)
    return out


def test_lateness_profile_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for vid in range(1, 400):
        minute = vid * 3 - (rnd.choice([0, 0, 0, 90, 3000]) if rnd.random() < 0.2 else 0)
        for _ in range(rnd.choice([1, 1, 2])):
            rows.append((vid, 1, minute, "101", "u"))
    df = visits(spark, rows)
    got = weblog.lateness_profile(df, block_size=16).first()
    brute = _brute_lateness(rows)
    assert got.n_rows == len(rows)
    assert got.n_late_1m == sum(m for late, m in brute if late > 1)
    assert got.n_late_1h == sum(m for late, m in brute if late > 60)
    assert got.n_late_1d == sum(m for late, m in brute if late > 1440)
    assert got.max_lateness_s == max(late for late, _ in brute) * 60


def test_prior_running_max_matches_brute_force(spark):
    rnd = random.Random(3)
    ids = rnd.sample(range(0, 5000), 300)
    data = [(i, rnd.randint(-100, 100)) for i in ids]
    df = spark.createDataFrame(data, "id long, v long")
    got = {r.id: r.prior_max for r in prior_running_max(df, "id", "v", block_size=64).collect()}
    best = None
    for i, v in sorted(data):
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_results_do_not_depend_on_partitioning(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "weblog_visits"))
    base = sorted(map(tuple, weblog.prefix_share(raw).collect()), key=repr)
    for parts in (1, 7):
        assert sorted(map(tuple, weblog.prefix_share(raw.repartition(parts)).collect()), key=repr) == base


def test_blocks_follow_the_data_not_the_id_range(spark):
    from bisect import bisect_right
    from collections import Counter

    from quarry.operators.running import block_bounds

    # One early id, then a dense range far away.
    ids = [0, *range(10**9, 10**9 + 9_999)]
    uneven = spark.createDataFrame([(i,) for i in ids], "k bigint")
    bounds = block_bounds(uneven, "k", rows_per_block=1000)
    assert max(Counter(bisect_right(bounds, i) for i in ids).values()) < 1500
    rows = prior_running_max(uneven.selectExpr("k", "-k AS v"), "k", "v", block_size=None, rows_per_block=1000)
    assert {r.prior_max for r in rows.where("k > 0").collect()} == {0}
    sparse = spark.range(0, 10_000).selectExpr("id * 1000 AS k")
    got = {r.k: r.prior_max for r in prior_running_max(sparse.selectExpr("k", "-k AS v"), "k", "v", block_size=None)
           .where("k < 3000").collect()}
    assert got == {0: None, 1000: 0, 2000: 0}


def test_sessions_split_only_on_gaps_over_the_threshold(spark):
    from quarry.operators.sessions import sessionize

    base = dt.datetime(2016, 1, 1, 0, 20, tzinfo=dt.timezone.utc)
    offsets = [0, 30 * 60, 60 * 60 + 1, 60 * 60 + 1, 200 * 60]   # seconds; the fourth repeats the third
    rows = [(1, base + dt.timedelta(seconds=s), i if i != 3 else 2) for i, s in enumerate(offsets)]
    rows.append((2, base, 99))
    df = spark.createDataFrame(rows, "k long, ts timestamp, eid long")
    got = sorted((r.k, r.session_no, r.events) for r in sessionize(df, "k", "ts", 30 * 60, "eid").collect())
    assert got == [(1, 1, 2), (1, 2, 1), (1, 3, 1), (2, 1, 1)]


def test_hot_visitor_is_aggregated_before_ordering(spark, sf_tiny):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        weblog.visitor_sessions(spark.read.parquet(table_path(sf_tiny, "weblog_visits"))).explain()
    plan = buf.getvalue()
    window_at = plan.index("Window [")
    assert "HashAggregate" in plan[window_at:]


def test_distinct_visitors_estimate_within_five_percent(spark, sf_small):
    raw = spark.read.parquet(table_path(sf_small, "weblog_visits"))
    exact = {r.page_type: (r.v, r.n) for r in raw.groupBy("page_type")
             .agg(F.count_distinct("visitor_id").alias("v"), F.count(F.lit(1)).alias("n")).collect()}
    for r in weblog.distinct_visitors_approx(raw).collect():
        v, n = exact[r.page_type]
        assert r.visits == n
        assert abs(r.visitors - v) <= 0.05 * v


def test_query_share_counts_add_up_to_the_query_count(spark, sf_small):
    raw = spark.read.parquet(table_path(sf_small, "weblog_visits"))
    shares = weblog.query_url_share(raw).collect()
    assert sum(r.n for r in shares) == weblog.query_url_count(raw).first().num
    assert abs(sum(r.pct for r in shares) - 100) < 0.01 * len(shares)


def test_section_flow_matches_a_walk_through_each_visitors_visits(spark):
    draw = random.Random(8)
    rows = [(i, 42 if i % 3 else draw.randint(1, 9), draw.choice([0, 30, 60, draw.randint(0, 600)]), draw.choice(["101001", "10", None, "199", ""]), "u")
            for i in range(500)]
    rows += rows[::7]  # repeated loads
    steps = {}
    for who in {r[1] for r in rows}:
        seen = sorted({(r[2], r[0], r[3][:3] if r[3] is not None else None) for r in rows if r[1] == who}, key=lambda r: r[:2])
        for a, b in zip(seen, seen[1:]):
            if b[0] - a[0] <= 30:
                steps[a[2], b[2]] = steps.get((a[2], b[2]), 0) + 1
    got = {(r.from_prefix, r.to_prefix): r.n for r in weblog.section_flow(visits(spark, rows).repartition(5)).collect()}
    assert got == steps


def test_visitor_peaks_cross_blocks_and_ignore_repeats(spark):
    at = lambda text: text and dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    times = [(1, "2016-01-01T23:30:00"), (1, "2016-01-02T00:29:59.999999"), (1, "2016-01-02T00:30:00"), (1, "2016-01-02T00:30:00"),
             (1, "2016-01-02T01:29:59"), (2, "2016-01-01"), (2, "2016-01-03"), (2, None), (3, None), (None, "1969-12-31T23:59:59")]
    df = spark.createDataFrame([(i, v, at(t)) for i, (v, t) in enumerate(times)], "visit_id long, visitor_id long, visit_time timestamp")
    got = weblog.visitor_peaks(df.unionAll(df.where("visit_id in (0, 7)"))).select(
        "visitor_id", "visits", "peak_visits", F.unix_micros("peak_start")).collect()
    micros = lambda text: round(at(text).timestamp() * 1_000_000)
    assert {tuple(r) for r in got} == {(1, 5, 4, micros("2016-01-02T00:29:59.999999")), (2, 3, 1, micros("2016-01-01")), (3, 1, None, None),
                                       (None, 1, 1, -1_000_000)}


def test_visitor_peaks_match_a_count_from_every_visit(spark):
    draw = random.Random(5)
    rows = [(i if i % 50 else None, draw.choice([42, 42, 42, 1, 2, None]), draw.choice([None, 0, 240, 300, *[draw.randint(-600, 1500)] * 9])) for i in range(600)]
    rows += rows[::7]  # repeated loads
    expected = {}
    for who in {r[1] for r in rows}:
        times = [r[2] for r in {r for r in rows if r[1] == who}]
        dated = [t for t in times if t is not None]
        peak, before = max((sum(t <= u < t + 60 for u in dated), -t) for t in dated)
        expected[who] = (len(times), peak, -before)
    df = spark.createDataFrame([(i, who, None if m is None else T0 + dt.timedelta(minutes=m)) for i, who, m in rows],
                               "visit_id long, visitor_id long, visit_time timestamp").repartition(5)
    minutes = ((F.unix_micros("peak_start") - round(T0.timestamp() * 1_000_000)) / 60_000_000).alias("at")
    for together in (1, 4):
        got = weblog.visitor_peaks(df, spans_together=together).select("visitor_id", "visits", "peak_visits", minutes).collect()
        assert {r[0]: tuple(r[1:]) for r in got} == expected and len(got) == len(expected)
