"""Hotel jobs: cleaning rules, reports, extremes, merges and the staged end-to-end run.

Listing rows below are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from quarry.plans import hotel
from quarry.schemas import HOTEL_FIELDS, HOTEL_SCHEMA
from quarry.session import run_folder
from quarry.sources.files import read_positional_csv, table_path


def make_hotels(spark, rows):
    """Rows given as dicts of the fields that matter; every other field is 'x'."""
    full = [tuple(r.get(f, "x") for f in HOTEL_FIELDS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in HOTEL_FIELDS))


def test_clean_counts_only_exact_markers(spark):
    rows = [
        {"hotel_id": "two", "city": "NULL", "star": "NULL"},
        {"hotel_id": "three", "city": "NULL", "star": "NULL", "brand": "NULL"},
        {"hotel_id": "lower", "city": "null", "star": "null", "brand": "null"},
        {"hotel_id": "empty", "city": "", "star": "", "brand": ""},
        {"hotel_id": "spaced", "city": " NULL", "star": "NULL ", "brand": "NULL"},
    ]
    kept = sorted(r.hotel_id for r in hotel.clean(make_hotels(spark, rows)).collect())
    assert kept == ["empty", "lower", "spaced", "two"]


def test_clean_is_idempotent_and_a_submultiset(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "hotel_records"))
    once = hotel.clean(raw)
    assert once.exceptAll(raw).count() == 0
    assert sorted(map(tuple, hotel.clean(once).collect())) == sorted(map(tuple, once.collect()))


def test_star_classes_add_up_to_clean_rows(spark, sf_tiny):
    cleaned = hotel.clean(spark.read.parquet(table_path(sf_tiny, "hotel_records")))
    dist = hotel.star_distribution(cleaned).collect()
    assert len(dist) <= 5
    assert sum(r.n for r in dist) == cleaned.count()


def test_star_by_province_adds_up_to_province_counts(spark, sf_tiny):
    cleaned = hotel.clean(spark.read.parquet(table_path(sf_tiny, "hotel_records")))
    cross = hotel.star_by_province(cleaned).groupBy("province").agg(F.sum("n").alias("n"))
    assert sorted(map(tuple, cross.collect())) == sorted(map(tuple, hotel.count_by_province(cleaned).collect()))


def test_occupancy_is_a_ratio_of_sums(spark):
    rows = [
        {"province": "A", "stayed_nights": "1", "total_nights": "2"},
        {"province": "A", "stayed_nights": "9", "total_nights": "10"},
        {"province": "A", "stayed_nights": "NULL", "total_nights": "100"},
        {"province": "A", "stayed_nights": "abc", "total_nights": "100"},
        {"province": "B", "stayed_nights": "1", "total_nights": "0"},
        {"province": "C", "stayed_nights": " 1", "total_nights": "800.0"},
    ]
    got = {r.province: (r.rate_pct, r.rate_text) for r in hotel.occupancy_rate(make_hotels(spark, rows)).collect()}
    assert got == {"A": (83.33, "83.33%"), "B": (None, None), "C": (0.13, "0.13%")}


def test_direct_success_zero_bases_give_null(spark):
    rows = [{"city": "Z", "direct_success_a": "1", "direct_success_b": "2", "direct_base_a": "0",
             "direct_base_b": "0"},
            {"city": "Y", "direct_success_a": "1", "direct_success_b": "2", "direct_base_a": "3",
             "direct_base_b": "3"}]
    got = {r.city: (r.rate_pct, r.rate_text) for r in hotel.direct_success_rate(make_hotels(spark, rows)).collect()}
    assert got == {"Z": (None, None), "Y": (50.0, "50.00%")}


def test_top_metric_skips_non_integers_and_breaks_ties_by_province(spark):
    rows = [{"province": "B", "metric_21": "50"}, {"province": "A", "metric_21": "50"},
            {"province": "C", "metric_21": "99.0"}, {"province": "D", "metric_21": "abc"},
            {"province": "NULL", "metric_21": "1000"}, {"province": "E", "metric_21": ""}]
    got = hotel.top_metric(make_hotels(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("A", 50, "(A,50)")]
    assert hotel.top_metric(make_hotels(spark, [{"metric_21": "NULL"}])).count() == 0


@pytest.mark.parametrize("mode", [None, "checkpoint"])
def test_extremes_ties_and_reuse_modes(spark, mode):
    rows = [{"province": p} for p in ["B", "A", "B", "A", "", "", "", "NULL", "NULL", "NULL", " "]]
    folder = f"{run_folder(spark, 'test_extremes')}/counts"
    got = sorted(tuple(r) for r in hotel.province_extremes(make_hotels(spark, rows), mode, folder).collect())
    assert got == [("least", " ", 1), ("most", "NULL", 3)]
    tie = [{"province": p} for p in ["B", "A"]]
    got = sorted(tuple(r) for r in hotel.province_extremes(make_hotels(spark, tie), mode, folder + "2").collect())
    assert got == [("least", "A", 1), ("most", "A", 1)]


def test_extremes_with_spark_checkpoint(spark):
    rows = [{"province": p} for p in ["B", "A", "B"]]
    got = sorted(tuple(r) for r in hotel.province_extremes(make_hotels(spark, rows), "checkpoint").collect())
    assert got == [("least", "A", 1), ("most", "B", 2)]


def test_extremes_of_empty_input(spark):
    assert hotel.province_extremes(make_hotels(spark, [{"province": ""}])).count() == 0


def test_null_marker_profile_has_every_field(spark):
    rows = [{"city": "NULL", "star": ""}, {"city": "NULL"}]
    profile = hotel.null_marker_profile(make_hotels(spark, rows)).collect()
    got = {r.field: (r.position, r.n_marker, r.n_empty) for r in profile}
    assert len(got) == 24
    assert got["city"] == (4, 2, 0) and got["star"] == (6, 0, 1) and got["hotel_id"] == (0, 0, 0)


def test_latest_listing_prefers_dated_rows_and_is_stable(spark):
    rows = [{"hotel_id": "h1", "updated_on": "2016-01-01", "metric_21": "1"},
            {"hotel_id": "h1", "updated_on": "2016-03-01", "metric_21": "3"},
            {"hotel_id": "h1", "updated_on": "NULL", "metric_21": "9"},
            {"hotel_id": "h2", "updated_on": "NULL", "metric_21": "5"}]
    df = make_hotels(spark, rows)
    got = {r.hotel_id: r.metric_21 for r in hotel.latest_listing(df).collect()}
    assert got == {"h1": "3", "h2": "5"}
    table = f"{run_folder(spark, 'test_latest')}/table"
    first = sorted(map(tuple, hotel.upsert_latest(spark, df, table).collect()))
    second = sorted(map(tuple, hotel.upsert_latest(spark, df, table).collect()))
    assert first == second and len(first) == 2
    newer = make_hotels(spark, [{"hotel_id": "h2", "updated_on": "2017-01-01", "metric_21": "7"}])
    merged = {r.hotel_id: r.metric_21 for r in hotel.upsert_latest(spark, newer, table).collect()}
    assert merged == {"h1": "3", "h2": "7"}


def test_an_upsert_leaves_other_buckets_alone(spark, tmp_path):
    table = tmp_path / "table"
    row = lambda i, day: {"hotel_id": f"h{i}", "updated_on": f"2016-01-{day}"}
    hotel.upsert_latest(spark, make_hotels(spark, [row(i, "01") for i in range(300)]), str(table))
    before = {f: f.stat().st_mtime_ns for f in table.rglob("*.parquet")}
    merged = hotel.upsert_latest(spark, make_hotels(spark, [row(7, "02")]), str(table))
    assert {f: f.stat().st_mtime_ns for f in before} == before and len(list(table.glob("merge-000002/bucket=*"))) == 1
    assert {r.hotel_id: r.updated_on for r in merged.collect()} == {f"h{i}": "2016-01-02" if i == 7 else "2016-01-01" for i in range(300)}
    assert hotel.upsert_latest(spark, make_hotels(spark, [row(7, "02")]).limit(0), str(table)).count() == 300


def test_a_broken_off_upsert_leaves_the_table_as_it_was(spark, tmp_path):
    table = str(tmp_path / "table")
    row = lambda i: {"hotel_id": f"h{i}", "updated_on": "2016-01-01"}
    hotel.upsert_latest(spark, make_hotels(spark, [row(i) for i in range(5)]), table)
    (tmp_path / "table" / "merge-000002" / "_temporary").mkdir(parents=True)  # a writer died here
    assert hotel.upsert_latest(spark, make_hotels(spark, [row(9)]), table).count() == 6
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "part-0.parquet").write_bytes(b"x")
    with pytest.raises(ValueError):
        hotel.upsert_latest(spark, make_hotels(spark, [row(9)]), str(tmp_path / "other"))


def test_staged_reports_rerun_and_guard(spark, sf_tiny):
    source = table_path(sf_tiny, "hotel_records")
    root = run_folder(spark, "test_staged")
    first = sorted(map(tuple, hotel.staged_reports(spark, source, root).collect()))
    second = sorted(map(tuple, hotel.staged_reports(spark, source, root).collect()))
    assert first == second
    assert [o for o, _ in first] == sorted(hotel.STAGED_OUTPUTS)
    counts = dict(first)
    assert counts["clean"] == hotel.clean(spark.read.parquet(source)).count()
    assert counts["top_metric"] == 1
    lines = spark.read.text(f"{root}/top_metric").collect()
    assert len(lines) == 1 and lines[0].value.startswith("(")
    staged = hotel.read_staged(spark, f"{root}/clean")
    assert staged.count() == counts["clean"]
    with pytest.raises(ValueError):
        hotel.staged_reports(spark, source, source)


def test_staged_reports_keep_their_copy_at_the_chosen_level(spark, sf_tiny, monkeypatch):
    frame, kept = type(spark.range(1)), []
    persist = frame.persist

    def noted(df, level):
        kept.append(persist(df, level).storageLevel)
        return df

    monkeypatch.setattr(frame, "persist", noted)
    spark.catalog.clearCache()
    hotel.staged_reports(spark, table_path(sf_tiny, "hotel_records"), run_folder(spark, "test_level"), StorageLevel.DISK_ONLY)
    assert kept == [StorageLevel.DISK_ONLY]
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_positional_text_parse(spark, tmp_path):
    # Made-up listing lines: a quoted comma, doubled quotes, empty fields and a short line.
    header = ",".join(HOTEL_FIELDS)
    full = ["h1", '"Inn, ""Old"""', "addr", "P", "", "NULL"] + ["v"] * 18
    short = ["h2", "name", "addr", "Q"]
    path = os.path.join(str(tmp_path), "listing.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, ",".join(full), ",".join(short)]) + "\n")
    rows = {r.hotel_id: r for r in read_positional_csv(spark, path, HOTEL_FIELDS).collect()}
    assert set(rows) == {"h1", "h2"}
    assert rows["h1"].hotel_name == 'Inn, "Old"' and rows["h1"].province == "P"
    assert rows["h1"].city == "" and rows["h1"].district == "NULL" and rows["h1"].remark == "v"
    assert rows["h2"].province == "Q" and rows["h2"].city is None and rows["h2"].remark is None


def test_metric_median_within_rank_bound(spark, sf_small):
    import math

    cleaned = hotel.clean(spark.read.parquet(table_path(sf_small, "hotel_records")))
    approx = {r.province: r for r in hotel.metric_median_approx(cleaned).collect()}
    from quarry.functions.numerals import integer_numeral

    values = {}
    for r in cleaned.select("province", integer_numeral("metric_21").alias("m"))\
            .where("province <> 'NULL' AND metric_21 <> 'NULL' AND m IS NOT NULL").collect():
        values.setdefault(r.province, []).append(r.m)
    assert set(values) == set(approx)
    for province, vals in values.items():
        vals.sort()
        n = len(vals)
        got = approx[province]
        assert got.n == n
        slack = max(1, int(0.01 * n))
        target = math.ceil(n / 2)
        assert got.median_metric in vals[max(0, target - 1 - slack): target + slack]


@pytest.mark.parametrize("multi_line", [True, False])
def test_listing_text_reader(spark, tmp_path, multi_line):
    # Made-up listing lines without line breaks inside fields, so both read modes apply.
    header = ",".join(HOTEL_FIELDS)
    line = ",".join(["h9", '"a, b"', "", "P"] + ["NULL"] + ["z"] * 19)
    path = os.path.join(str(tmp_path), f"listing-{multi_line}.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + line + "\n")
    rows = hotel.read_listing_text(spark, path, multi_line=multi_line).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.hotel_id, r.hotel_name, r.address, r.province, r.city, r.remark) == ("h9", "a, b", "", "P", "NULL", "z")


def test_peer_rates_leave_the_hotels_own_rows_out(spark):
    row = lambda hotel_id, stayed, total, city="C", star="x": {"hotel_id": hotel_id, "city": city, "star": star, "stayed_nights": stayed, "total_nights": total}
    df = make_hotels(spark, [row("a", "10", "100"), row("a", "10", "100"), row("b", "30", "50"), row("c", "0", "50.0"), row("d", "abc", "9"),
                             row("NULL", "1", "4", "D"), row("e", "1", "0", "E"), row("f", "5", "10", "E"), row("g", "1", "2", "NULL")])
    got = {r.hotel_id: (r.rate_pct, r.peers, r.peer_rate_pct) for r in hotel.peer_benchmark(df).collect()}
    assert got == {"a": (10.0, 2, 30.0), "b": (60.0, 2, 8.0), "c": (0.0, 2, 20.0), "NULL": (25.0, 0, None), "e": (None, 1, 50.0), "f": (50.0, 1, None)}


def test_listing_changes_compare_exact_text_of_versions_in_order(spark):
    def listing(hotel_id, updated_on, **fields):
        return tuple({**dict.fromkeys(HOTEL_FIELDS, "x"), "hotel_id": hotel_id, "updated_on": updated_on, **fields}[name] for name in HOTEL_FIELDS)

    rows = [listing("a", "2016-02-01", star="35.0", remark=""), listing("a", "NULL", star="35"), listing("a", "2016-01-01", star="35", city="NULL"),
            listing("a", "2016-02-01", star="36", remark=""), listing("b", "2016-01-01"), listing("b", "2016-01-01")]
    df = spark.createDataFrame(rows, HOTEL_SCHEMA)
    expected = {("a", "2016-01-01", "city", "x", "NULL"), ("a", "2016-02-01", "city", "NULL", "x"),
                ("a", "2016-02-01", "star", "35", "35.0"), ("a", "2016-02-01", "remark", "x", "")}
    for hotels in (df, df.unionAll(df)):
        got = [tuple(r) for r in hotel.listing_changes(hotels).collect()]
        assert len(got) == 4 and set(got) == expected


def test_listing_changes_with_null_keys_and_shared_hash_values(spark, monkeypatch):
    listing = lambda hotel_id, updated_on, star: {"hotel_id": hotel_id, "updated_on": updated_on, "star": star}
    df = make_hotels(spark, [listing("a", None, "1"), listing("a", "", "2"), listing("b", None, "1"), listing("b", None, "2"), listing(None, "2016-01-01", "3"),
                             listing(None, "2016-01-02", None), listing("c", "2016-01-01", "1"), listing("d", "2016-01-01", "2"), listing("", "NULL", "1")])
    expected = {("a", "", "star", "1", "2"), (None, "2016-01-02", "star", "3", None)}
    for buckets in (hotel.RELISTED_BUCKETS, 1):
        monkeypatch.setattr(hotel, "RELISTED_BUCKETS", buckets)
        got = [tuple(r) for r in hotel.listing_changes(df).collect()]
        assert len(got) == 2 and set(got) == expected
