"""Plan shape: pushdown, pruning, no full sorts for top-k, no Python in native jobs, exchange reuse."""

from __future__ import annotations

import pytest

from quarry.plans import hotel, music, sales, weblog
from quarry.sources.files import table_path


def plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf_tiny):
    text = plan(weblog.keyword_counts(spark.read.parquet(table_path(sf_tiny, "weblog_visits"))))
    assert "StringContains(visiturl,faguizt)" in text and "StringContains(page_type,199)" in text
    assert "ReadSchema: struct<page_type:string,visiturl:string>" in text


def test_top_k_does_not_sort_everything(spark, sf_tiny):
    plays = spark.read.parquet(table_path(sf_tiny, "song_plays"))
    text = plan(music.top_songs(plays))
    assert "TakeOrderedAndProject" in text


def test_extremes_need_no_sort(spark, sf_tiny):
    text = plan(hotel.province_extremes(spark.read.parquet(table_path(sf_tiny, "hotel_records"))))
    assert "Sort " not in text and "TakeOrdered" not in text


def test_rank_filters_trim_before_the_shuffle(spark, sf_tiny):
    text = plan(sales.top_line_item(*sales.load(spark, sf_tiny)))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [hotel.run_occupancy_by_star, music.run_user_play_totals, sales.run_monthly_totals,
                                 weblog.run_page_type_profile, weblog.run_lateness_profile])
def test_native_jobs_run_no_python(spark, sf_tiny, job):
    text = plan(job(spark, sf_tiny))
    assert "EvalPython" not in text and "InPandas" not in text


def test_share_of_total_scans_once(spark, sf_tiny):
    df = weblog.query_url_share(spark.read.parquet(table_path(sf_tiny, "weblog_visits")))
    df.collect()
    text = plan(df)
    assert "ReusedExchange" in text


def test_line_level_top_item_scans_each_input_once(spark, sf_tiny):
    import re

    text = plan(sales.top_line_item(*sales.load(spark, sf_tiny)))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, flags=re.MULTILINE)
    assert len(scans) == 3


def test_sales_lines_are_combined_per_order_before_the_join(spark, sf_tiny):
    import re

    text = plan(sales.monthly_totals(*sales.load(spark, sf_tiny)))
    assert re.search(r"Keys \[1\]: \[order_number#\d+\]\nFunctions \[\d\]: \[partial_sum", text)


def test_visitor_sessions_run_without_python_and_without_global_windows(spark, sf_tiny):
    text = plan(weblog.visitor_sessions(spark.read.parquet(table_path(sf_tiny, "weblog_visits"))))
    assert "EvalPython" not in text
    assert "SinglePartition" not in text


def test_headers_are_shuffled_once(spark, sf_tiny):
    import re

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(sales.monthly_totals(*sales.load(spark, sf_tiny)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One for the lines' sums, one for the headers, two for distinct orders per month.
    assert len(re.findall(r"^\(\d+\) Exchange\n.*\nArguments: hashpartitioning", text, flags=re.MULTILINE)) <= 4


def test_visitor_peaks_read_visits_once_and_combine_copies_before_the_shuffle(spark, sf_tiny):
    tree = plan(weblog.run_visitor_peaks(spark, sf_tiny)).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1
    assert tree.count("Exchange") == 3  # to drop copies, to count spans, and for each visitor's best
    assert "HashAggregate" in tree[tree.rindex("Exchange"):]


def test_hotels_listed_once_are_left_out_before_whole_rows_are_shuffled(spark, sf_tiny):
    tree = plan(hotel.run_listing_changes(spark, sf_tiny)).split("\n\n")[0]
    filtered = tree.index("BroadcastHashJoin LeftSemi")
    assert tree.index("Exchange") < filtered < tree.index("Scan parquet")
