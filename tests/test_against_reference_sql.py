"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, data_root, duck_for

from quarry.plans import hotel, listening, music, sales, students, text, weblog

CASES = [
    ("hotel_clean", hotel.run_clean, hotel.CLEAN_SQL),
    ("hotel_count_by_province", hotel.run_count_by_province, hotel.PROVINCE_COUNTS_SQL),
    ("hotel_star_distribution", hotel.run_star_distribution, hotel.STAR_DISTRIBUTION_SQL),
    ("hotel_occupancy_rate", hotel.run_occupancy_rate, hotel.OCCUPANCY_RATE_SQL),
    ("hotel_top_metric", hotel.run_top_metric, hotel.TOP_METRIC_SQL),
    ("hotel_direct_success_rate", hotel.run_direct_success_rate, hotel.DIRECT_SUCCESS_RATE_SQL),
    ("hotel_province_extremes", hotel.run_province_extremes, hotel.PROVINCE_EXTREMES_SQL),
    ("hotel_province_extremes_checkpointed", hotel.run_province_extremes_checkpointed,
     hotel.PROVINCE_EXTREMES_SQL),
    ("hotel_staged_reports", hotel.run_staged_reports, hotel.STAGED_REPORTS_SQL),
    ("hotel_null_marker_profile", hotel.run_null_marker_profile, hotel.NULL_MARKER_PROFILE_SQL),
    ("hotel_star_by_province", hotel.run_star_by_province, hotel.STAR_BY_PROVINCE_SQL),
    ("hotel_latest_listing", hotel.run_latest_listing, hotel.LATEST_LISTING_SQL),
    ("hotel_occupancy_by_star", hotel.run_occupancy_by_star, hotel.OCCUPANCY_BY_STAR_SQL),
    ("hotel_city_occupancy", hotel.run_city_occupancy, hotel.CITY_OCCUPANCY_SQL),
    ("hotel_peer_benchmark", hotel.run_peer_benchmark, hotel.PEER_BENCHMARK_SQL),
    ("hotel_listing_changes", hotel.run_listing_changes, hotel.LISTING_CHANGES_SQL),
    ("sales_fact_table", sales.run_fact_table, sales.FACT_TABLE_SQL),
    ("weblog_visitor_peaks", weblog.run_visitor_peaks, weblog.VISITOR_PEAKS_SQL),
    ("music_listener_retention", listening.run_listener_retention, listening.LISTENER_RETENTION_SQL),
    ("music_weekly_chart", listening.run_weekly_chart, listening.WEEKLY_CHART_SQL),
    ("sales_basket_rules", sales.run_basket_rules, sales.BASKET_RULES_SQL),
    ("weblog_section_flow", weblog.run_section_flow, weblog.SECTION_FLOW_SQL),
    ("music_distinct_users", music.run_distinct_users, music.DISTINCT_USERS_SQL),
    ("music_songs_per_user", music.run_songs_per_user, music.SONGS_PER_USER_SQL),
    ("music_top_songs", music.run_top_songs, music.TOP_SONGS_SQL),
    ("music_top_songs_numeric", music.run_top_songs_numeric, music.TOP_SONGS_NUMERIC_SQL),
    ("music_user_play_totals", music.run_user_play_totals, music.USER_PLAY_TOTALS_SQL),
    ("music_top_songs_global", music.run_top_songs_global, music.TOP_SONGS_GLOBAL_SQL),
    ("sales_yearly_totals", sales.run_yearly_totals, sales.YEARLY_TOTALS_CHECK_SQL),
    ("sales_yearly_max_line", sales.run_yearly_max_line, sales.YEARLY_MAX_LINE_SQL),
    ("sales_yearly_max_order", sales.run_yearly_max_order, sales.YEARLY_MAX_ORDER_SQL),
    ("sales_top_line_item", sales.run_top_line_item, sales.TOP_LINE_ITEM_SQL),
    ("sales_best_selling_item", sales.run_best_selling_item, sales.BEST_SELLING_ITEM_SQL),
    ("sales_monthly_totals", sales.run_monthly_totals, sales.MONTHLY_TOTALS_SQL),
    ("sales_yearly_top_items", sales.run_yearly_top_items, sales.YEARLY_TOP_ITEMS_SQL),
    ("sales_join_coverage", sales.run_join_coverage, sales.JOIN_COVERAGE_SQL),
    ("sales_location_yearly_totals", sales.run_location_yearly_totals, sales.LOCATION_YEARLY_TOTALS_SQL),
    ("sales_yearly_growth", sales.run_yearly_growth, sales.YEARLY_GROWTH_SQL),
    ("sales_weekday_totals", sales.run_weekday_totals, sales.WEEKDAY_TOTALS_SQL),
    ("weblog_query_url_count", weblog.run_query_url_count, weblog.QUERY_URL_COUNT_SQL),
    ("weblog_query_url_share", weblog.run_query_url_share, weblog.QUERY_URL_SHARE_SQL),
    ("weblog_prefix_share", weblog.run_prefix_share, weblog.PREFIX_SHARE_SQL),
    ("weblog_keyword_counts", weblog.run_keyword_counts, weblog.KEYWORD_COUNTS_SQL),
    ("weblog_subtype_share", weblog.run_subtype_share, weblog.SUBTYPE_SHARE_SQL),
    ("weblog_page_type_profile", weblog.run_page_type_profile, weblog.PAGE_TYPE_PROFILE_SQL),
    ("weblog_top_urls", weblog.run_top_urls, weblog.TOP_URLS_SQL),
    ("weblog_dedup", weblog.run_dedup, weblog.DEDUP_SQL),
    ("weblog_daily_section_counts", weblog.run_daily_section_counts, weblog.DAILY_SECTION_COUNTS_SQL),
    ("weblog_lateness_profile", weblog.run_lateness_profile, weblog.LATENESS_PROFILE_SQL),
    ("weblog_section_daily_share", weblog.run_section_daily_share, weblog.SECTION_DAILY_SHARE_SQL),
    ("weblog_visitor_sessions", weblog.run_visitor_sessions, weblog.VISITOR_SESSIONS_SQL),
    ("word_count", text.run_word_count, text.WORD_COUNT_SQL),
    ("word_count_top", text.run_word_count_top, text.WORD_COUNT_TOP_SQL),
    ("student_int_avg", students.run_int_avg, students.INT_AVG_CHECK_SQL),
    ("student_int_avg_sql", students.run_int_avg_sql, students.INT_AVG_CHECK_SQL),
]

ORDERED = {"music_top_songs", "music_top_songs_numeric", "music_top_songs_global", "weblog_top_urls",
           "word_count_top", "sales_yearly_totals", "sales_yearly_growth", "sales_yearly_max_line",
           "sales_yearly_max_order"}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, sql, folder_name):
    folder = os.path.join(data_root(), folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} data")
    actual = job(spark, folder).collect()
    expected = duck_for(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=name in ORDERED)
