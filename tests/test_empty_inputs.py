"""Every report accepts empty input: no rows, or the one summary row with zeros or nulls."""

from __future__ import annotations

from quarry.plans import hotel, music, sales, students, text, weblog
from quarry.schemas import HOTEL_SCHEMA, PLAY_SCHEMA, SALES_LINE_SCHEMA, STUDENT_SCHEMA, TEXT_LINE_SCHEMA, VISIT_SCHEMA


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_empty_visit_log(spark):
    visits = _empty(spark, VISIT_SCHEMA)
    assert tuple(weblog.lateness_profile(visits).first()) == (0, 0, 0, 0, 0)
    assert weblog.query_url_count(visits).first().num == 0
    for report in (weblog.query_url_share, weblog.prefix_share, weblog.page_type_profile, weblog.top_urls,
                   weblog.visitor_sessions, weblog.section_daily_share, weblog.dedup):
        assert report(visits).count() == 0


def test_empty_listings_plays_roster_and_text(spark):
    hotels = _empty(spark, HOTEL_SCHEMA)
    for report in (hotel.count_by_province, hotel.occupancy_rate, hotel.direct_success_rate, hotel.top_metric,
                   hotel.province_extremes, hotel.latest_listing, hotel.metric_median_approx):
        assert report(hotels).count() == 0
    assert all(r.n_marker == 0 for r in hotel.null_marker_profile(hotels).collect())
    plays = _empty(spark, PLAY_SCHEMA)
    assert music.distinct_users(plays).first().num == 0
    assert music.top_songs_global(plays).count() == 0
    assert students.int_avg(_empty(spark, STUDENT_SCHEMA)).first().avg_age is None
    assert text.word_count(_empty(spark, TEXT_LINE_SCHEMA)).count() == 0


def test_empty_sales(spark):
    dates = spark.createDataFrame([("2004-1-6", "200401", "2004")],
                                  "date_id string, year_month string, the_year string")
    orders = spark.createDataFrame([], "order_number string, location_id string, date_id string")
    lines = _empty(spark, SALES_LINE_SCHEMA)
    for report in (sales.yearly_totals_frames, sales.yearly_growth, sales.yearly_max_order, sales.top_line_item,
                   sales.best_selling_item, sales.amount_quantiles_approx):
        assert report(dates, orders, lines).count() == 0
