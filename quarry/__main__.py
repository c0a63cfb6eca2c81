"""Run one job from the command line and print its result, or write it to a folder.

    python -m quarry JOB DATA_FOLDER [--master local[8]] [--rows 20] [--output FOLDER]
    python -m quarry load-text RAW_FOLDER --output DATA_FOLDER      # first, if the inputs are raw text files
    python -m quarry list-tables DATABASE

DATA_FOLDER holds the input tables as Parquet files named after the tables
(``hotel_records.parquet``, ``weblog_visits.parquet`` ...). ``python -m quarry --list``
shows the jobs.
"""

from __future__ import annotations

import argparse

from quarry.plans import forecasts, hotel, listening, music, raw_text, sales, students, text, weblog
from quarry.sources import list_tables
from quarry.streaming import jobs as streams

JOBS = {
    "hotel-clean": hotel.run_clean,
    "hotel-province-counts": hotel.run_count_by_province,
    "hotel-star-classes": hotel.run_star_distribution,
    "hotel-star-by-province": hotel.run_star_by_province,
    "hotel-occupancy": hotel.run_occupancy_rate,
    "hotel-occupancy-by-star": hotel.run_occupancy_by_star,
    "hotel-city-occupancy": hotel.run_city_occupancy,
    "hotel-direct-success": hotel.run_direct_success_rate,
    "hotel-peers": hotel.run_peer_benchmark,
    "hotel-listing-changes": hotel.run_listing_changes,
    "hotel-top-metric": hotel.run_top_metric,
    "hotel-metric-median": hotel.run_metric_median_approx,
    "hotel-province-extremes": hotel.run_province_extremes,
    "hotel-marker-profile": hotel.run_null_marker_profile,
    "hotel-latest-listing": hotel.run_latest_listing,
    "hotel-staged-reports": hotel.run_staged_reports,
    "hotel-stream-clean": streams.run_hotel_stream_clean,
    "music-distinct-users": music.run_distinct_users,
    "music-distinct-users-approx": music.run_distinct_users_approx,
    "music-songs-per-user": music.run_songs_per_user,
    "music-user-totals": music.run_user_play_totals,
    "music-top-songs": music.run_top_songs,
    "music-top-songs-numeric": music.run_top_songs_numeric,
    "music-top-songs-global": music.run_top_songs_global,
    "music-retention": listening.run_listener_retention,
    "music-weekly-chart": listening.run_weekly_chart,
    "music-recommendations": listening.run_song_recommendations,
    "music-return-forecast": forecasts.run_return_forecast,
    "music-stream-distinct-users": streams.run_music_stream_distinct_users,
    "sales-yearly-totals": sales.run_yearly_totals,
    "sales-monthly-totals": sales.run_monthly_totals,
    "sales-location-totals": sales.run_location_yearly_totals,
    "sales-yearly-growth": sales.run_yearly_growth,
    "sales-weekday-totals": sales.run_weekday_totals,
    "sales-max-line": sales.run_yearly_max_line,
    "sales-max-order": sales.run_yearly_max_order,
    "sales-top-line-item": sales.run_top_line_item,
    "sales-best-item": sales.run_best_selling_item,
    "sales-top-items": sales.run_yearly_top_items,
    "sales-quantiles": sales.run_amount_quantiles_approx,
    "sales-basket-rules": sales.run_basket_rules,
    "sales-fact-table": sales.run_fact_table,
    "sales-item-forecast": forecasts.run_item_forecast,
    "sales-join-coverage": sales.run_join_coverage,
    "sales-stream-yearly-totals": streams.run_sales_stream_yearly_totals,
    "weblog-query-url-count": weblog.run_query_url_count,
    "weblog-query-url-share": weblog.run_query_url_share,
    "weblog-prefix-share": weblog.run_prefix_share,
    "weblog-keyword-counts": weblog.run_keyword_counts,
    "weblog-subtype-share": weblog.run_subtype_share,
    "weblog-page-type-profile": weblog.run_page_type_profile,
    "weblog-distinct-visitors": weblog.run_distinct_visitors_approx,
    "weblog-top-urls": weblog.run_top_urls,
    "weblog-dedup": weblog.run_dedup,
    "weblog-daily-sections": weblog.run_daily_section_counts,
    "weblog-daily-section-share": weblog.run_section_daily_share,
    "weblog-lateness": weblog.run_lateness_profile,
    "weblog-visitor-sessions": weblog.run_visitor_sessions,
    "weblog-section-flow": weblog.run_section_flow,
    "weblog-visitor-peaks": weblog.run_visitor_peaks,
    "weblog-stream-query-url-share": streams.run_weblog_stream_query_url_share,
    "weblog-stream-hourly-visits": streams.run_weblog_stream_hourly_visits,
    "word-count": text.run_word_count,
    "word-count-top": text.run_word_count_top,
    "word-count-stream": streams.run_word_count_stream,
    "student-int-avg": students.run_int_avg,
    "student-int-avg-sql": students.run_int_avg_sql,
    "list-tables": list_tables,
}
# Jobs that read raw text files and write what they make to the --output folder, replacing their earlier results.
TEXT_JOBS = {
    "load-text": raw_text.run_load,
    "sales-text-reports": sales.run_text_reports,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder with the input tables as Parquet, or as text for load-text and "
                                                    "sales-text-reports; the database for list-tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="new folder to write the whole result to as Parquet, instead of printing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*JOBS, *TEXT_JOBS])))
        return
    if args.job not in {**JOBS, **TEXT_JOBS} or not args.folder:
        parser.error("give a job from --list and a data folder")
    if args.job in TEXT_JOBS and not args.output:
        parser.error(f"{args.job} needs an --output folder")
    from quarry.session import build_session

    spark = build_session(f"quarry-{args.job}", master=args.master)
    if args.job in TEXT_JOBS:
        TEXT_JOBS[args.job](spark, args.folder, args.output).show(args.rows, truncate=False)
        return
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
