"""Results must not depend on how the input is partitioned or how many shuffle partitions run."""

from __future__ import annotations

import pytest

from quarry.plans import hotel, music, sales, weblog
from quarry.sources.files import table_path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("shuffle_partitions", ["1", "13"])
def test_reports_are_partition_independent(spark, sf_small, shuffle_partitions):
    def run():
        hotels = spark.read.parquet(table_path(sf_small, "hotel_records"))
        plays = spark.read.parquet(table_path(sf_small, "song_plays"))
        visits = spark.read.parquet(table_path(sf_small, "weblog_visits"))
        dates, orders, lines = sales.load(spark, sf_small)
        return [
            _rows(hotel.occupancy_rate(hotel.clean(hotels.repartition(5)))),
            _rows(hotel.province_extremes(hotels.repartition(3))),
            _rows(music.user_play_totals(plays.repartition(7))),
            _rows(sales.yearly_totals_frames(dates, orders, lines.repartition(9))),
            _rows(sales.best_selling_item(dates, orders.repartition(2), lines)),
            _rows(weblog.lateness_profile(visits.repartition(6))),
            _rows(weblog.visitor_sessions(visits.repartition(4))),
        ]

    baseline = run()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    try:
        assert run() == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
