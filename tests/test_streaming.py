"""Streaming jobs fed in two arrivals with a restart in between: no loss, no double counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import hotel, music, sales, text, weblog
from quarry.session import run_folder
from quarry.sources.files import table_path
from quarry.streaming import jobs


def _arrive(df, folder, half):
    """Append one half of the rows (split by a hash of the whole row) as new files."""
    part = df.where((F.abs(F.xxhash64(*df.columns)) % 2) == half)
    part.repartition(2).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_hotel_stream_clean_resumes(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "hotel_records"))
    work = run_folder(spark, "test_stream_hotel")
    src, sink, ck = f"{work}/in", f"{work}/sink", f"{work}/ck"
    _arrive(raw, src, 0)
    jobs.clean_hotels_stream(spark, src, sink, ck, max_files_per_trigger=1)
    first = spark.read.parquet(sink).count()
    _arrive(raw, src, 1)
    jobs.clean_hotels_stream(spark, src, sink, ck, max_files_per_trigger=1)
    jobs.clean_hotels_stream(spark, src, sink, ck, max_files_per_trigger=1)
    expected = _rows(hotel.clean(raw))
    assert 0 < first < len(expected)
    assert _rows(spark.read.parquet(sink)) == expected


def test_distinct_users_stream_resumes(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "song_plays"))
    work = run_folder(spark, "test_stream_users")
    src, sink, ck = f"{work}/in", f"{work}/sink", f"{work}/ck"
    for half in (0, 1):
        _arrive(raw, src, half)
        jobs.distinct_users_stream(spark, src, sink, ck, max_files_per_trigger=1)
    jobs.distinct_users_stream(spark, src, sink, ck)
    assert jobs.distinct_users_so_far(spark, sink).first().num == music.distinct_users(raw).first().num


def test_sales_stream_resumes(spark, sf_tiny):
    dates, orders, lines = sales.load(spark, sf_tiny)
    work = run_folder(spark, "test_stream_sales")
    src, log, ck = f"{work}/in", f"{work}/log", f"{work}/ck"
    for half in (0, 1):
        _arrive(lines, src, half)
        jobs.sales_totals_stream(spark, src, dates, orders, log, ck, max_files_per_trigger=1)
    jobs.sales_totals_stream(spark, src, dates, orders, log, ck)
    assert _rows(jobs.sales_totals_so_far(spark, log)) == _rows(sales.yearly_totals_frames(dates, orders, lines))


def test_word_count_stream_resumes(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "text_lines"))
    work = run_folder(spark, "test_stream_words")
    src, log, ck = f"{work}/in", f"{work}/log", f"{work}/ck"
    for half in (0, 1):
        _arrive(raw, src, half)
        jobs.word_count_stream(spark, src, log, ck, max_files_per_trigger=1)
    jobs.word_count_stream(spark, src, log, ck)
    assert _rows(jobs.word_counts_so_far(spark, log)) == _rows(text.word_count(raw).select("word", "n"))


def test_query_url_share_stream_resumes(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "weblog_visits"))
    work = run_folder(spark, "test_stream_share")
    src, log, ck = f"{work}/in", f"{work}/log", f"{work}/ck"
    for half in (0, 1):
        _arrive(raw, src, half)
        jobs.query_url_share_stream(spark, src, log, ck, max_files_per_trigger=1)
    jobs.query_url_share_stream(spark, src, log, ck)
    assert _rows(jobs.query_url_share_so_far(spark, log)) == _rows(weblog.query_url_share(raw))


def test_hourly_visits_closes_each_hour_once(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "weblog_visits"))
    work = run_folder(spark, "test_stream_hours")
    src, sink, ck = f"{work}/in", f"{work}/sink", f"{work}/ck"
    for half in (0, 1):
        _arrive(raw, src, half)
        jobs.hourly_visits_stream(spark, src, sink, ck, max_files_per_trigger=1)
    out = spark.read.parquet(sink)
    assert out.count() == out.select("hour_start").distinct().count() > 0
    batch = {r.h: r.n for r in raw.groupBy(F.window("visit_time", "1 hour").start.alias("h"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    # An hour that had closed when the second half arrived can lack rows of it; all hours that closed later are whole.
    found = {r.hour_start: r.visits for r in out.collect()}
    closed_first = raw.where((F.abs(F.xxhash64(*raw.columns)) % 2) == 0).agg(F.max("visit_time") - F.expr("INTERVAL 72 HOURS")).first()[0]
    assert all(0 < n <= batch[hour] for hour, n in found.items())
    later = [hour for hour in found if hour >= closed_first]
    assert all(found[hour] == batch[hour] for hour in later)


def test_changelog_of_empty_stream_is_empty(spark):
    from quarry.streaming.common import read_changelog

    assert read_changelog(spark, f"{run_folder(spark, 'test_empty_log')}/log", ["word"], jobs.WORD_STATE).count() == 0


def test_late_allowance_comes_from_the_measured_lateness(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "weblog_visits"))
    worst = weblog.lateness_profile(raw).first().max_lateness_s
    allowance = jobs.late_allowance_from_history(spark, raw)
    hours = int(allowance.split()[0])
    assert hours * 3600 >= worst and (hours - 1) * 3600 < max(worst, 3600)


def test_stream_stopped_mid_way_resumes_without_loss(spark, sf_tiny):
    import time

    from quarry.streaming.common import stream_files

    raw = spark.read.parquet(table_path(sf_tiny, "hotel_records"))
    work = run_folder(spark, "test_stream_stop")
    src, sink, ck = f"{work}/in", f"{work}/sink", f"{work}/ck"
    raw.repartition(6).write.parquet(src)
    rows = stream_files(spark, src, raw.schema, "parquet", max_files_per_trigger=1)
    query = (hotel.clean(rows).writeStream.outputMode("append").format("parquet").option("path", sink)
             .option("checkpointLocation", ck).trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    while time.time() < deadline and (query.lastProgress is None or query.lastProgress["batchId"] < 1):
        time.sleep(0.2)
    query.stop()
    jobs.clean_hotels_stream(spark, src, sink, ck, max_files_per_trigger=2)
    assert _rows(spark.read.parquet(sink)) == _rows(hotel.clean(raw))


def test_continuous_stream_keeps_running_until_stopped(spark, sf_tiny):
    raw = spark.read.parquet(table_path(sf_tiny, "text_lines"))
    work = run_folder(spark, "test_stream_continuous")
    src, log, ck = f"{work}/in", f"{work}/log", f"{work}/ck"
    _arrive(raw, src, 0)
    query = jobs.word_count_stream(spark, src, log, ck, continuous=True)
    try:
        query.processAllAvailable()
        _arrive(raw, src, 1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert _rows(jobs.word_counts_so_far(spark, log)) == _rows(text.word_count(raw).select("word", "n"))


def test_changelog_keeps_the_latest_row_per_key_and_replays_replace(spark):
    from quarry.streaming.common import read_changelog

    log = f"{run_folder(spark, 'test_changelog')}/log"
    batches = {0: [("a", 1), ("b", 2)], 1: [("a", 5)], 2: [("c", 1), ("b", 7)]}
    for batch_id, rows in batches.items():
        spark.createDataFrame(rows, "word string, n long").write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
    # A replay of batch 1 after a failure rewrites the same folder with the same rows.
    spark.createDataFrame(batches[1], "word string, n long").write.mode("overwrite").parquet(f"{log}/batch=1")
    got = dict(tuple(r) for r in read_changelog(spark, log, ["word"], jobs.WORD_STATE).collect())
    assert got == {"a": 5, "b": 7, "c": 1}


def test_stream_reads_a_sink_folder_through_its_log(spark, sf_tiny):
    from quarry.streaming.common import append_files, stream_files

    raw = spark.read.parquet(table_path(sf_tiny, "song_plays"))
    work = run_folder(spark, "test_stream_chain")
    src = f"{work}/in"
    raw.write.parquet(src)
    append_files(stream_files(spark, src, raw.schema), f"{work}/first", f"{work}/ck1")
    second = stream_files(spark, f"{work}/first", raw.schema, as_glob=False)
    append_files(second, f"{work}/second", f"{work}/ck2")
    assert spark.read.parquet(f"{work}/second").count() == raw.count()


def test_streams_over_no_files_give_empty_results(spark):
    from quarry.schemas import HOTEL_SCHEMA, PLAY_SCHEMA

    work = run_folder(spark, "test_stream_empty")
    spark.createDataFrame([], HOTEL_SCHEMA).write.parquet(f"{work}/hotels")
    jobs.clean_hotels_stream(spark, f"{work}/hotels", f"{work}/sink", f"{work}/ck")
    assert spark.read.schema(HOTEL_SCHEMA).parquet(f"{work}/sink").count() == 0
    spark.createDataFrame([], PLAY_SCHEMA).write.parquet(f"{work}/plays")
    jobs.distinct_users_stream(spark, f"{work}/plays", f"{work}/users", f"{work}/ck2")
    assert jobs.distinct_users_so_far(spark, f"{work}/users").first().num == 0


def test_readers_use_a_snapshot_and_the_batches_after_it(spark):
    from quarry.streaming.common import append_changelog, read_changelog, stream_files

    work = run_folder(spark, "test_snapshots")
    source, log, schema = f"{work}/in", f"{work}/log", jobs.WORD_STATE
    arrivals = [["a", "b"], ["a"], ["b", "c"], ["a", "c"], ["d"]]
    for words in arrivals:  # one micro-batch each
        spark.createDataFrame([(w, 1) for w in words], schema).coalesce(1).write.mode("append").parquet(source)
        counts = stream_files(spark, source, schema).groupBy("word").agg(F.sum("n").alias("n"))
        append_changelog(counts, log, f"{work}/ck", ["word"], snapshot_every=2)
    for batch in (0, 1, 2):  # in the snapshot up to batch 3, so their rows no longer matter
        spark.createDataFrame([("a", 99), ("x", 1)], schema).write.mode("overwrite").parquet(f"{log}/batch={batch}")
    assert dict(map(tuple, read_changelog(spark, log, ["word"], schema).collect())) == {"a": 3, "b": 2, "c": 2, "d": 1}


def test_state_is_kept_on_disk(spark):
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
