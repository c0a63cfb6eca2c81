"""The streaming jobs: cleaning, distinct listeners, sales totals, word counts and web-log
shares and hourly visits. Each ``*_stream`` function runs the query into its sinks (until
the arrived files are done, or on and on with ``continuous=True``) and returns it; each
``run_*`` function takes a session and a data folder, runs the stream over that folder's
table with fresh sink and checkpoint folders, and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.numerals import exact_double
from quarry.functions.text import split_words
from quarry.operators.aggregates import share_of_total
from quarry.plans import hotel, sales, weblog
from quarry.schemas import HOTEL_SCHEMA, PLAY_SCHEMA, SALES_LINE_SCHEMA, TEXT_LINE_SCHEMA, VISIT_SCHEMA
from quarry.session import run_folder
from quarry.sources.files import table_path
from quarry.streaming.common import append_changelog, append_files, read_changelog, stream_files

# ---------------------------------------------------------------- hotel cleaning


def clean_hotels_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, fmt: str = "parquet",
                        continuous: bool = False) -> StreamingQuery:
    """Clean arriving hotel files (at most two ``NULL`` markers per row) into a file sink."""
    rows = stream_files(spark, source, HOTEL_SCHEMA, fmt, max_files_per_trigger)
    return append_files(hotel.clean(rows), sink, checkpoint, continuous=continuous)


def run_hotel_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the listing table as a stream into a file sink; returns the sink's rows."""
    work = run_folder(spark, "hotel_stream_clean")
    clean_hotels_stream(spark, table_path(folder, hotel.TABLE), f"{work}/sink", f"{work}/checkpoint")
    return spark.read.schema(HOTEL_SCHEMA).parquet(f"{work}/sink")


# ---------------------------------------------------------------- distinct listeners


def distinct_users_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    """Append each user id the first time it is seen; seen ids live in the state store."""
    plays = stream_files(spark, source, PLAY_SCHEMA, "parquet", max_files_per_trigger)
    return append_files(plays.select("user_id").dropDuplicates(["user_id"]), sink, checkpoint,
                        continuous=continuous)


def distinct_users_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """The running count: how many distinct users the stream has committed."""
    return spark.read.schema("user_id string").parquet(sink).agg(F.count(F.lit(1)).alias("num"))


def run_music_stream_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct listeners as a stream; returns the running count at the end."""
    work = run_folder(spark, "music_stream_distinct_users")
    distinct_users_stream(spark, table_path(folder, "song_plays"), f"{work}/sink", f"{work}/checkpoint")
    return distinct_users_so_far(spark, f"{work}/sink")


# ---------------------------------------------------------------- sales totals

ORDER_STATE = T.StructType([
    T.StructField("the_year", T.StringType()), T.StructField("order_number", T.StringType()),
    T.StructField("qty", T.DecimalType(38, 10)), T.StructField("amount", T.DecimalType(38, 10)),
])


def sales_totals_stream(spark: SparkSession, lines_source: str, dates: DataFrame, orders: DataFrame,
                        changelog: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        continuous: bool = False) -> StreamingQuery:
    """Join arriving order lines to the static headers and calendar; keep per-order sums.

    The state is one row per (year, order): exact sums of its usable quantities and
    amounts, so yearly sums and distinct order counts are exact however lines arrive.
    """
    lines = stream_files(spark, lines_source, SALES_LINE_SCHEMA, "parquet", max_files_per_trigger)
    # The static side is hash-partitioned by order number once and kept, so each micro-batch
    # shuffles only its own lines to meet it instead of re-reading and re-shuffling all headers.
    headers = sales.dated_orders(orders, dates).repartition("order_number").persist()
    joined = sales.parsed_lines(lines).join(headers, "order_number")
    per_order = joined.groupBy("the_year", "order_number").agg(
        F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))
    if continuous:
        return append_changelog(per_order, changelog, checkpoint, ["the_year", "order_number"], continuous=True)
    try:
        return append_changelog(per_order, changelog, checkpoint, ["the_year", "order_number"])
    finally:
        headers.unpersist()


def sales_totals_so_far(spark: SparkSession, changelog: str) -> DataFrame:
    state = read_changelog(spark, changelog, ["the_year", "order_number"], ORDER_STATE)
    return state.groupBy("the_year").agg(
        exact_double(F.sum("qty")).alias("sum_qty"),
        exact_double(F.sum("amount")).alias("sum_amount"),
        F.count(F.lit(1)).alias("order_count"),
    ).orderBy("the_year")


def run_sales_stream_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales totals from order lines streamed against static headers."""
    work = run_folder(spark, "sales_stream_yearly_totals")
    dates, orders, _ = sales.load(spark, folder)
    sales_totals_stream(spark, table_path(folder, sales.LINES), dates, orders, f"{work}/changelog",
                        f"{work}/checkpoint")
    return sales_totals_so_far(spark, f"{work}/changelog")


# ---------------------------------------------------------------- word counts

WORD_STATE = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])


def word_count_stream(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    lines = stream_files(spark, source, TEXT_LINE_SCHEMA, "parquet", max_files_per_trigger)
    counts = lines.select(F.explode(split_words("line")).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias("n"))
    return append_changelog(counts, changelog, checkpoint, ["word"], continuous=continuous)


def word_counts_so_far(spark: SparkSession, changelog: str) -> DataFrame:
    return read_changelog(spark, changelog, ["word"], WORD_STATE)


def run_word_count_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts kept by a stream; returns the latest count per word."""
    work = run_folder(spark, "word_count_stream")
    word_count_stream(spark, table_path(folder, "text_lines"), f"{work}/changelog", f"{work}/checkpoint")
    return word_counts_so_far(spark, f"{work}/changelog")


# ---------------------------------------------------------------- web log

TYPE_STATE = T.StructType([T.StructField("page_type", T.StringType()), T.StructField("n", T.LongType())])


def query_url_share_stream(spark: SparkSession, source: str, changelog: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, continuous: bool = False) -> StreamingQuery:
    visits = stream_files(spark, source, VISIT_SCHEMA, "parquet", max_files_per_trigger)
    counts = visits.where(weblog.has_query()).groupBy("page_type").agg(F.count(F.lit(1)).alias("n"))
    return append_changelog(counts, changelog, checkpoint, ["page_type"], continuous=continuous)


def query_url_share_so_far(spark: SparkSession, changelog: str) -> DataFrame:
    return share_of_total(read_changelog(spark, changelog, ["page_type"], TYPE_STATE))


def run_weblog_stream_query_url_share(spark: SparkSession, folder: str) -> DataFrame:
    """Query-URL share per page type kept by a stream; returns the final shares."""
    work = run_folder(spark, "weblog_stream_query_url_share")
    query_url_share_stream(spark, table_path(folder, weblog.TABLE), f"{work}/changelog", f"{work}/checkpoint")
    return query_url_share_so_far(spark, f"{work}/changelog")


HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("hour_end", T.TimestampType()),
    T.StructField("visits", T.LongType()),
])


def hourly_visits_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         late_allowance: str = "72 hours", max_files_per_trigger: int | None = None,
                         continuous: bool = False) -> StreamingQuery:
    """Visits per hour of visit time, each hour written once no more late rows are expected.

    The watermark trails the latest visit time seen by ``late_allowance`` (measured with the
    lateness profile); an hour is closed and appended when the watermark passes its end,
    and rows later than that are dropped by the watermark.
    """
    visits = stream_files(spark, source, VISIT_SCHEMA, "parquet", max_files_per_trigger)
    hourly = visits.withWatermark("visit_time", late_allowance) \
        .groupBy(F.window("visit_time", "1 hour").alias("hour")).agg(F.count(F.lit(1)).alias("visits"))
    rows = hourly.select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "visits")
    return append_files(rows, sink, checkpoint, continuous=continuous)


def late_allowance_from_history(spark: SparkSession, history: DataFrame, minimum_hours: int = 1) -> str:
    """How long to wait for late rows: the largest lateness seen in ``history`` (see
    :func:`quarry.plans.weblog.lateness_profile`), rounded up to whole hours."""
    worst = weblog.lateness_profile(history).first().max_lateness_s or 0
    hours = max(minimum_hours, -(-(worst + 1) // 3600))  # the profile drops parts of a second
    return f"{hours} hours"


def run_weblog_stream_hourly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the visit log into hourly counts, waiting as long as the log's own history says
    rows can be late."""
    work = run_folder(spark, "weblog_stream_hourly_visits")
    source = table_path(folder, weblog.TABLE)
    allowance = late_allowance_from_history(spark, spark.read.parquet(source))
    hourly_visits_stream(spark, source, f"{work}/sink", f"{work}/checkpoint", late_allowance=allowance)
    return spark.read.schema(HOURLY_SCHEMA).parquet(f"{work}/sink")
