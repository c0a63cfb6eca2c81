"""Web-visit log of a legal-advice site: page-type shares, keyword pages, top URLs,
deduplication, daily counts and arrival lateness.

``page_type`` is a numeric code held as text (``101003``); its first three characters are
the site section. The log holds repeated loads (identical rows sharing ``visit_id``) and
rows that arrive hours after they happened. One crawler produces a large share of all rows,
so per-visitor work relies on partial aggregation rather than on whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_date
from quarry.functions.rates import percent_half_up
from quarry.functions.text import prefix
from quarry.operators.aggregates import count_by, share_of_total
from quarry.operators.ranking import top_k
from quarry.operators.running import prior_running_max
from quarry.operators.sessions import sessionize
from quarry.plans.portable_sql import share
from quarry.session import run_folder
from quarry.sources.files import read_table, table_path

TABLE = "weblog_visits"
KEYWORD = "faguizt"


def has_query(url: str = "visiturl"):
    """The URL contains an ASCII question mark (a full-width one does not count)."""
    return F.col(url).contains("?")


def query_url_count(visits: DataFrame) -> DataFrame:
    return visits.agg(F.count_if(has_query()).alias("num"))


def query_url_share(visits: DataFrame) -> DataFrame:
    """Among visits with a query string: count and share per page type (null is a group)."""
    counts = count_by(visits.where(has_query()), "page_type")
    return share_of_total(counts)


def prefix_share(visits: DataFrame) -> DataFrame:
    """Count and share per section, the first three characters of the page type."""
    counts = count_by(visits.select(prefix("page_type").alias("prefix")), "prefix")
    return share_of_total(counts)


def keyword_counts(visits: DataFrame, keyword: str = KEYWORD, type_part: str = "199") -> DataFrame:
    """Visits per page type whose URL contains ``keyword`` and whose type contains ``type_part``."""
    rows = visits.where(F.col("visiturl").contains(keyword) & F.col("page_type").contains(type_part))
    return count_by(rows, "page_type")


def subtype_share(visits: DataFrame, section: str = "101") -> DataFrame:
    """Within one section, compared as text: count and share per page type."""
    rows = visits.where(F.col("page_type").startswith(section))
    return share_of_total(count_by(rows, "page_type"))


def page_type_profile(visits: DataFrame) -> DataFrame:
    """One row per page type: visits, share, distinct visitors, query and keyword visits."""
    per_type = visits.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if(has_query()).alias("query_visits"),
        F.count_if(F.col("visiturl").contains(KEYWORD)).alias("keyword_visits"),
    )
    # The total is the log's row count: a scan that reads no column data, instead of a second
    # pass of the per-type aggregate (whose distinct count makes it the expensive part).
    total = visits.agg(F.count(F.lit(1))).scalar()
    shared = share_of_total(per_type, "visits", "pct", total=total)
    return shared.select("page_type", "visits", "pct", "visitors", "query_visits", "keyword_visits")


def distinct_visitors_approx(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per page type: exact visits and a HyperLogLog++ estimate of distinct visitors."""
    return visits.groupBy("page_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors"),
    )


def top_urls(visits: DataFrame, k: int = 20) -> DataFrame:
    counts = count_by(visits.where(F.col("visiturl").isNotNull()), "visiturl", "visits")
    return top_k(counts, [F.col("visits").desc(), F.col("visiturl").asc()], k, "rank_no") \
        .select(F.col("rank_no").cast("int"), "visiturl", "visits")


def dedup(visits: DataFrame) -> DataFrame:
    """One row per visit id.

    Rows that share a visit id are repeated loads of one visit and identical in every
    column, so removing identical rows leaves one row per visit id. As a grouping on all
    columns this runs as a hash aggregate that drops copies in each partition before the
    shuffle; keeping the first row per visit id would need a sort-based aggregate instead.
    """
    return visits.distinct()


def daily_section_counts(visits: DataFrame) -> DataFrame:
    """Visits per (UTC day of visit_time, section); late rows land on the day they happened."""
    rows = visits.select(utc_date("visit_time").alias("visit_date"), prefix("page_type").alias("prefix"))
    return count_by(rows, ["visit_date", "prefix"])


def section_daily_share(visits: DataFrame) -> DataFrame:
    """Per (UTC day, section): visits and their share of that day's visits.

    The day totals come from a window partitioned by day over the grouped counts, which
    hold one row per section and day, so no task sees more than one day's sections.
    """
    counts = daily_section_counts(visits)
    day_total = F.sum("n").over(Window.partitionBy("visit_date"))
    return counts.withColumn("pct", percent_half_up(F.col("n"), day_total))


def visitor_sessions(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per visitor, sessions of visits split at gaps of more than ``gap_minutes``.

    Repeated loads of one visit count once. Skew-safe: the crawler's rows are combined into
    time buckets map-side before anything is ordered (see :func:`sessionize`).
    """
    sessions = sessionize(visits, "visitor_id", "visit_time", gap_minutes * 60, event_id="visit_id")
    return sessions.select("visitor_id", "session_no", "session_start", "session_end",
                           F.col("events").alias("visits"))


def section_flow(visits: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Steps between sections: how often a visit to one is followed by the same visitor's next visit to another.

    Two visits form a step if at most ``gap_minutes`` lie between them; ``pct`` is the share of the steps that leave
    ``from_prefix``. Visits are ordered within blocks of that many minutes, so a crawler's are spread over tasks.
    A step can only lead within a block or into the next one, where the last visit of the first meets the
    first of the second. Copies of a visit lie next to each other, and only the last of them is followed by another visit.
    """
    width = gap_minutes * 60 * 1_000_000
    rows = visits.select("visitor_id", "visit_id", prefix("page_type").alias("prefix"), F.unix_micros("visit_time").alias("at")) \
        .where("at is not null").withColumn("block", F.floor(F.col("at") / width))
    order = Window.partitionBy("visitor_id", "block").orderBy("at", "visit_id")
    here = rows.withColumn("next", F.lead(F.struct("visit_id", "prefix")).over(order)).withColumn(
        "first", F.lag("at").over(order).isNull())
    within = here.where(F.col("next.visit_id") != F.col("visit_id")).select(
        F.col("prefix").alias("from_prefix"), F.col("next.prefix").alias("to_prefix"))
    last = here.where(F.col("next").isNull()).select(
        "visitor_id", (F.col("block") + 1).alias("block"), F.col("prefix").alias("from_prefix"), F.col("at").alias("left"))
    first = here.where("first").select("visitor_id", "block", F.col("prefix").alias("to_prefix"), "at")
    across = last.join(first, ["visitor_id", "block"]).where(F.col("at") - F.col("left") <= width).select("from_prefix", "to_prefix")
    counts = count_by(within.unionAll(across), ["from_prefix", "to_prefix"])
    leaving = F.sum("n").over(Window.partitionBy("from_prefix"))
    return counts.withColumn("pct", percent_half_up(F.col("n"), leaving))


def visitor_peaks(visits: DataFrame, span_minutes: int = 60, spans_together: int = 4) -> DataFrame:
    """Per visitor: all visits, the most within ``span_minutes`` from any of them, and the earliest visit that starts such a span.

    Copies are combined before the first shuffle, so a visit loaded many times doesn't burden one task. Visits are then
    dealt out by visitor and stretches of ``spans_together`` spans. A span can end in the next stretch, so every stretch also
    gets the visits of the first span after it. Longer stretches repeat fewer visits; shorter ones spread a crawler over
    more tasks. A span's visits are the difference of two running counts, which takes one pass however many it holds.
    Visits without a time count among a visitor's visits only; they are spread by their ids.
    """
    width = span_minutes * 60 * 1_000_000
    length = width * spans_together
    into = F.pmod("at", F.lit(length))
    start = F.coalesce(F.col("at") - into, "visit_id")
    starts = F.when(into < width, F.array(start, start - length)).otherwise(F.array(start))
    distinct = visits.select("visitor_id", "visit_id", F.unix_micros("visit_time").alias("at")).distinct()
    placed = distinct.select("visitor_id", "at", F.explode(starts).alias("stretch")).repartition("visitor_id", "stretch")
    order = Window.partitionBy("visitor_id", "stretch").orderBy("at")
    until = lambda end: F.count("*").over(order.rangeBetween(Window.unboundedPreceding, end))
    spans = placed.withColumn("in_span", until(width - 1) - until(-1)).where(F.col("at").isNull() | (F.col("at") < F.col("stretch") + length))
    best = F.max(F.when(F.col("at").isNotNull(), F.struct("in_span", (-F.col("at")).alias("before"))))
    return spans.groupBy("visitor_id").agg(F.count("*").alias("visits"), best.alias("best")).select(
        "visitor_id", "visits", F.col("best.in_span").alias("peak_visits"), F.timestamp_micros(-F.col("best.before")).alias("peak_start"))


def lateness_profile(visits: DataFrame, block_size: int | None = None) -> DataFrame:
    """How late rows arrive relative to load order (ascending visit_id).

    A row's lateness is the latest visit_time among rows with a smaller visit_id minus its
    own visit_time (0 if negative). Copies share a visit_id and visit_time, so ids are
    reduced to one row with a multiplicity first; the running maximum is then computed in
    id blocks (see :func:`prior_running_max`), never in one task. The blocks are
    cut at quantiles of the raw log's ids unless a width is given.
    """
    ids = visits.groupBy("visit_id").agg(F.max("visit_time").alias("t"), F.count(F.lit(1)).alias("mult"))
    raw = visits.select("visit_id", F.unix_micros("visit_time").alias("us"))
    prior = prior_running_max(ids.withColumn("us", F.unix_micros("t")), "visit_id", "us", "prior_us",
                              block_size, block_source=raw)
    late_us = F.greatest(F.coalesce(F.col("prior_us") - F.col("us"), F.lit(0)), F.lit(0))
    rows = prior.select("mult", late_us.alias("late_us"))

    def late_over(seconds: int):
        return F.coalesce(F.sum(F.when(F.col("late_us") > seconds * 1_000_000, F.col("mult")).otherwise(0)),
                          F.lit(0))

    return rows.agg(
        F.coalesce(F.sum("mult"), F.lit(0)).cast("long").alias("n_rows"),
        late_over(60).cast("long").alias("n_late_1m"),
        late_over(3600).cast("long").alias("n_late_1h"),
        late_over(86400).cast("long").alias("n_late_1d"),
        F.coalesce(F.call_function("div", F.max("late_us"), F.lit(1_000_000)), F.lit(0)).cast("long")
        .alias("max_lateness_s"),
    )


def ingest_from_database(spark: SparkSession, url: str, table: str, user: str, password: str,
                         num_partitions: int, driver: str | None = None) -> DataFrame:
    """Load the visit log from a relational table in parallel ranges of visit_id.

    Every row is read, repeats included; ``page_type`` comes back as text whatever its stored
    type. Credentials are the caller's.
    """
    from quarry.schemas import VISIT_FIELDS
    from quarry.sources.jdbc import read_jdbc_ranges

    rows = read_jdbc_ranges(spark, url, table, user, password, "visit_id", num_partitions,
                            as_text=("page_type",), driver=driver)
    return rows.select(*VISIT_FIELDS)


# ---------------------------------------------------------------- runners

def _visits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def run_query_url_count(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose URL contains a question mark."""
    return query_url_count(_visits(spark, folder))


def run_query_url_share(spark: SparkSession, folder: str) -> DataFrame:
    """Among visits with a question mark in the URL: count and share per page type."""
    return query_url_share(_visits(spark, folder))


def run_prefix_share(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of visits per section (first three characters of the page type)."""
    return prefix_share(_visits(spark, folder))


def run_keyword_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per page type of regulation pages (URL has 'faguizt', type has '199')."""
    return keyword_counts(_visits(spark, folder))


def run_subtype_share(spark: SparkSession, folder: str) -> DataFrame:
    """Within section 101: count and share of visits per page type."""
    return subtype_share(_visits(spark, folder))


def run_page_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per page type: visits, share, distinct visitors, query-URL and keyword visits."""
    return page_type_profile(_visits(spark, folder))


def run_distinct_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per page type: visits and an estimate of distinct visitors."""
    return distinct_visitors_approx(_visits(spark, folder))


def run_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most visited URLs."""
    return top_urls(_visits(spark, folder))


def run_daily_section_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per (UTC day of the visit, section)."""
    return daily_section_counts(_visits(spark, folder))


def run_section_daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per (UTC day, section): visits and their share of the day's visits."""
    return section_daily_share(_visits(spark, folder))


def run_visitor_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: visits and the busiest hour, which tells crawlers from people."""
    return visitor_peaks(_visits(spark, folder))


def run_visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per visitor: sessions split at gaps of more than 30 minutes."""
    return visitor_sessions(_visits(spark, folder))


def run_section_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How often a visit in one section is followed by one in another within 30 minutes."""
    return section_flow(_visits(spark, folder))


def run_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late rows arrive relative to load order."""
    return lateness_profile(_visits(spark, folder))


def run_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the log and save it as a Parquet table; returns the saved table."""
    out = f"{run_folder(spark, 'weblog_dedup')}/visits"
    if out.startswith(table_path(folder, TABLE)):
        raise ValueError("refusing to overwrite the job's own input")
    dedup(_visits(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

QUERY_URL_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE contains(visiturl, '?')) AS BIGINT) AS num FROM weblog_visits
"""

QUERY_URL_SHARE_SQL = f"""
WITH c AS (SELECT page_type, CAST(count(*) AS BIGINT) AS n FROM weblog_visits
           WHERE contains(visiturl, '?') GROUP BY page_type)
SELECT page_type, n, {share('n', '(SELECT sum(n) FROM c)')} AS pct FROM c
"""

PREFIX_SHARE_SQL = f"""
WITH c AS (SELECT substring(page_type, 1, 3) AS prefix, CAST(count(*) AS BIGINT) AS n
           FROM weblog_visits GROUP BY 1)
SELECT prefix, n, {share('n', '(SELECT sum(n) FROM c)')} AS pct FROM c
"""

KEYWORD_COUNTS_SQL = """
SELECT page_type, CAST(count(*) AS BIGINT) AS n FROM weblog_visits
WHERE contains(visiturl, 'faguizt') AND contains(page_type, '199') GROUP BY page_type
"""

SUBTYPE_SHARE_SQL = f"""
WITH c AS (SELECT page_type, CAST(count(*) AS BIGINT) AS n FROM weblog_visits
           WHERE substring(page_type, 1, 3) = '101' GROUP BY page_type)
SELECT page_type, n, {share('n', '(SELECT sum(n) FROM c)')} AS pct FROM c
"""

PAGE_TYPE_PROFILE_SQL = f"""
WITH c AS (
  SELECT page_type, CAST(count(*) AS BIGINT) AS visits,
         CAST(count(DISTINCT visitor_id) AS BIGINT) AS visitors,
         CAST(count(*) FILTER (WHERE contains(visiturl, '?')) AS BIGINT) AS query_visits,
         CAST(count(*) FILTER (WHERE contains(visiturl, 'faguizt')) AS BIGINT) AS keyword_visits
  FROM weblog_visits GROUP BY page_type
)
SELECT page_type, visits, {share('visits', '(SELECT sum(visits) FROM c)')} AS pct, visitors,
       query_visits, keyword_visits
FROM c
"""

TOP_URLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY visits DESC, visiturl ASC) AS INTEGER) AS rank_no, visiturl, visits
FROM (SELECT visiturl, CAST(count(*) AS BIGINT) AS visits FROM weblog_visits
      WHERE visiturl IS NOT NULL GROUP BY visiturl) AS c
ORDER BY visits DESC, visiturl ASC LIMIT 20
"""

# Timestamps come back as UTC wall-clock values without a zone, as Spark returns them.
DEDUP_SQL = """
SELECT visit_id, visitor_id, client_ip, timezone('UTC', visit_time) AS visit_time, page_type, visiturl,
       page_title, referrer, user_agent
FROM (SELECT *, row_number() OVER (PARTITION BY visit_id) AS rn FROM weblog_visits) AS x WHERE rn = 1
"""

DAILY_SECTION_COUNTS_SQL = """
SELECT CAST(timezone('UTC', visit_time) AS DATE) AS visit_date, substring(page_type, 1, 3) AS prefix,
       CAST(count(*) AS BIGINT) AS n
FROM weblog_visits GROUP BY 1, 2
"""

LATENESS_PROFILE_SQL = """
WITH ids AS (SELECT visit_id, max(visit_time) AS t, count(*) AS mult FROM weblog_visits GROUP BY visit_id),
p AS (SELECT mult, greatest(coalesce(epoch_us(max(t) OVER (ORDER BY visit_id ROWS BETWEEN UNBOUNDED PRECEDING
                                                             AND 1 PRECEDING)) - epoch_us(t), 0), 0) AS late
      FROM ids)
SELECT CAST(coalesce(sum(mult), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(mult) FILTER (WHERE late > 60000000), 0) AS BIGINT) AS n_late_1m,
       CAST(coalesce(sum(mult) FILTER (WHERE late > 3600000000), 0) AS BIGINT) AS n_late_1h,
       CAST(coalesce(sum(mult) FILTER (WHERE late > 86400000000), 0) AS BIGINT) AS n_late_1d,
       CAST(coalesce(max(late) // 1000000, 0) AS BIGINT) AS max_lateness_s
FROM p
"""

SECTION_DAILY_SHARE_SQL = f"""
WITH c AS ({DAILY_SECTION_COUNTS_SQL})
SELECT visit_date, prefix, n, {share('n', 'sum(n) OVER (PARTITION BY visit_date)')} AS pct FROM c
"""

VISITOR_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT visit_id, visitor_id, visit_time FROM weblog_visits WHERE visit_time IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(visit_time) OVER w IS NULL
                       OR epoch_us(visit_time) - epoch_us(lag(visit_time) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS brk
      FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY visit_time, visit_id)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY visitor_id ORDER BY visit_time, visit_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT visitor_id, CAST(session_no AS INTEGER) AS session_no, timezone('UTC', min(visit_time)) AS session_start,
       timezone('UTC', max(visit_time)) AS session_end, CAST(count(*) AS BIGINT) AS visits
FROM s GROUP BY visitor_id, session_no
"""

SECTION_FLOW_SQL = f"""
WITH v AS (SELECT DISTINCT visitor_id, visit_id, visit_time, substring(page_type, 1, 3) AS p FROM weblog_visits),
s AS (SELECT p AS from_prefix, visit_time, row_number() OVER w AS k, lead(p) OVER w AS to_prefix, lead(visit_time) OVER w AS t
      FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY visit_time, visit_id)),
c AS (SELECT from_prefix, to_prefix, count(*) AS n FROM s
      WHERE t IS NOT NULL AND t <= visit_time + INTERVAL 30 MINUTE GROUP BY from_prefix, to_prefix)
SELECT from_prefix, to_prefix, CAST(n AS BIGINT) AS n, {share('n', 'sum(n) OVER (PARTITION BY from_prefix)')} AS pct FROM c
"""

VISITOR_PEAKS_SQL = """
WITH v AS (SELECT DISTINCT visit_id, visitor_id, visit_time FROM weblog_visits),
c AS (SELECT visitor_id, visit_time, count(*) OVER (PARTITION BY visitor_id ORDER BY visit_time
             RANGE BETWEEN CURRENT ROW AND INTERVAL 3599999999 MICROSECONDS FOLLOWING) AS n FROM v),
r AS (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY n DESC, visit_time) AS k,
             count(*) OVER (PARTITION BY visitor_id) AS visits FROM c)
SELECT visitor_id, visits, n AS peak_visits, visit_time AS peak_start FROM r WHERE k = 1
"""
