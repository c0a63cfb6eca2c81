"""Hotel listings: cleaning, staging and the reports derived from the cleaned copy.

The raw file has 24 text fields; a missing value is the exact text ``NULL``. Cleaning keeps
rows with at most two markers. Reports read the staged clean copy, drop rows whose needed
fields are markers or not numerals, and aggregate with native, map-side-combining
aggregates: a skewed province costs one partial row per partition, not a hot task.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numerals import decimal_numeral, exact_double, integer_numeral
from quarry.functions.text import is_marker, star_class
from quarry.operators.aggregates import count_by, ratio_of_sums
from quarry.operators.cleaning import drop_empty_keys, drop_sparse_rows, require_present
from quarry.operators.joins import broadcast_if_small
from quarry.operators.latest import latest_per_key
from quarry.operators.ranking import extremes, top_k
from quarry.operators.reuse import reuse
from quarry.plans.portable_sql import dec, integer, pct, pct_text, to_double
from quarry.schemas import HOTEL_FIELDS, HOTEL_SCHEMA
from quarry.session import run_folder, shared_root
from quarry.sources.files import read_header_csv, read_positional_csv, read_table, table_path
from quarry.sources.sinks import write_report_csv, write_staged_csv, write_text_lines
from quarry.sources.versions import newest_parts, versions

TABLE = "hotel_records"
MAX_MARKERS = 2


# ---------------------------------------------------------------- DataFrame-level steps

def clean(hotels: DataFrame) -> DataFrame:
    """Rows with at most two fields exactly ``NULL``, unchanged, repeats judged one by one."""
    return drop_sparse_rows(hotels, MAX_MARKERS, HOTEL_FIELDS)


def count_by_province(cleaned: DataFrame) -> DataFrame:
    """Rows per province (exact text); the ``NULL`` province is left out, empty is a key."""
    return count_by(require_present(cleaned, ["province"]), "province")


def star_distribution(cleaned: DataFrame) -> DataFrame:
    """Rows per recoded star class (five classes, unknown labels are '其他')."""
    return count_by(cleaned.select(star_class("star").alias("star_class")), "star_class")


def star_by_province(cleaned: DataFrame) -> DataFrame:
    """Rows per (province, star class); the ``NULL`` province is left out."""
    rows = require_present(cleaned, ["province"]).select("province", star_class("star").alias("star_class"))
    return count_by(rows, ["province", "star_class"])


def _numeric(df: DataFrame, measures: list[str], keys: list[str], parse=decimal_numeral) -> DataFrame:
    """Drop rows whose keys or measures are markers, or whose measures are not numerals."""
    present = require_present(df, keys + measures)
    parsed = present.select(*keys, *[parse(m).alias(m) for m in measures])
    return parsed.dropna(subset=measures)


def occupancy_rate(cleaned: DataFrame) -> DataFrame:
    """Per province: 100 x sum(stayed_nights) / sum(total_nights), number and percent text."""
    rows = _numeric(cleaned, ["stayed_nights", "total_nights"], ["province"])
    return ratio_of_sums(rows, "province", [F.col("stayed_nights")], [F.col("total_nights")])


def city_occupancy(cleaned: DataFrame) -> DataFrame:
    """Per (province, city): remaining rows and 100 x sum(stayed_nights) / sum(total_nights).

    Shows which cities pull a province's occupancy rate up or down.
    """
    rows = _numeric(cleaned, ["stayed_nights", "total_nights"], ["province", "city"])
    rates = ratio_of_sums(rows, ["province", "city"], [F.col("stayed_nights")], [F.col("total_nights")],
                          text_col=None, extra=[F.count(F.lit(1)).alias("n")])
    return rates.select("province", "city", "n", "rate_pct")


def occupancy_by_star(cleaned: DataFrame) -> DataFrame:
    """Per star class: remaining rows and 100 x sum(stayed_nights) / sum(total_nights)."""
    rows = _numeric(cleaned.withColumn("star_class", star_class("star")),
                    ["stayed_nights", "total_nights"], ["star_class"])
    rates = ratio_of_sums(rows, "star_class", [F.col("stayed_nights")], [F.col("total_nights")],
                          text_col=None, extra=[F.count(F.lit(1)).alias("n")])
    return rates.select("star_class", "n", "rate_pct")


def peer_benchmark(cleaned: DataFrame) -> DataFrame:
    """Per hotel, city and star class: its occupancy, and that of the other hotels there taken together.

    The others' sums are the whole group's without the hotel's own, so hotels are never compared pair by pair. Rates
    are not rounded; null without rooms or peers.
    """
    measures, group = ["stayed_nights", "total_nights"], ["city", "star_class"]
    rows = require_present(cleaned, ["city", *measures]).select(
        "hotel_id", "city", star_class("star").alias("star_class"), *[decimal_numeral(m).alias(m) for m in measures]).dropna(subset=measures)
    own = rows.groupBy("hotel_id", *group).agg(*[F.sum(m).alias(m) for m in measures])
    all_hotels = own.groupBy(*group).agg(F.count("*").alias("hotels"), *[F.sum(m).alias(f"all_{m}") for m in measures])
    stayed, total = (F.col(f"all_{m}") - F.col(m) for m in measures)
    rate = lambda part, whole: F.lit(100.0) * exact_double(part) / F.when(whole != 0, exact_double(whole))
    return own.join(broadcast_if_small(all_hotels, 500_000), group).select(
        "hotel_id", *group, rate(F.col("stayed_nights"), F.col("total_nights")).alias("rate_pct"),
        (F.col("hotels") - 1).alias("peers"), F.when(F.col("hotels") > 1, rate(stayed, total)).alias("peer_rate_pct"))


def direct_success_rate(cleaned: DataFrame) -> DataFrame:
    """Per city: 100 x (successes a + b) / (bases a + b), number and percent text."""
    measures = ["direct_success_a", "direct_success_b", "direct_base_a", "direct_base_b"]
    rows = _numeric(cleaned, measures, ["city"])
    return ratio_of_sums(rows, "city", [F.col("direct_success_a"), F.col("direct_success_b")],
                         [F.col("direct_base_a"), F.col("direct_base_b")])


def top_metric(cleaned: DataFrame) -> DataFrame:
    """The one row with the largest integer ``metric_21``; ties to the smallest province.

    Planned as a per-partition top-1 merged at the end, not a sort of all rows.
    """
    rows = _numeric(cleaned, ["metric_21"], ["province"], parse=integer_numeral)
    best = top_k(rows, [F.col("metric_21").desc(), F.col("province").asc()], 1)
    return best.select(
        "province", "metric_21",
        F.concat(F.lit("("), F.col("province"), F.lit(","), F.col("metric_21").cast("string"),
                 F.lit(")")).alias("line"),
    )


def province_counts_raw(hotels: DataFrame) -> DataFrame:
    """Rows per province over raw rows; empty provinces dropped, ``NULL`` kept as a key."""
    return count_by(drop_empty_keys(hotels.select("province"), "province"), "province")


def province_extremes(hotels: DataFrame, mode: str | None = None, folder: str | None = None) -> DataFrame:
    """Rarest and commonest province of the raw rows, as rows 'least' and 'most'.

    ``mode`` chooses how the per-province counts are reused (see :func:`reuse`); every
    mode gives the same answer.
    """
    counts = reuse(province_counts_raw(hotels), mode, folder)
    return extremes(counts, "province").select("extreme", "province", "n")


def null_marker_profile(hotels: DataFrame) -> DataFrame:
    """Per field: how many rows hold the exact ``NULL`` marker and how many are empty.

    One global aggregate computes all 48 counts in a single pass; the result row is then
    unpivoted to one row per field.
    """
    aggs = []
    for name in HOTEL_FIELDS:
        aggs.append(F.count_if(is_marker(name)).alias(f"m_{name}"))
        aggs.append(F.count_if(F.col(name) == "").alias(f"e_{name}"))
    counts = hotels.agg(*aggs)
    per_field = F.array(*[
        F.struct(F.lit(name).alias("field"), F.lit(i).alias("position"),
                 F.col(f"m_{name}").alias("n_marker"), F.col(f"e_{name}").alias("n_empty"))
        for i, name in enumerate(HOTEL_FIELDS)
    ])
    return counts.select(F.inline(per_field))


def metric_median_approx(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per province: exact row count and an approximate median of integer ``metric_21``.

    ``percentile_approx`` keeps a mergeable quantile sketch per group (bounded memory,
    combined map-side). With ``accuracy`` 10000 the rank error is at most n / 10000.
    """
    rows = _numeric(cleaned, ["metric_21"], ["province"], parse=integer_numeral)
    return rows.groupBy("province").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("metric_21", 0.5, accuracy).cast("long").alias("median_metric"),
    )


def latest_listing(hotels: DataFrame) -> DataFrame:
    """One row per hotel_id: the listing with the latest ``updated_on`` (marker oldest)."""
    recency = [(~is_marker("updated_on")).cast("int"), F.col("updated_on")]
    return latest_per_key(hotels, "hotel_id", recency)


RELISTED_BUCKETS = 1 << 18  # hash values for ids of hotels listed again; no more rows than that are broadcast


def listing_changes(hotels: DataFrame) -> DataFrame:
    """What changed each time a hotel was listed again: one row per field whose exact text differs from the version before.

    Rows of a hotel with one ``updated_on`` are one version, of which the smallest row counts. Versions follow each
    other by ``updated_on``, the marker first. Copies are combined before the shuffle, so a hotel is ordered
    over its versions, not over its rows. A hotel with one version has no changes: whole rows are shuffled only if their
    hotel has several versions, or shares its hash value with one that has.
    """
    version = ["hotel_id", "updated_on"]
    fields = [name for name in HOTEL_FIELDS if name not in version]
    updated = F.struct("updated_on")  # unlike the plain text, it also tells a null from other values
    relisted = hotels.groupBy("hotel_id").agg(F.min(updated).alias("first"), F.max(updated).alias("last")).where("first != last")
    bucket = F.pmod(F.hash("hotel_id"), F.lit(RELISTED_BUCKETS)).alias("bucket")
    candidates = hotels.select("*", bucket).join(F.broadcast(relisted.select(bucket).distinct()), "bucket", "left_semi")
    versions_of = candidates.groupBy(*version).agg(F.min(F.struct(*fields)).alias("new"))
    order = Window.partitionBy("hotel_id").orderBy(~is_marker("updated_on"), "updated_on")
    pairs = versions_of.withColumn("old", F.lag("new").over(order)).where(F.col("old").isNotNull() & (F.col("old") != F.col("new")))
    each = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"old.{name}").alias("old_value"), F.col(f"new.{name}").alias("new_value"))
                     for name in fields])
    return pairs.select(*version, F.inline(each)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------- staging and runners

def read_listing_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The raw listing file: comma-separated text with a header line, 24 fields by position.

    Quoted commas do not shift fields, ``NULL`` stays text, empty fields are empty strings and
    fields missing from a short line are null. ``multi_line=False`` lets Spark split large
    files across tasks when no quoted field holds a line break.
    """
    return read_positional_csv(spark, path, HOTEL_FIELDS, multi_line=multi_line)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged clean copy (delimited text with a header) back as 24 string columns."""
    return read_header_csv(spark, path, HOTEL_FIELDS)


def stage_clean(spark: SparkSession, hotels: DataFrame, staging: str, *inputs: str) -> Observation:
    """Clean and write the kept rows to ``staging``; returns the written row count metric."""
    obs = Observation("staged")
    write_staged_csv(clean(hotels).observe(obs, F.count(F.lit(1)).alias("rows")), staging, *inputs)
    return obs


def _staged_report(spark: SparkSession, folder: str, name: str, build, write) -> DataFrame:
    """Clean the raw table, stage it, build one report from the staged copy and write it."""
    work = run_folder(spark, name)
    source = table_path(folder, TABLE)
    stage_clean(spark, read_table(spark, folder, TABLE), f"{work}/clean", source)
    report = build(read_staged(spark, f"{work}/clean"))
    write(report, f"{work}/report", source)
    return report


def run_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the hotel table; returns the staged rows."""
    work = run_folder(spark, "hotel_clean")
    stage_clean(spark, read_table(spark, folder, TABLE), f"{work}/clean", table_path(folder, TABLE))
    return read_staged(spark, f"{work}/clean")


def run_count_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the listings, then count staged rows per province; writes the report."""
    return _staged_report(spark, folder, "hotel_count_by_province", count_by_province,
                          lambda df, path, src: write_report_csv(df, path, src))


def run_star_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the listings, then count staged rows per star class; writes the report."""
    return _staged_report(spark, folder, "hotel_star_distribution", star_distribution,
                          lambda df, path, src: write_report_csv(df, path, src))


def run_occupancy_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the listings, then the occupancy rate per province; writes the report."""
    return _staged_report(spark, folder, "hotel_occupancy_rate", occupancy_rate,
                          lambda df, path, src: write_report_csv(df.select("province", "rate_text"), path, src))


def run_peer_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each hotel's occupancy next to that of the other hotels of its city and star class."""
    return peer_benchmark(clean(read_table(spark, folder, TABLE)))


def run_direct_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the listings, then the direct-sales success rate per city; writes the report."""
    return _staged_report(spark, folder, "hotel_direct_success_rate", direct_success_rate,
                          lambda df, path, src: write_report_csv(df.select("city", "rate_text"), path, src))


def run_top_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stage the listings, then the listing with the largest field 21; writes '(province,n)'."""
    return _staged_report(spark, folder, "hotel_top_metric", top_metric,
                          lambda df, path, src: write_text_lines(df, "line", path, src, single_file=True))


def run_province_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Rarest and commonest province over the raw listings."""
    return province_extremes(read_table(spark, folder, TABLE))


def run_province_extremes_checkpointed(spark: SparkSession, folder: str) -> DataFrame:
    """Rarest and commonest province, the counts saved once to a checkpoint folder."""
    counts_folder = f"{run_folder(spark, 'hotel_province_extremes')}/province_counts"
    return province_extremes(read_table(spark, folder, TABLE), "checkpoint", counts_folder)


def run_null_marker_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per field of the raw listings: rows holding the NULL marker and empty rows."""
    return null_marker_profile(read_table(spark, folder, TABLE))


def run_star_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings per (province, star class)."""
    return star_by_province(clean(read_table(spark, folder, TABLE)))


def run_occupancy_by_star(spark: SparkSession, folder: str) -> DataFrame:
    """Per star class: cleaned rows and occupancy rate."""
    return occupancy_by_star(clean(read_table(spark, folder, TABLE)))


def run_city_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Per (province, city): cleaned rows and occupancy rate."""
    return city_occupancy(clean(read_table(spark, folder, TABLE)))


def run_metric_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per province: cleaned rows and an approximate median of field 21."""
    return metric_median_approx(clean(read_table(spark, folder, TABLE)))


def run_listing_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields changed, and how, each time a hotel was listed again."""
    return listing_changes(read_table(spark, folder, TABLE))


UPSERT_BUCKETS = 64  # parts of a listing table by hotel id; a table keeps the number it was made with


def upsert_latest(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge ``incoming`` listings into the table at ``table``, keyed by hotel_id, and return it.

    The table is cut into buckets by hotel id. Only buckets with new rows are read, merged with :func:`latest_listing`
    and written, as a further merge; the others stay where they are. Readers and later merges use a merge only once
    it is complete, so a write that breaks off leaves the table as it was. Re-running with the same input gives the same rows.
    """
    newest, complete = versions(spark, table, "merge")
    parts = newest_parts(spark, complete, "bucket")
    bucket = F.pmod(F.xxhash64("hotel_id"), F.lit(UPSERT_BUCKETS)).cast("int")
    rows = incoming.select(*HOTEL_FIELDS)
    touched = [str(r[0]) for r in rows.select(bucket).distinct().collect()]  # at most a row per bucket
    if before := [parts[b] for b in touched if b in parts]:
        rows = spark.read.schema(HOTEL_SCHEMA).parquet(*before).unionByName(rows)
    merged = latest_listing(rows).withColumn("bucket", bucket).hint("rebalance", "bucket")
    merged.write.partitionBy("bucket").parquet(f"{table}/merge-{newest + 1:06d}")
    parts |= newest_parts(spark, {0: f"{table}/merge-{newest + 1:06d}"}, "bucket")
    reader = spark.read.schema(HOTEL_SCHEMA)
    return reader.parquet(*parts.values()) if parts else spark.createDataFrame([], HOTEL_SCHEMA)


def run_latest_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the undated listings into a table keyed by hotel id, then merge the dated ones into it."""
    table = f"{run_folder(spark, 'hotel_latest_listing')}/table"
    hotels = read_table(spark, folder, TABLE)
    undated = F.coalesce(is_marker("updated_on"), F.lit(True)) | F.col("updated_on").isNull()
    upsert_latest(spark, hotels.where(undated), table)
    return upsert_latest(spark, hotels.where(~undated), table)


# Fields the five staged reports read.
REPORT_FIELDS = ["province", "city", "star", "total_nights", "stayed_nights", "direct_base_a", "direct_base_b",
                 "direct_success_a", "direct_success_b", "metric_21"]

STAGED_OUTPUTS = ["clean", "province_counts", "star_classes", "occupancy", "top_metric", "direct_success"]


def staged_reports(spark: SparkSession, source: str, output_root: str,
                   level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """End-to-end hotel job: clean once, stage, derive five reports from the staged copy.

    Writes six folders under ``output_root`` (each replaced on a rerun) and returns one row
    per folder with the number of data rows written. Row counts are observed while writing,
    so no folder is read twice. The staged text is parsed once: the ten fields the reports
    use are kept at storage ``level`` and released at the end; a lost block is re-read
    from the staged files. Once the kept copy is filled, the five report jobs are submitted
    together, so the cluster runs them side by side instead of one after another.
    """
    root = output_root.rstrip("/")
    hotels = spark.read.parquet(source)
    counts = {"clean": stage_clean(spark, hotels, f"{root}/clean", source)}
    staged = read_staged(spark, f"{root}/clean").select(*REPORT_FIELDS).persist(level)
    staged.count()
    reports = {
        "province_counts": (count_by_province(staged), None),
        "star_classes": (star_distribution(staged), None),
        "occupancy": (occupancy_rate(staged), ["province", "rate_text"]),
        "top_metric": (top_metric(staged), "line"),
        "direct_success": (direct_success_rate(staged), ["city", "rate_text"]),
    }

    def write(name: str) -> Observation:
        report, columns = reports[name]
        obs = Observation(name)
        observed = report.observe(obs, F.count(F.lit(1)).alias("rows"))
        if isinstance(columns, str):
            write_text_lines(observed, columns, f"{root}/{name}", source, single_file=True)
        else:
            write_report_csv(observed.select(*(columns or report.columns)), f"{root}/{name}", source)
        return obs

    try:
        with ThreadPoolExecutor(max_workers=len(reports)) as pool:
            counts.update(zip(reports, pool.map(write, reports)))
    finally:
        staged.unpersist()
    rows = [(name, int(counts[name].get["rows"])) for name in STAGED_OUTPUTS]
    return spark.createDataFrame(rows, "output string, rows bigint")


def run_staged_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The whole hotel job: clean, stage and write the five reports; rows written per folder."""
    return staged_reports(spark, table_path(folder, TABLE), run_folder(spark, "hotel_staged_reports"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MARKERS = " + ".join(f"CAST({c} IS NOT DISTINCT FROM 'NULL' AS INTEGER)" for c in HOTEL_FIELDS)
_CLEAN = f"(SELECT * FROM hotel_records WHERE {_MARKERS} <= 2)"
_STAR = ("CASE star WHEN '五星级/豪华' THEN '五星级' WHEN '四星级/高档' THEN '四星级' "
         "WHEN '三星级/舒适' THEN '三星级' WHEN '二星及其他' THEN '二星级' ELSE '其他' END")


def _present(*cols: str) -> str:
    return " AND ".join(f"{c} IS DISTINCT FROM 'NULL'" for c in cols)


CLEAN_SQL = f"SELECT * FROM {_CLEAN} AS c"

PROVINCE_COUNTS_SQL = f"""
SELECT province, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} AS c
WHERE {_present('province')} GROUP BY province
"""

STAR_DISTRIBUTION_SQL = f"""
SELECT {_STAR} AS star_class, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} AS c GROUP BY 1
"""

STAR_BY_PROVINCE_SQL = f"""
SELECT province, {_STAR} AS star_class, CAST(count(*) AS BIGINT) AS n FROM {_CLEAN} AS c
WHERE {_present('province')} GROUP BY 1, 2
"""

OCCUPANCY_RATE_SQL = f"""
WITH r AS (
  SELECT province, {dec('stayed_nights')} AS s, {dec('total_nights')} AS t FROM {_CLEAN} AS c
  WHERE {_present('province', 'stayed_nights', 'total_nights')}
)
SELECT province, {pct('sum(s)', 'sum(t)')} AS rate_pct, {pct_text('sum(s)', 'sum(t)')} AS rate_text
FROM r WHERE s IS NOT NULL AND t IS NOT NULL GROUP BY province
"""

OCCUPANCY_BY_STAR_SQL = f"""
WITH r AS (
  SELECT {_STAR} AS star_class, {dec('stayed_nights')} AS s, {dec('total_nights')} AS t
  FROM {_CLEAN} AS c WHERE {_present('stayed_nights', 'total_nights')}
)
SELECT star_class, CAST(count(*) AS BIGINT) AS n, {pct('sum(s)', 'sum(t)')} AS rate_pct
FROM r WHERE s IS NOT NULL AND t IS NOT NULL GROUP BY star_class
"""

PEER_BENCHMARK_SQL = f"""
WITH r AS (
  SELECT hotel_id, city, {_STAR} AS star_class, {dec('stayed_nights')} AS s, {dec('total_nights')} AS t
  FROM {_CLEAN} AS c WHERE {_present('city', 'stayed_nights', 'total_nights')}
),
h AS (SELECT hotel_id, city, star_class, sum(s) AS s, sum(t) AS t FROM r WHERE s IS NOT NULL AND t IS NOT NULL
      GROUP BY hotel_id, city, star_class),
p AS (SELECT a.hotel_id, a.city, a.star_class, count(*) AS n, sum(b.s) AS s, sum(b.t) AS t
      FROM h AS a JOIN h AS b ON a.city = b.city AND a.star_class = b.star_class AND a.hotel_id <> b.hotel_id
      GROUP BY a.hotel_id, a.city, a.star_class)
SELECT h.hotel_id, h.city, h.star_class,
       CASE WHEN h.t <> 0 THEN 100.0 * {to_double('h.s')} / {to_double('h.t')} END AS rate_pct,
       CAST(coalesce(p.n, 0) AS BIGINT) AS peers,
       CASE WHEN p.t <> 0 THEN 100.0 * {to_double('p.s')} / {to_double('p.t')} END AS peer_rate_pct
FROM h LEFT JOIN p ON h.hotel_id = p.hotel_id AND h.city = p.city AND h.star_class = p.star_class
"""

DIRECT_SUCCESS_RATE_SQL = f"""
WITH r AS (
  SELECT city, {dec('direct_success_a')} AS sa, {dec('direct_success_b')} AS sb,
         {dec('direct_base_a')} AS ba, {dec('direct_base_b')} AS bb
  FROM {_CLEAN} AS c
  WHERE {_present('city', 'direct_success_a', 'direct_success_b', 'direct_base_a', 'direct_base_b')}
)
SELECT city, {pct('sum(sa) + sum(sb)', 'sum(ba) + sum(bb)')} AS rate_pct,
       {pct_text('sum(sa) + sum(sb)', 'sum(ba) + sum(bb)')} AS rate_text
FROM r WHERE sa IS NOT NULL AND sb IS NOT NULL AND ba IS NOT NULL AND bb IS NOT NULL
GROUP BY city
"""

TOP_METRIC_SQL = f"""
WITH r AS (
  SELECT province, {integer('metric_21')} AS metric_21 FROM {_CLEAN} AS c
  WHERE {_present('province', 'metric_21')}
)
SELECT province, metric_21, '(' || province || ',' || CAST(metric_21 AS VARCHAR) || ')' AS line
FROM r WHERE metric_21 IS NOT NULL ORDER BY metric_21 DESC, province ASC LIMIT 1
"""

PROVINCE_EXTREMES_SQL = """
WITH c AS (SELECT province, CAST(count(*) AS BIGINT) AS n FROM hotel_records
           WHERE length(province) > 0 GROUP BY province)
(SELECT 'least' AS extreme, province, n FROM c ORDER BY n ASC, province ASC LIMIT 1)
UNION ALL
(SELECT 'most' AS extreme, province, n FROM c ORDER BY n DESC, province ASC LIMIT 1)
"""

NULL_MARKER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, CAST({i} AS INTEGER) AS position, "
    f"CAST(count(*) FILTER (WHERE {c} = 'NULL') AS BIGINT) AS n_marker, "
    f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT) AS n_empty FROM hotel_records"
    for i, c in enumerate(HOTEL_FIELDS)
)

_LATEST_ORDER = ", ".join([f"CAST({_present('updated_on')} AS INTEGER) DESC", "updated_on DESC"]
                          + [f"{c} DESC" for c in HOTEL_FIELDS if c != "hotel_id"])
LATEST_LISTING_SQL = f"""
SELECT {', '.join(HOTEL_FIELDS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY {_LATEST_ORDER}) AS rn FROM hotel_records
) AS ranked WHERE rn = 1
"""

STAGED_REPORTS_SQL = f"""
SELECT 'clean' AS output, CAST(count(*) AS BIGINT) AS rows FROM {_CLEAN} AS c
UNION ALL SELECT 'province_counts', CAST(count(*) AS BIGINT) FROM ({PROVINCE_COUNTS_SQL}) AS x
UNION ALL SELECT 'star_classes', CAST(count(*) AS BIGINT) FROM ({STAR_DISTRIBUTION_SQL}) AS x
UNION ALL SELECT 'occupancy', CAST(count(*) AS BIGINT) FROM ({OCCUPANCY_RATE_SQL}) AS x
UNION ALL SELECT 'top_metric', CAST(count(*) AS BIGINT) FROM ({TOP_METRIC_SQL}) AS x
UNION ALL SELECT 'direct_success', CAST(count(*) AS BIGINT) FROM ({DIRECT_SUCCESS_RATE_SQL}) AS x
"""

RAW_ROWS_SQL = "SELECT * FROM hotel_records"

CITY_OCCUPANCY_SQL = f"""
WITH r AS (
  SELECT province, city, {dec('stayed_nights')} AS s, {dec('total_nights')} AS t FROM {_CLEAN} AS c
  WHERE {_present('province', 'city', 'stayed_nights', 'total_nights')}
)
SELECT province, city, CAST(count(*) AS BIGINT) AS n, {pct('sum(s)', 'sum(t)')} AS rate_pct
FROM r WHERE s IS NOT NULL AND t IS NOT NULL GROUP BY province, city
"""

_COMPARED = [name for name in HOTEL_FIELDS if name not in ("hotel_id", "updated_on")]
LISTING_CHANGES_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY hotel_id, updated_on ORDER BY {', '.join(f'{c} NULLS FIRST' for c in _COMPARED)}) AS k
           FROM hotel_records),
o AS (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY updated_on <> 'NULL' NULLS FIRST, updated_on) AS at FROM v WHERE k = 1)
{' UNION ALL '.join(f"""
SELECT b.hotel_id, b.updated_on, '{c}' AS field, a.{c} AS old_value, b.{c} AS new_value
FROM o AS a JOIN o AS b ON a.hotel_id = b.hotel_id AND b.at = a.at + 1 AND a.{c} IS DISTINCT FROM b.{c}""" for c in _COMPARED)}
"""
