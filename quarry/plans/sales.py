"""Sales orders: yearly, monthly and per-store totals, largest lines and orders, top items.

Inputs are three text tables: the calendar (``sales_dates``), order headers
(``sales_orders``) and order lines (``sales_order_lines``). A line joins every header with
its order number whose date is in the calendar; lines without such a header drop, and
repeated headers or lines multiply. Quantities and amounts are used only when they are
decimal numerals, summed as exact decimals.

Plan shape: the calendar is a fixed-size dimension (one row per day); after a row-count
check it is broadcast into the header scan. Order lines, the big side, are first combined per
order (sum, max) wherever the report allows; that partial aggregate is already hash
partitioned by order number, so the join with the headers reuses it and ships about one row
per order instead of one per line. Skewed keys, such as a header repeated very often, are
split by adaptive execution; :func:`save_bucketed` removes the join's shuffles for repeated runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numerals import DECIMAL_NUMERAL, decimal_numeral, exact_double, is_decimal_numeral, short_decimal
from quarry.functions.rates import percent_half_up
from quarry.operators.joins import broadcast_if_small
from quarry.operators.ranking import rows_at_group_top
from quarry.operators.reuse import reuse
from quarry.plans.portable_sql import DECIMAL_NUMERAL as DECIMAL_NUMERAL_PORTABLE
from quarry.plans.portable_sql import dec, pct, to_double
from quarry.schemas import SALES_DATE_FIELDS, SALES_LINE_FIELDS, SALES_ORDER_FIELDS
from quarry.session import run_folder
from quarry.sources.files import read_header_csv, read_table
from quarry.sources.sinks import ensure_not_input, write_staged_csv

DATES, ORDERS, LINES = "sales_dates", "sales_orders", "sales_order_lines"

# Yearly totals in SQL over the three inputs registered as views. Lines are summed per
# order before the join, so one row per order crosses the shuffle; each copy of a header
# then adds the order's sums once more, as joining every line to every copy would.
YEARLY_TOTALS_SQL = """
WITH dated AS (
  SELECT o.order_number, d.the_year
  FROM sales_orders o JOIN sales_dates d ON o.date_id = d.date_id
),
per_order AS (
  SELECT order_number,
         sum(try_cast(regexp_extract(qty, :numeral, 1) AS DECIMAL(38, 10))) AS qty,
         sum(try_cast(regexp_extract(amount, :numeral, 1) AS DECIMAL(38, 10))) AS amount
  FROM sales_order_lines
  GROUP BY order_number
)
SELECT d.the_year,
       CAST(CAST(sum(p.qty) AS STRING) AS DOUBLE) AS sum_qty,
       CAST(CAST(sum(p.amount) AS STRING) AS DOUBLE) AS sum_amount,
       count(DISTINCT p.order_number) AS order_count
FROM per_order p JOIN dated d ON p.order_number = d.order_number
GROUP BY d.the_year
ORDER BY d.the_year
"""


def register_views(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> None:
    dates.createOrReplaceTempView(DATES)
    orders.createOrReplaceTempView(ORDERS)
    lines.createOrReplaceTempView(LINES)


def yearly_totals(spark: SparkSession, dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per year: total quantity, exact total amount and distinct orders, in SQL over views."""
    register_views(dates, orders, lines)
    return spark.sql(YEARLY_TOTALS_SQL, args={"numeral": DECIMAL_NUMERAL})


# A calendar has one row per day: 100,000 rows cover more than 270 years.
CALENDAR_MAX_ROWS = 100_000
# Calendar fields the reports group by (weekday only where the calendar has it).
DATE_FIELDS = ["the_year", "year_month", "weekday"]


def dated_orders(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Header rows whose date is in the calendar, with the date's year and month.

    The calendar is broadcast after a check that it is calendar-sized, so the headers keep
    their own partitioning (e.g. buckets by order number) into the join with the lines.
    """
    date_fields = [c for c in DATE_FIELDS if c in dates.columns]
    calendar = broadcast_if_small(dates.select("date_id", *date_fields), CALENDAR_MAX_ROWS)
    return orders.join(calendar, "date_id").select("order_number", "location_id", *date_fields)


def parsed_lines(lines: DataFrame) -> DataFrame:
    return lines.select("order_number", "item_id", decimal_numeral("qty").alias("qty"),
                        decimal_numeral("amount").alias("amount"))


def joined_lines(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (line, matching dated header) with parsed quantity and amount."""
    return parsed_lines(lines).join(dated_orders(orders, dates), "order_number")


def per_order(lines: DataFrame) -> DataFrame:
    """Lines combined per order: sums and maximum of the usable values."""
    return parsed_lines(lines).groupBy("order_number").agg(
        F.sum("qty").alias("qty"), F.sum("amount").alias("amount"), F.max("amount").alias("max_amount"),
    )


def _orders_joined(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per-order sums joined to every dated header; each copy of a header repeats the sums."""
    return per_order(lines).join(dated_orders(orders, dates), "order_number")


def totals_by(dates: DataFrame, orders: DataFrame, lines: DataFrame, keys: list[str],
              with_qty: bool = True) -> DataFrame:
    """Totals of joined lines per ``keys`` (year, month, store ...), from per-order sums."""
    aggs = []
    if with_qty:
        aggs.append(exact_double(F.sum("qty")).alias("sum_qty"))
    aggs += [exact_double(F.sum("amount")).alias("sum_amount"),
             F.count_distinct("order_number").alias("order_count")]
    return _orders_joined(dates, orders, lines).groupBy(*keys).agg(*aggs)


def yearly_totals_frames(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """DataFrame form of :func:`yearly_totals`, ascending by year."""
    return totals_by(dates, orders, lines, ["the_year"]).orderBy("the_year")


def yearly_growth(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per year: total amount, the previous year's total and the change in percent.

    The previous year is the preceding year present in the data. The window runs over the
    yearly totals, one row per calendar year, so it stays small however large the input.
    """
    totals = _orders_joined(dates, orders, lines).groupBy("the_year").agg(F.sum("amount").alias("total"))
    prev = F.lag("total").over(Window.orderBy("the_year"))
    with_prev = totals.withColumn("prev", prev)
    return with_prev.select(
        "the_year",
        exact_double("total").alias("sum_amount"),
        exact_double("prev").alias("prev_amount"),
        percent_half_up(F.col("total") - F.col("prev"), F.col("prev")).alias("growth_pct"),
    ).orderBy("the_year")


def monthly_totals(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    return totals_by(dates, orders, lines, ["year_month"]).orderBy("year_month")


def weekday_totals(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per weekday of the order date (1 = Monday): exact total amount and distinct orders."""
    return totals_by(dates, orders, lines, ["weekday"], with_qty=False) \
        .select("weekday", "sum_amount", "order_count").orderBy("weekday")


def location_yearly_totals(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    return totals_by(dates, orders, lines, ["location_id", "the_year"], with_qty=False) \
        .select("location_id", "the_year", "sum_amount", "order_count")


def yearly_max_line(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Largest single line amount per year (null when a year has no usable amount)."""
    return _orders_joined(dates, orders, lines).groupBy("the_year") \
        .agg(exact_double(F.max("max_amount")).alias("max_amount")).orderBy("the_year")


def yearly_max_order(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Largest order per year, an order being the exact sum of its joined lines."""
    orders_sum = _orders_joined(dates, orders, lines).groupBy("the_year", "order_number") \
        .agg(F.sum("amount").alias("order_amount")).where(F.col("order_amount").isNotNull())
    return orders_sum.groupBy("the_year").agg(exact_double(F.max("order_amount")).alias("max_order_amount")) \
        .orderBy("the_year")


def top_line_item(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Item of every joined line at its year's largest amount; ties and repeats kept.

    A line at its year's maximum is also at its order's maximum, so lines are first cut to
    each order's top amount (ties kept). That window needs the lines partitioned and sorted
    by order number, which is what the join with the headers needs too, so it costs no extra
    shuffle and the join sees about one line per order.
    """
    usable = parsed_lines(lines).where(F.col("amount").isNotNull())
    order_tops = rows_at_group_top(usable, "order_number", [F.col("amount").desc()], 1)
    rows = order_tops.join(dated_orders(orders, dates), "order_number")
    top = rows_at_group_top(rows, "the_year", [F.col("amount").desc()], 1)
    return top.select("the_year", "item_id").orderBy("the_year")


def item_totals(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact total amount per (year, item); items without usable amounts are skipped.

    Every copy of a header repeats the order's lines.
    """
    joined = parsed_lines(lines).join(dated_orders(orders, dates), "order_number")
    return joined.groupBy("the_year", "item_id").agg(F.sum("amount").alias("total")) \
        .where(F.col("total").isNotNull())


def best_selling_item(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    top = rows_at_group_top(item_totals(dates, orders, lines), "the_year", [F.col("total").desc()], 1)
    return top.select("the_year", "item_id", exact_double("total").alias("total_amount")) \
        .orderBy("the_year", "item_id")


def yearly_top_items(dates: DataFrame, orders: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    top = rows_at_group_top(item_totals(dates, orders, lines), "the_year", [F.col("total").desc()], k,
                            rank_col="rank_no")
    return top.select("the_year", F.col("rank_no").cast("int"), "item_id",
                      exact_double("total").alias("total_amount"))


def amount_quantiles_approx(dates: DataFrame, orders: DataFrame, lines: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Per year: exact line count, approximate median and 90th percentile of line amounts."""
    rows = joined_lines(dates, orders, lines).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return rows.groupBy("the_year").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q")).select(
        "the_year", "n_lines", exact_double(F.col("_q")[0]).alias("p50"),
        exact_double(F.col("_q")[1]).alias("p90"),
    )


BASKET_CELL = 500  # items of one basket paired with one another at once


def basket_rules(lines: DataFrame, per_thousand: int = 1) -> DataFrame:
    """Items bought together: both directions of every pair in at least ``per_thousand`` of a thousand baskets.

    A basket is the distinct items of an order. ``confidence`` is the share of the baskets with ``item_id`` that
    hold ``with_item_id`` too; ``lift`` compares it with that item's share of all baskets. A pair can't be more
    frequent than its items, so rare items go before any are paired. A large basket is cut into cells, and each pair
    of cells is paired in a group of its own, so its pairs, the square of its items, are spread over tasks.
    """
    folder = run_folder(lines.sparkSession, "baskets")
    baskets = reuse(lines.select("order_number", "item_id").distinct(), "checkpoint", folder)
    total = baskets.select("order_number").distinct().count()
    held = baskets.where("item_id is not null").groupBy("item_id").agg(F.count("*").alias("held")).where(
        F.col("held") * 1000 >= total * per_thousand)  # at most a thousand times the items of an average basket
    items = broadcast_if_small(held, 1_000_000)
    size = F.count("*").over(Window.partitionBy("order_number"))
    cells = baskets.join(items.select("item_id"), "item_id").withColumn("cells", F.ceil(size / BASKET_CELL).cast("int")).select(
        "order_number", "item_id", F.pmod(F.xxhash64("item_id"), F.col("cells")).cast("int").alias("cell"),
        F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"))
    partners = cells.select("order_number", F.col("item_id").alias("with_item_id"), F.col("other").alias("cell"), F.col("cell").alias("other"))
    pairs = cells.join(partners, ["order_number", "cell", "other"]).where("item_id < with_item_id").groupBy(
        "item_id", "with_item_id").agg(F.count("*").alias("n_orders")).where(F.col("n_orders") * 1000 >= total * per_thousand)
    other_way = F.struct(F.col("with_item_id").alias("item_id"), F.col("item_id").alias("with_item_id"))
    both = F.inline(F.array(F.struct("item_id", "with_item_id"), other_way))
    partner_held = items.select(F.col("item_id").alias("with_item_id"), F.col("held").alias("with_held"))
    return pairs.select("n_orders", both.alias("item_id", "with_item_id")).join(items, "item_id").join(partner_held, "with_item_id").select(
        "item_id", "with_item_id", "n_orders", (F.col("n_orders") / F.col("held")).alias("confidence"),
        (F.col("n_orders") / F.col("held") * total / F.col("with_held")).alias("lift"))


REASONS = ["ok", "no_order", "no_date", "bad_amount"]


def classify_lines(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with one reason: no_order, no_date, bad_amount or ok.

    Headers are reduced to one row per order number (does any copy have a calendar date?)
    before the join, so each line keeps its own multiplicity of one.
    """
    calendar = broadcast_if_small(dates.select("date_id").distinct().withColumn("_dated", F.lit(True)),
                                  CALENDAR_MAX_ROWS)
    status = orders.select("order_number", "date_id").join(calendar, "date_id", "left") \
        .groupBy("order_number").agg(F.max(F.coalesce("_dated", F.lit(False))).alias("_has_date"))
    joined = lines.join(status, "order_number", "left")
    reason = (F.when(F.col("_has_date").isNull(), "no_order")
              .when(~F.col("_has_date"), "no_date")
              .when(~F.coalesce(is_decimal_numeral("amount"), F.lit(False)), "bad_amount")
              .otherwise("ok"))
    return joined.withColumn("reason", reason).drop("_has_date")


def join_coverage(spark: SparkSession, dates: DataFrame, orders: DataFrame, lines: DataFrame,
                  quarantine: str, *inputs: str) -> DataFrame:
    """Count lines per reason (always four rows) and write the lost ones to ``quarantine``
    as delimited text with a header, each with its reason.

    One pass: the reason counts are observed while the quarantined lines are written.
    """
    obs = Observation("join_coverage")
    classified = classify_lines(dates, orders, lines)
    observed = classified.observe(obs, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS])
    write_staged_csv(observed.where(F.col("reason") != "ok"), quarantine, *inputs)
    counts = obs.get
    return spark.createDataFrame([(r, int(counts[r])) for r in REASONS], "reason string, n_lines bigint")


FACT_FIGURES = ["qty", "price", "amount"]


def place_lines(dates: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct line once, with its order's ``date_id`` and ``location_id``, or the ``reason`` why it has none.

    Headers are reduced to one row per order: of several with a calendar date, the one with the smallest date_id text counts.
    """
    calendar = broadcast_if_small(dates.select("date_id").distinct().withColumn("dated", F.lit(True)), CALENDAR_MAX_ROWS)
    headers = orders.join(calendar, "date_id", "left").groupBy("order_number").agg(
        F.lit(True).alias("known"), F.min(F.when(F.col("dated"), F.struct("date_id", "location_id"))).alias("header"))
    reason = F.when(F.col("known").isNull(), "no_order").when(F.col("header").isNull(), "no_date")
    return lines.select(*SALES_LINE_FIELDS).distinct().join(headers, "order_number", "left").select(
        *SALES_LINE_FIELDS, "header.date_id", "header.location_id", reason.alias("reason"))


def save_fact_table(spark: SparkSession, dates: DataFrame, orders: DataFrame, lines: DataFrame, output: str, *inputs: str) -> DataFrame:
    """Save every order line once, with its date, store and exact figures, and return the saved table.

    ``output``/facts holds the lines whose order has a date of the calendar, ``output``/quarantine the others, unchanged
    and with the reason; both replace those of an earlier run. A figure that is no decimal numeral, or that
    four decimals and sixteen integer digits can't hold exactly, is null.
    """
    facts, quarantine = f"{output.rstrip('/')}/facts", f"{output.rstrip('/')}/quarantine"
    ensure_not_input(output, *inputs)
    placed = reuse(place_lines(dates, orders, lines), "checkpoint", run_folder(spark, "sales_fact_table"))
    day = F.regexp_extract("date_id", r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$", 1).try_cast("date").alias("order_date")
    placed.where("reason is null").select(
        "order_number", "row_num", "item_id", "location_id", day, *[short_decimal(name).alias(name) for name in FACT_FIGURES],
    ).write.mode("overwrite").parquet(facts)
    placed.where("reason is not null").select(*SALES_LINE_FIELDS, "reason").write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(facts)


def save_bucketed(dates: DataFrame, orders: DataFrame, lines: DataFrame, database: str,
                  buckets: int) -> None:
    """Save the inputs as catalog tables of ``database``, headers and lines bucketed by
    order number into the same number of ``buckets``.

    Reports that run again and again over the same sales data then join headers and lines
    bucket by bucket: neither side is shuffled, and the per-order sums need no shuffle
    either. The calendar stays a plain table; it is broadcast.
    """
    dates.write.mode("overwrite").format("parquet").saveAsTable(f"{database}.{DATES}")
    for df, name in ((orders, ORDERS), (lines, LINES)):
        (df.write.mode("overwrite").format("parquet").bucketBy(buckets, "order_number")
         .sortBy("order_number").saveAsTable(f"{database}.{name}"))


def load_bucketed(spark: SparkSession, database: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs saved by :func:`save_bucketed`."""
    return tuple(spark.table(f"{database}.{name}") for name in (DATES, ORDERS, LINES))


# ---------------------------------------------------------------- runners

def load(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, folder, DATES), read_table(spark, folder, ORDERS), read_table(spark, folder, LINES)


def load_csv(spark: SparkSession, dates_path: str, orders_path: str, lines_path: str, multi_line: bool = True):
    """The three inputs as delimited text with header lines, every column a string, found by its name.

    Without line breaks in quoted fields, ``multi_line=False`` lets large files be read by many tasks.
    """
    return tuple(read_header_csv(spark, path, names, multi_line) for path, names in (
        (dates_path, SALES_DATE_FIELDS), (orders_path, SALES_ORDER_FIELDS), (lines_path, SALES_LINE_FIELDS)))


# Folder names of the reports written by :func:`text_reports`.
TEXT_REPORTS = {"yearly_totals": yearly_totals_frames, "yearly_max_line": yearly_max_line, "top_line_item": top_line_item}


def text_reports(spark: SparkSession, dates_path: str, orders_path: str, lines_path: str, output: str,
                 multi_line: bool = True) -> DataFrame:
    """Write the three yearly reports from raw delimited files to folders below ``output``, replacing earlier ones.

    Returns the written reports, read back, as one row per year. The files are parsed once: the columns that the
    reports use are kept as a table in the run's own folder.
    """
    inputs = (dates_path, orders_path, lines_path)
    folders = {name: f"{output.rstrip('/')}/{name}" for name in TEXT_REPORTS}
    for folder in folders.values():
        ensure_not_input(folder, *inputs)
    dates, orders, lines = load_csv(spark, *inputs, multi_line)
    lines = reuse(lines.select("order_number", "item_id", "qty", "amount"), "checkpoint", run_folder(spark, "sales_text_reports"))
    for name, report in TEXT_REPORTS.items():
        write_staged_csv(report(dates, orders, lines), folders[name], *inputs)
    totals = read_header_csv(spark, folders["yearly_totals"], ["the_year", "sum_qty", "sum_amount", "order_count"])
    largest = read_header_csv(spark, folders["yearly_max_line"], ["the_year", "max_amount"])
    top = read_header_csv(spark, folders["top_line_item"], ["the_year", "item_id"]).groupBy("the_year").agg(F.count("*").alias("top_lines"))
    number = lambda name: F.col(name).cast("double").alias(name)
    return totals.join(largest, "the_year", "left").join(top, "the_year", "left").select(
        "the_year", number("sum_qty"), number("sum_amount"), F.col("order_count").cast("long"), number("max_amount"),
        F.coalesce("top_lines", F.lit(0)).cast("long").alias("top_lines"))


def run_text_reports(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The three yearly reports from ``sales_dates.txt``, ``sales_orders.txt`` and ``sales_order_lines.txt`` of a folder."""
    return text_reports(spark, *[f"{folder.rstrip('/')}/{name}.txt" for name in (DATES, ORDERS, LINES)], output)


def run_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line once with its date, store and exact figures, saved next to a quarantine of the lines without them."""
    from quarry.sources.files import table_path

    return save_fact_table(spark, *load(spark, folder), run_folder(spark, "sales_facts"), *[table_path(folder, t) for t in (DATES, ORDERS, LINES)])


def run_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Items bought together in at least one basket of a thousand, with confidence and lift."""
    return basket_rules(read_table(spark, folder, LINES))


def run_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: total quantity, exact total amount and distinct orders of the joined order lines."""
    return yearly_totals(spark, *load(spark, folder))


def run_yearly_max_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: the largest single order-line amount."""
    return yearly_max_line(*load(spark, folder))


def run_yearly_max_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: the amount of the largest order, its lines summed first."""
    return yearly_max_order(*load(spark, folder))


def run_top_line_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: the item of every line at the year's largest line amount, ties and repeats kept."""
    return top_line_item(*load(spark, folder))


def run_best_selling_item(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: the item(s) with the largest total amount."""
    return best_selling_item(*load(spark, folder))


def run_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: total amount, the previous year's total and the change in percent."""
    return yearly_growth(*load(spark, folder))


def run_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: total quantity, exact total amount and distinct orders."""
    return monthly_totals(*load(spark, folder))


def run_yearly_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: the items ranked 1 to 10 by total amount, ties sharing a rank."""
    return yearly_top_items(*load(spark, folder))


def run_weekday_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekday: exact total amount and distinct orders of the joined order lines."""
    return weekday_totals(*load(spark, folder))


def run_location_yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and year: exact total amount and distinct orders."""
    return location_yearly_totals(*load(spark, folder))


def run_amount_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: line count and approximate median and 90th percentile of line amounts."""
    return amount_quantiles_approx(*load(spark, folder))


def run_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many order lines join, or why they are lost; lost lines go to a quarantine folder."""
    from quarry.sources.files import table_path

    quarantine = f"{run_folder(spark, 'sales_join_coverage')}/quarantine"
    return join_coverage(spark, *load(spark, folder), quarantine,
                         *[table_path(folder, t) for t in (DATES, ORDERS, LINES)])


# ---------------------------------------------------------------- reference SQL (DuckDB)

_JOINED = f"""(
  SELECT d.the_year, d.year_month, d.weekday, o.location_id, l.order_number, l.item_id,
         {dec('l.qty')} AS qty, {dec('l.amount')} AS amount
  FROM sales_order_lines l
  JOIN sales_orders o ON l.order_number = o.order_number
  JOIN sales_dates d ON o.date_id = d.date_id
)"""

YEARLY_TOTALS_CHECK_SQL = f"""
SELECT the_year, {to_double('sum(qty)')} AS sum_qty, {to_double('sum(amount)')} AS sum_amount,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count
FROM {_JOINED} AS j GROUP BY the_year ORDER BY the_year
"""

MONTHLY_TOTALS_SQL = f"""
SELECT year_month, {to_double('sum(qty)')} AS sum_qty, {to_double('sum(amount)')} AS sum_amount,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count
FROM {_JOINED} AS j GROUP BY year_month ORDER BY year_month
"""

LOCATION_YEARLY_TOTALS_SQL = f"""
SELECT location_id, the_year, {to_double('sum(amount)')} AS sum_amount,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count
FROM {_JOINED} AS j GROUP BY location_id, the_year
"""

YEARLY_MAX_LINE_SQL = f"""
SELECT the_year, {to_double('max(amount)')} AS max_amount FROM {_JOINED} AS j
GROUP BY the_year ORDER BY the_year
"""

YEARLY_MAX_ORDER_SQL = f"""
WITH o AS (SELECT the_year, order_number, sum(amount) AS s FROM {_JOINED} AS j
           GROUP BY the_year, order_number)
SELECT the_year, {to_double('max(s)')} AS max_order_amount FROM o WHERE s IS NOT NULL
GROUP BY the_year ORDER BY the_year
"""

TOP_LINE_ITEM_SQL = f"""
WITH j AS (SELECT * FROM {_JOINED} AS j0 WHERE amount IS NOT NULL),
m AS (SELECT the_year, max(amount) AS top FROM j GROUP BY the_year)
SELECT j.the_year, j.item_id FROM j JOIN m ON j.the_year = m.the_year AND j.amount = m.top
ORDER BY j.the_year
"""

_ITEM_TOTALS = f"""(
  SELECT the_year, item_id, sum(amount) AS total FROM {_JOINED} AS j
  GROUP BY the_year, item_id HAVING sum(amount) IS NOT NULL
)"""

BEST_SELLING_ITEM_SQL = f"""
SELECT the_year, item_id, {to_double('total')} AS total_amount FROM (
  SELECT *, rank() OVER (PARTITION BY the_year ORDER BY total DESC) AS r FROM {_ITEM_TOTALS} AS t
) AS x WHERE r = 1 ORDER BY the_year, item_id
"""

YEARLY_TOP_ITEMS_SQL = f"""
SELECT the_year, CAST(r AS INTEGER) AS rank_no, item_id, {to_double('total')} AS total_amount FROM (
  SELECT *, rank() OVER (PARTITION BY the_year ORDER BY total DESC) AS r FROM {_ITEM_TOTALS} AS t
) AS x WHERE r <= 10
"""

JOIN_COVERAGE_SQL = f"""
WITH status AS (
  SELECT o.order_number, bool_or(d.date_id IS NOT NULL) AS has_date
  FROM sales_orders o LEFT JOIN (SELECT DISTINCT date_id FROM sales_dates) d ON o.date_id = d.date_id
  GROUP BY o.order_number
),
c AS (
  SELECT CASE WHEN s.has_date IS NULL THEN 'no_order' WHEN NOT s.has_date THEN 'no_date'
              WHEN NOT coalesce(regexp_full_match(l.amount, '{DECIMAL_NUMERAL_PORTABLE}'), false)
              THEN 'bad_amount' ELSE 'ok' END AS reason
  FROM sales_order_lines l LEFT JOIN status s ON l.order_number = s.order_number
),
reasons AS (SELECT * FROM (VALUES ('ok'), ('no_order'), ('no_date'), ('bad_amount')) AS v(reason))
SELECT r.reason, CAST(count(c.reason) AS BIGINT) AS n_lines
FROM reasons r LEFT JOIN c ON r.reason = c.reason GROUP BY r.reason
"""

YEARLY_GROWTH_SQL = f"""
WITH t AS (SELECT the_year, sum(amount) AS total FROM {_JOINED} AS j GROUP BY the_year),
p AS (SELECT the_year, total, lag(total) OVER (ORDER BY the_year) AS prev FROM t)
SELECT the_year, {to_double('total')} AS sum_amount, {to_double('prev')} AS prev_amount,
       {pct('total - prev', 'prev')} AS growth_pct
FROM p ORDER BY the_year
"""

WEEKDAY_TOTALS_SQL = f"""
SELECT weekday, {to_double('sum(amount)')} AS sum_amount,
       CAST(count(DISTINCT order_number) AS BIGINT) AS order_count
FROM {_JOINED} AS j GROUP BY weekday ORDER BY weekday
"""

BASKET_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_number, item_id FROM sales_order_lines),
t AS (SELECT count(DISTINCT order_number) AS total FROM b),
i AS (SELECT item_id, count(*) AS held FROM b GROUP BY item_id),
p AS (SELECT x.item_id, y.item_id AS with_item_id, count(*) AS n
      FROM b AS x JOIN b AS y ON x.order_number = y.order_number AND x.item_id <> y.item_id GROUP BY x.item_id, y.item_id)
SELECT p.item_id, p.with_item_id, CAST(p.n AS BIGINT) AS n_orders, CAST(p.n AS DOUBLE) / i.held AS confidence,
       CAST(p.n AS DOUBLE) / i.held * t.total / j.held AS lift
FROM p JOIN i ON p.item_id = i.item_id JOIN i AS j ON p.with_item_id = j.item_id CROSS JOIN t
WHERE 1000 * p.n >= t.total
"""

TEXT_REPORTS_SQL = f"""
WITH j AS (SELECT * FROM {_JOINED} AS r),
y AS (SELECT the_year, sum(qty) AS q, sum(amount) AS a, max(amount) AS top, count(DISTINCT order_number) AS n FROM j GROUP BY the_year)
SELECT y.the_year, {to_double('y.q')} AS sum_qty, {to_double('y.a')} AS sum_amount, CAST(y.n AS BIGINT) AS order_count,
       {to_double('y.top')} AS max_amount,
       CAST((SELECT count(*) FROM j WHERE j.the_year = y.the_year AND j.amount = y.top) AS BIGINT) AS top_lines
FROM y
"""

FACT_TABLE_SQL = f"""
WITH h AS (SELECT DISTINCT o.order_number, o.location_id, o.date_id FROM sales_orders o JOIN sales_dates d ON o.date_id = d.date_id)
SELECT l.order_number, l.row_num, l.item_id, h.location_id, TRY_CAST(h.date_id AS DATE) AS order_date,
       {', '.join(f"CASE WHEN {dec(f'l.{c}')} = round({dec(f'l.{c}')}, 4) THEN TRY_CAST({dec(f'l.{c}')} AS DECIMAL(20, 4)) END AS {c}" for c in FACT_FIGURES)}
FROM (SELECT DISTINCT * FROM sales_order_lines) AS l JOIN h ON l.order_number = h.order_number
"""
