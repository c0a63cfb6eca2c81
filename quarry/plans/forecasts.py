"""Forecasts learned from the past alone: how much of every item will be sold, and which listeners will return.

Both look back from several earlier moments whose outcome is known by now, learn how the months before such a moment
relate to what followed, and apply that to the months before the cutoff. Nothing dated later is read.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import moment
from quarry.functions.numerals import decimal_numeral
from quarry.operators.joins import broadcast_if_small
from quarry.operators.reuse import reuse
from quarry.plans import listening, sales
from quarry.session import run_folder
from quarry.sources.files import read_table

QUARTER_START = date(2010, 10, 1)
LEARNED_QUARTERS = 8   # quarters before the cutoff that serve as known outcomes
SEEN_QUARTERS = 12     # quarters before each of them that its features look at
PERIOD_DAYS = 30       # a month of listening
LEARNED_PERIODS = 3
SEEN_PERIODS = 10


def _vectors(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def item_forecast(dates: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: date = QUARTER_START) -> DataFrame:
    """(item_id, forecast_qty): the quantity of every item expected to be sold in the three months from ``cutoff``.

    Rows that are equal in every column count once. An item's sales are summed per quarter in one row. A linear model
    learns each quarter's quantity from the quarter before, the same one a year earlier, and the means of the last year and
    the last three, which draws items that happened to sell well lately towards their usual level.
    """
    calendar = broadcast_if_small(dates.select("date_id", F.expr("try_cast(date_id AS DATE)").alias("day")).distinct(), sales.CALENDAR_MAX_ROWS)
    dated = orders.distinct().join(calendar, "date_id").where(F.col("day") < F.lit(cutoff)).select("order_number", "day")
    months_ago = (cutoff.year - F.year("day")) * 12 + cutoff.month - F.month("day") - (F.dayofmonth("day") >= cutoff.day).cast("int")
    sold = lines.distinct().select("order_number", "item_id", decimal_numeral("qty").alias("qty")).join(dated, "order_number").select(
        "item_id", "qty", F.floor(months_ago / 3).alias("ago"))
    quarters = range(LEARNED_QUARTERS + SEEN_QUARTERS)
    in_quarter = lambda ago: F.coalesce(F.sum(F.when(F.col("ago") == ago, F.col("qty"))).cast("double"), F.lit(0.0))
    items = reuse(sold.groupBy("item_id").agg(*[in_quarter(ago).alias(f"q{ago}") for ago in quarters]),
                  "checkpoint", run_folder(lines.sparkSession, "item_forecast"))
    if items.isEmpty():
        return items.select("item_id", F.lit(0.0).alias("forecast_qty"))

    def seen(before: int) -> list[Column]:
        """What was known when ``before`` of the quarters had yet to come."""
        mean = lambda n: sum(F.col(f"q{before + i}") for i in range(n)) / n
        return [F.col(f"q{before}").alias("last"), F.col(f"q{before + 3}").alias("year_ago"),
                mean(4).alias("year"), mean(SEEN_QUARTERS).alias("three_years")]

    features = ["last", "year_ago", "year", "three_years"]
    known = items.select(F.inline(F.array(*[
        F.struct(F.col(f"q{before - 1}").alias("label"), *seen(before)) for before in range(1, LEARNED_QUARTERS + 1)])))
    model = LinearRegression(regParam=0.001).fit(_vectors(known, features))
    return model.transform(_vectors(items.select("item_id", *seen(0)), features)).select(
        "item_id", F.greatest("prediction", F.lit(0.0)).alias("forecast_qty"))


def return_forecast(listens: DataFrame, cutoff: datetime = listening.CUTOFF) -> DataFrame:
    """(user_id, return_probability): how likely each listener is to listen in the month from ``cutoff``.

    Rows with one listen_id count once. Listens are counted per listener and day, and those counts are looked at from
    the cutoff and from earlier moments, a month apart, whose outcome is known. A logistic model learns from how
    recently, how often and in which months someone listened. If nobody listened long enough ago to
    learn from, every probability is one half.
    """
    before = listens.where(F.col("played_at") < moment(cutoff)).select("listen_id", "user_id", "played_at").distinct()
    ago = F.floor((F.unix_micros(moment(cutoff)) - F.unix_micros("played_at") - 1) / 86_400_000_000)  # 0: the last day before
    days = before.groupBy("user_id", ago.alias("ago")).agg(F.count("*").alias("plays"))
    looked_at = days.select("user_id", "plays", "ago", F.explode(F.sequence(F.lit(0), F.lit(LEARNED_PERIODS))).alias("back")).withColumn(
        "ago", F.col("ago") - PERIOD_DAYS * F.col("back")).where(F.col("ago") >= -PERIOD_DAYS)
    past = F.col("ago") >= 0
    plays = lambda when: F.log1p(F.coalesce(F.sum(F.when(past & when, F.col("plays"))), F.lit(0)))
    period = F.least(F.floor(F.col("ago") / PERIOD_DAYS), F.lit(SEEN_PERIODS - 1))
    months = {f"month{i}": plays(period == i) for i in range(SEEN_PERIODS)}
    weeks = {f"week{i}": plays(F.floor(F.col("ago") / 7) == i) for i in range(3)}
    seen = looked_at.groupBy("user_id", "back").agg(
        F.max((~past).cast("double")).alias("label"), F.min(F.when(past, F.col("ago"))).alias("last"),
        F.log1p(F.count_if(past)).alias("days"), *[count.alias(name) for name, count in {**months, **weeks}.items()])
    active = {f"active_{name}": (F.col(name) > 0).cast("double") for name in months}
    seen = seen.where("last is not null").withColumns(
        {"recent": F.log1p("last"), "months_since": F.least("last", F.lit(365)) / PERIOD_DAYS, **active})
    seen = reuse(seen, "checkpoint", run_folder(listens.sparkSession, "return_forecast"))
    features = ["recent", "months_since", "days", *months, *weeks, *active]
    now, known = seen.where("back = 0"), seen.where("back > 0")
    if known.isEmpty():
        return now.select("user_id", F.lit(0.5).alias("return_probability"))
    # A model just fitted keeps its training summary and with it the session, which Spark cannot send to tasks once
    # any query in the session has observed metrics. Read back from a file, the same model has no summary.
    saved = run_folder(listens.sparkSession, "return_model")
    LogisticRegression(regParam=0.001).fit(_vectors(known, features)).save(saved)
    model = LogisticRegressionModel.load(saved)
    return model.transform(_vectors(now, features)).select("user_id", vector_to_array("probability")[1].alias("return_probability"))


# ---------------------------------------------------------------- runners

def run_item_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every item will be sold in the coming quarter, for purchasing and stock."""
    return item_forecast(*sales.load(spark, folder))


def run_return_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every listener is to listen in the coming month."""
    return return_forecast(read_table(spark, folder, listening.TABLE))
