"""Timed listens: monthly retention, the weekly chart and song recommendations.

A listen has a ``listen_id``, a ``user_id``, a ``song_id`` and a ``played_at``, which can be missing. Listens arrive late and
files are loaded twice, so nothing depends on load order, and rows with one listen_id count once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import moment, utc_date
from quarry.operators.joins import broadcast_if_small
from quarry.operators.ranking import rows_at_group_top
from quarry.operators.reuse import reuse
from quarry.session import run_folder
from quarry.sources.files import read_table

TABLE = "song_listens"
CUTOFF = datetime(2016, 6, 1, tzinfo=timezone.utc)


def listener_retention(listens: DataFrame) -> DataFrame:
    """Per UTC month: active listeners, how many of them were active the month before, and their share of that month's.

    A listener's months are gathered in one row, at most one entry per month, which partial aggregation
    keeps small however often someone listens.
    """
    month = F.trunc(utc_date("played_at"), "month")
    per_user = listens.where("played_at is not null").groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = per_user.select("months", F.explode("months").alias("month_start"))
    stayed = F.array_contains("months", F.add_months("month_start", -1))
    months = active.groupBy("month_start").agg(F.count("*").alias("listeners"), F.count_if(stayed).alias("retained"))
    order = Window.orderBy("month_start")  # one row per month
    before = F.when(F.lag("month_start").over(order) == F.add_months("month_start", -1), F.lag("listeners").over(order))
    return months.select("month_start", "listeners", "retained", (F.lit(100.0) * F.col("retained") / before).alias("retention_pct"))


def weekly_chart(listens: DataFrame, k: int = 10) -> DataFrame:
    """Each week's ``k`` most played songs, with their place the week before and their weeks on the chart so far.

    Weeks start on Monday, UTC. Only the charts, ``k`` rows a week, are compared with one another.
    """
    week = F.trunc(utc_date("played_at"), "week").cast("date")
    plays = listens.where("played_at is not null").select("listen_id", "song_id", week.alias("week_start"))
    counts = plays.groupBy("week_start", "song_id").agg(F.count_distinct("listen_id").alias("listens"))
    chart = rows_at_group_top(counts, "week_start", [F.desc("listens"), F.asc("song_id")], k, rank_col="rank_no")
    order = Window.partitionBy("song_id").orderBy("week_start")
    last_week = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", F.col("rank_no").cast("int"), "song_id", "listens",
        F.when(last_week, F.lag("rank_no").over(order)).cast("int").alias("previous_rank"),
        F.row_number().over(order).cast("long").alias("weeks_on_chart"))


def _number(name: str) -> Column:
    """An id as the integer that the factorisation needs. Two ids that share one also share a taste, nothing else."""
    return F.pmod(F.xxhash64(name), F.lit((1 << 31) - 1)).cast("int")


def recommend_songs(listens: DataFrame, cutoff: datetime = CUTOFF, k: int = 10, tastes: int = 24, rank: int = 16,
                    prior: float = 10.0) -> DataFrame:
    """(user_id, rank_no, song_id, score): ``k`` songs for every listener that they haven't played before ``cutoff``.

    A matrix factorisation learns what kinds of songs listeners play, and clustering its factors gives groups of
    equal taste. Each group ranks all songs by the share of its members who play them, drawn towards the share of
    all listeners as if by ``prior`` more members; that share is the ``score``. A listener who knows n songs finds
    ``k`` others among the group's first ``k + n``, so the candidates grow with the listens, not with
    listeners times songs. Later and undated listens are ignored.
    """
    spark = listens.sparkSession
    folder = run_folder(spark, "recommendations")
    before = listens.where((F.col("played_at") < moment(cutoff)) & F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    heard = reuse(before.select("user_id", "song_id").distinct().sortWithinPartitions("user_id", "song_id"), "checkpoint", f"{folder}/heard")
    if heard.isEmpty():
        return spark.createDataFrame([], "user_id string, rank_no int, song_id string, score double")
    rated = heard.select(_number("user_id").alias("user"), _number("song_id").alias("item"), F.lit(1.0).alias("rating"))
    model = ALS(rank=rank, maxIter=8, regParam=0.01, alpha=10.0, implicitPrefs=True, seed=1).fit(rated)
    factors = Normalizer(inputCol="factors", outputCol="direction").transform(
        model.userFactors.select("id", array_to_vector("features").alias("factors")))
    groups = KMeans(k=tastes, seed=1, featuresCol="direction", predictionCol="taste").fit(factors)
    taste = groups.transform(factors).select(F.col("id").alias("user"), "taste")
    listeners = reuse(heard.groupBy("user_id").agg(F.count("*").alias("known")).withColumn("user", _number("user_id"))
                      .join(taste, "user").select("user_id", "taste", "known"), "checkpoint", f"{folder}/listeners")

    members = {r["taste"]: r["count"] for r in listeners.groupBy("taste").count().collect()}  # a row per taste
    most_known = listeners.agg(F.max("known")).first()[0]
    everyone = sum(members.values())
    per_taste = [F.count_if(F.col("taste") == number).alias(str(number)) for number in range(tastes)]
    songs = heard.join(listeners.select("user_id", "taste"), "user_id").groupBy("song_id").agg(F.count("*").alias("plays"), *per_taste)
    share = lambda number: (F.col(str(number)) + prior * F.col("plays") / everyone) / (members[number] + prior)
    scored = songs.select("song_id", F.explode(F.array(*[F.struct(F.lit(n).alias("taste"), share(n).alias("score")) for n in members])).alias("in")
                          ).select("song_id", "in.*")
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "song_id")
    ranked = scored.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + most_known)
    ranked = reuse(ranked, "checkpoint", f"{folder}/ranked")

    places = listeners.select("user_id", "taste", F.explode(F.sequence(F.lit(1), (F.col("known") + k).cast("int"))).alias("place"))
    fresh = places.join(broadcast_if_small(ranked, 500_000), ["taste", "place"]).join(heard, ["user_id", "song_id"], "left_anti")
    chosen = fresh.withColumn("rank_no", F.row_number().over(Window.partitionBy("user_id").orderBy("place"))).where(F.col("rank_no") <= k)
    return chosen.select("user_id", "rank_no", "song_id", "score")


# ---------------------------------------------------------------- runners

def run_listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: active listeners and how many of them were also active the month before."""
    return listener_retention(read_table(spark, folder, TABLE))


def run_weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's ten most played songs, with their place the week before and their weeks on the chart."""
    return weekly_chart(read_table(spark, folder, TABLE))


def run_song_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten songs for every listener that they haven't played yet."""
    return recommend_songs(read_table(spark, folder, TABLE))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LISTENER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', played_at) AS DATE) AS m FROM song_listens WHERE played_at IS NOT NULL),
n AS (SELECT a.m, count(*) AS listeners, count(b.m) AS retained
      FROM a LEFT JOIN a AS b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.m = b.m + INTERVAL 1 MONTH GROUP BY a.m)
SELECT n.m AS month_start, CAST(n.listeners AS BIGINT) AS listeners, CAST(n.retained AS BIGINT) AS retained,
       100.0 * n.retained / p.listeners AS retention_pct
FROM n LEFT JOIN n AS p ON n.m = p.m + INTERVAL 1 MONTH
"""

WEEKLY_CHART_SQL = """
WITH l AS (SELECT DISTINCT listen_id, song_id, CAST(date_trunc('week', played_at) AS DATE) AS w FROM song_listens WHERE played_at IS NOT NULL),
c AS (SELECT w, song_id, count(*) AS n FROM l GROUP BY w, song_id),
r AS (SELECT w, song_id, n, row_number() OVER (PARTITION BY w ORDER BY n DESC, song_id) AS k FROM c),
t AS (SELECT * FROM r WHERE k <= 10)
SELECT t.w AS week_start, CAST(t.k AS INTEGER) AS rank_no, t.song_id, CAST(t.n AS BIGINT) AS listens,
       CAST(p.k AS INTEGER) AS previous_rank,
       CAST(count(*) OVER (PARTITION BY t.song_id ORDER BY t.w) AS BIGINT) AS weeks_on_chart
FROM t LEFT JOIN t AS p ON t.song_id = p.song_id AND t.w = p.w + INTERVAL 7 DAY
"""
