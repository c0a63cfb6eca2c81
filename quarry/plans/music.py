"""Music plays: listener counts, per-user summaries and top songs.

The play log has three text columns, ``user_id song_id num``; ids are compared as exact
text, and ``num`` (the play count) is used as a number only when it is an integer numeral.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numerals import integer_numeral
from quarry.operators.aggregates import count_by
from quarry.operators.ranking import top_k
from quarry.plans.portable_sql import integer
from quarry.schemas import PLAY_FIELDS
from quarry.sources.files import read_delimited, read_table

TABLE = "song_plays"
FEATURED_USER = "1000002"


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw play log: space-separated ``user_id song_id num`` lines, all text."""
    return read_delimited(spark, path, PLAY_FIELDS, sep=" ")


def distinct_users(plays: DataFrame) -> DataFrame:
    """Exact number of distinct user ids (a two-phase distinct aggregate)."""
    return plays.agg(F.count_distinct("user_id").alias("num"))


def distinct_users_approx(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users in one pass; about 16 KB of state per task."""
    return plays.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def songs_per_user(plays: DataFrame) -> DataFrame:
    """Rows per user (the per-user 'song count': repeats and re-listed songs count)."""
    return count_by(plays, "user_id", "num")


def top_songs(plays: DataFrame, user: str = FEATURED_USER, k: int = 10) -> DataFrame:
    """One user's first ``k`` rows by ``num`` descending compared as text, then song_id."""
    rows = plays.where(F.col("user_id") == user).select(*PLAY_FIELDS)
    return top_k(rows, [F.col("num").desc(), F.col("song_id").asc()], k)


def top_songs_numeric(plays: DataFrame, user: str = FEATURED_USER, k: int = 10) -> DataFrame:
    """One user's ``k`` most played songs, with ``num`` compared as an integer."""
    rows = (plays.where(F.col("user_id") == user)
            .select(*PLAY_FIELDS, integer_numeral("num").alias("plays"))
            .where(F.col("plays").isNotNull()))
    return top_k(rows, [F.col("plays").desc(), F.col("song_id").asc(), F.col("num").asc()], k)


def user_play_totals(plays: DataFrame) -> DataFrame:
    """Per user: rows, distinct songs and the sum of integer play counts."""
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("song_id").alias("n_songs"),
        F.sum(integer_numeral("num")).alias("total_plays"),
    )


def top_songs_global(plays: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with the most plays over all users, with their listener counts."""
    rows = plays.select("song_id", "user_id", integer_numeral("num").alias("plays")) \
        .where(F.col("plays").isNotNull())
    per_song = rows.groupBy("song_id").agg(
        F.sum("plays").alias("total_plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    return top_k(per_song, [F.col("total_plays").desc(), F.col("song_id").asc()], k, "rank_no") \
        .select(F.col("rank_no").cast("int"), "song_id", "total_plays", "listeners")


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE).select(*PLAY_FIELDS)


def run_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct listeners."""
    return distinct_users(_plays(spark, folder))


def run_distinct_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct listeners."""
    return distinct_users_approx(_plays(spark, folder))


def run_songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Play-log rows per listener."""
    return songs_per_user(_plays(spark, folder))


def run_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """User 1000002's first ten rows by play count compared as text."""
    return top_songs(_plays(spark, folder))


def run_top_songs_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """User 1000002's ten most played songs, play counts compared as numbers."""
    return top_songs_numeric(_plays(spark, folder))


def run_user_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: rows, distinct songs and total plays."""
    return user_play_totals(_plays(spark, folder))


def run_top_songs_global(spark: SparkSession, folder: str) -> DataFrame:
    """The ten songs with the most plays, with their listener counts."""
    return top_songs_global(_plays(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DISTINCT_USERS_SQL = "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS num FROM song_plays"

SONGS_PER_USER_SQL = "SELECT user_id, CAST(count(*) AS BIGINT) AS num FROM song_plays GROUP BY user_id"

TOP_SONGS_SQL = f"""
SELECT user_id, song_id, num FROM song_plays WHERE user_id = '{FEATURED_USER}'
ORDER BY num DESC, song_id ASC LIMIT 10
"""

TOP_SONGS_NUMERIC_SQL = f"""
SELECT * FROM (SELECT user_id, song_id, num, {integer('num')} AS plays FROM song_plays
               WHERE user_id = '{FEATURED_USER}') AS r
WHERE plays IS NOT NULL ORDER BY plays DESC, song_id ASC, num ASC LIMIT 10
"""

USER_PLAY_TOTALS_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT song_id) AS BIGINT) AS n_songs,
       CAST(sum({integer('num')}) AS BIGINT) AS total_plays
FROM song_plays GROUP BY user_id
"""

TOP_SONGS_GLOBAL_SQL = f"""
WITH r AS (SELECT song_id, user_id, {integer('num')} AS plays FROM song_plays),
s AS (SELECT song_id, CAST(sum(plays) AS BIGINT) AS total_plays,
             CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
      FROM r WHERE plays IS NOT NULL GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY total_plays DESC, song_id ASC) AS INTEGER) AS rank_no,
       song_id, total_plays, listeners
FROM s ORDER BY total_plays DESC, song_id ASC LIMIT 10
"""
