"""Word counts over free text lines: split at ASCII spaces only, compared exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import split_words
from quarry.operators.aggregates import count_by
from quarry.operators.ranking import top_k
from quarry.operators.reuse import reuse
from quarry.session import run_folder
from quarry.sources.files import read_table, table_path
from quarry.sources.sinks import write_text_lines

TABLE = "text_lines"


def words(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row per word occurrence; null lines and empty pieces produce none."""
    return lines.select(F.explode(split_words(column)).alias("word"))


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences per word, with the rendered line ``word, n``.

    Frequent words are combined per partition before the shuffle, so a word that makes up
    a third of the text still ships one partial count per partition.
    """
    counts = count_by(words(lines, column), "word")
    return counts.withColumn("line", F.concat(F.col("word"), F.lit(", "), F.col("n").cast("string")))


def word_count_top(lines: DataFrame, k: int = 20, column: str = "line") -> DataFrame:
    counts = count_by(words(lines, column), "word")
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k, "rank_no") \
        .select(F.col("rank_no").cast("int"), "word", "n")


def run_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count words and write the rendered lines as a text file; returns the counts."""
    work = run_folder(spark, "word_count")
    counts = reuse(word_count(read_table(spark, folder, TABLE)), "checkpoint", f"{work}/counts")
    write_text_lines(counts, "line", f"{work}/lines", table_path(folder, TABLE))
    return counts


def run_word_count_top(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words."""
    return word_count_top(read_table(spark, folder, TABLE))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_WORDS = """(SELECT w AS word FROM (SELECT unnest(string_split(line, ' ')) AS w FROM text_lines
             WHERE line IS NOT NULL) AS s WHERE w <> '')"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n, word || ', ' || CAST(count(*) AS VARCHAR) AS line
FROM {_WORDS} AS w GROUP BY word
"""

WORD_COUNT_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INTEGER) AS rank_no, word, n
FROM (SELECT word, CAST(count(*) AS BIGINT) AS n FROM {_WORDS} AS w GROUP BY word) AS c
ORDER BY n DESC, word ASC LIMIT 20
"""

WORD_TOTALS_SQL = f"SELECT word, CAST(count(*) AS BIGINT) AS n FROM {_WORDS} AS w GROUP BY word"
