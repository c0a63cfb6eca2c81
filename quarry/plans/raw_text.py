"""Raw text files loaded into the tables that the hotel, music, student and sales jobs read.

Every file has a format of its own: the play log is separated by spaces, the others by commas; the play log and the
roster have no header; the sales files are read by column name, the others by position. All columns stay text.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import hotel, music, sales, students
from quarry.schemas import PLAY_FIELDS, SALES_DATE_FIELDS, SALES_LINE_FIELDS, SALES_ORDER_FIELDS, STUDENT_FIELDS
from quarry.sources.files import read_delimited, read_header_csv, table_path
from quarry.sources.sinks import ensure_not_input

READERS = {
    hotel.TABLE: hotel.read_listing_text,
    music.TABLE: lambda spark, path: read_delimited(spark, path, PLAY_FIELDS, sep=" ", multi_line=True),
    students.TABLE: lambda spark, path: read_delimited(spark, path, STUDENT_FIELDS, multi_line=True),
    sales.DATES: lambda spark, path: read_header_csv(spark, path, SALES_DATE_FIELDS),
    sales.ORDERS: lambda spark, path: read_header_csv(spark, path, SALES_ORDER_FIELDS),
    sales.LINES: lambda spark, path: read_header_csv(spark, path, SALES_LINE_FIELDS),
}


def profile(table: DataFrame, name: str) -> DataFrame:
    """One row: rows, null fields, empty fields and characters of a table of text columns."""
    add_up = lambda each: reduce(lambda a, b: a + b, [each(F.col(c)) for c in table.columns])
    return table.agg(
        F.lit(name).alias("table_name"), F.count("*").alias("n_rows"),
        add_up(lambda c: F.count_if(c.isNull())).alias("n_null"), add_up(lambda c: F.count_if(c == "")).alias("n_empty"),
        add_up(lambda c: F.coalesce(F.sum(F.length(c)), F.lit(0))).cast("long").alias("n_chars"))


def load(spark: SparkSession, sources: Mapping[str, str], output: str) -> DataFrame:
    """Save each raw file of ``sources`` (table name to path) as a table in the folder ``output``, replacing an earlier one.

    Returns the profile of every saved table. The other jobs take ``output`` as their data folder.
    """
    for name in sources:
        ensure_not_input(table_path(output, name), *sources.values())
    saved = []
    for name, path in sources.items():
        READERS[name](spark, path).write.mode("overwrite").parquet(table_path(output, name))
        saved.append(profile(spark.read.parquet(table_path(output, name)), name))
    return reduce(DataFrame.unionAll, saved)


def run_load(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load ``<table>.txt`` of every table in :data:`READERS` from a folder of raw text files."""
    return load(spark, {name: f"{folder.rstrip('/')}/{name}.txt" for name in READERS}, output)
