"""Catalog listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_tables(spark: SparkSession, database: str = "gmall") -> DataFrame:
    """The permanent tables of ``database``: namespace, table_name (lower case), is_temporary.

    The database is selected first, as a session would before listing it, and the previous
    selection is restored afterwards. ``SHOW TABLES`` also lists the session's temporary
    views, which are left out.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        shown = spark.sql("SHOW TABLES")  # a command: it runs now, while the database is selected
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return shown.where(~F.col("isTemporary")).select(
        F.lit(database).alias("namespace"),
        F.lower(F.col("tableName")).alias("table_name"),
        F.col("isTemporary").alias("is_temporary"),
    )
