"""Parallel reads of a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_bounds(spark: SparkSession, url: str, table: str, user: str, password: str, column: str,
                driver: str | None = None) -> tuple[int, int] | None:
    """Smallest and largest ``column`` value, computed by the database (one pushed-down query)."""
    options = {"url": url, "user": user, "password": password,
               "query": f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"}
    if driver:
        options["driver"] = driver
    row = spark.read.format("jdbc").options(**options).load().first()
    if row is None or row.lo is None:
        return None
    return int(row.lo), int(row.hi)


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, user: str, password: str,
                     column: str, num_partitions: int, lower: int | None = None, upper: int | None = None,
                     as_text: tuple[str, ...] = (), driver: str | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the integral ``column``.

    Spark turns the bounds into one ``WHERE`` range per task; rows outside the bounds are
    still read by the first and last ranges, so the result is every row whatever the
    bounds. Without bounds they are asked of the database first (:func:`jdbc_bounds`).
    Credentials come from the caller, never from code. Columns in ``as_text`` are cast to
    strings, whatever their stored type, so that reports compare them as text.
    """
    if lower is None or upper is None:
        bounds = jdbc_bounds(spark, url, table, user, password, column, driver)
        lower, upper = bounds if bounds else (0, 0)
    options = {
        "url": url,
        "dbtable": table,
        "user": user,
        "password": password,
        "partitionColumn": column,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
    }
    if driver:
        options["driver"] = driver
    df = spark.read.format("jdbc").options(**options).load()
    for name in as_text:
        df = df.withColumn(name, F.col(name).cast("string"))
    return df
