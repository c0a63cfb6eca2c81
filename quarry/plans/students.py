"""Student roster: the truncated integer mean of ages, as a column and as SQL ``myavg``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.aggregates import int_mean, register_int_mean
from quarry.plans.portable_sql import integer
from quarry.schemas import STUDENT_FIELDS
from quarry.sources.files import read_delimited, read_table

TABLE = "student_info"

# The roster registered as a view and averaged with the SQL-named aggregate. The scalar
# subquery keeps the one-row answer (null) when the roster is empty: an aggregate backed by
# a pandas UDF returns no row at all for empty input.
INT_AVG_SQL = "SELECT (SELECT myavg(age) FROM students) AS avg_age"


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """The headerless roster file with columns id, name, age (all text)."""
    return read_delimited(spark, path, STUDENT_FIELDS)


def int_avg(students: DataFrame) -> DataFrame:
    """Mean of the integer-numeral ages, truncated toward zero; null when none qualify."""
    return students.agg(int_mean("age").alias("avg_age"))


def int_avg_sql(spark: SparkSession, students: DataFrame) -> DataFrame:
    """The same mean through SQL: ``myavg`` registered, the roster registered as a view."""
    register_int_mean(spark, "myavg")
    students.createOrReplaceTempView("students")
    return spark.sql(INT_AVG_SQL)


def run_int_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated integer mean of the roster's ages."""
    return int_avg(read_table(spark, folder, TABLE))


def run_int_avg_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same mean through SQL as myavg over the roster view."""
    return int_avg_sql(spark, read_table(spark, folder, TABLE))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INT_AVG_CHECK_SQL = f"""
SELECT CAST(CASE WHEN count(a) > 0 THEN sum(a) // count(a) END AS BIGINT) AS avg_age
FROM (SELECT {integer('age')} AS a FROM student_info) AS s
"""
