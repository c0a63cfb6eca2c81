"""Grouped aggregates: counts, shares of a total, ratios of sums and an integer mean."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numerals import integer_numeral
from quarry.functions.rates import percent_half_up, percent_text


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per key. Counting is partial per partition before the shuffle, so a hot key
    costs one row per partition, not all of its rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_total(counts: DataFrame, n_col: str = "n", pct_col: str = "pct",
                   total: int | Column | None = None) -> DataFrame:
    """Add each group's percentage share of the sum of ``n_col``.

    The total is a scalar subquery over the same grouped counts. Spark reuses the counts'
    shuffle for it, so the input is scanned once, no group is moved to a single task and
    no join is needed. A fixed ``total`` reproduces a hard-coded divisor instead; a Column
    (e.g. a scalar subquery counting the input's rows) supplies the total another way.
    """
    if total is None:
        denominator = counts.agg(F.sum(n_col)).scalar()
    elif isinstance(total, Column):
        denominator = total
    else:
        denominator = F.lit(total)
    return counts.withColumn(pct_col, percent_half_up(F.col(n_col), denominator))


def ratio_of_sums(df: DataFrame, keys: Sequence[str] | str, numerators: Sequence[Column],
                  denominators: Sequence[Column], pct_col: str = "rate_pct",
                  text_col: str | None = "rate_text", extra: Sequence[Column] = ()) -> DataFrame:
    """Per key, ``100 * sum(numerators) / sum(denominators)`` rounded half up to 2 places.

    A ratio of sums, not a mean of row ratios. Sums are exact decimals and combine
    map-side before the shuffle. A zero denominator gives null rate and text. ``extra``
    aggregates (e.g. a row count) are computed in the same pass.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    num = reduce(operator.add, [F.sum(c) for c in numerators])
    den = reduce(operator.add, [F.sum(c) for c in denominators])
    sums = df.groupBy(*keys).agg(*extra, num.alias("_num"), den.alias("_den"))
    out = sums.withColumn(pct_col, percent_half_up(F.col("_num"), F.col("_den")))
    if text_col:
        out = out.withColumn(text_col, percent_text(F.col("_num"), F.col("_den")))
    return out.drop("_num", "_den")


def int_mean(c: Column | str) -> Column:
    """Mean of the integer numerals in ``c``, truncated toward zero; null when there are none.

    Built from ``sum`` and ``count``, whose partial buffers merge across partitions, so the
    aggregate runs map-side like any native one. ``-7`` over ``2`` gives ``-3``.
    """
    value = integer_numeral(c)
    return F.call_function("div", F.sum(value), F.when(F.count(value) > 0, F.count(value)))


def register_int_mean(spark: SparkSession, name: str = "myavg", jar: str | None = None, use_pandas: bool = False) -> None:
    """Register the integer mean under a SQL name so that ``SELECT myavg(age)`` works.

    The JVM aggregate (see :mod:`quarry.operators.udaf`) merges partial buffers like a native one. It
    needs a JDK compiler or a prebuilt ``jar``; without either this fails. ``use_pandas`` registers a
    grouped-aggregate pandas UDF instead, which Spark evaluates with each group whole in one task.
    """
    from quarry.operators.udaf import register_jvm_int_mean

    if use_pandas:
        spark.udf.register(name, _pandas_int_mean)
    else:
        register_jvm_int_mean(spark, name, jar)


@F.pandas_udf(T.LongType())
def _pandas_int_mean(values: pd.Series) -> int:
    text = values.dropna().astype(str).str.strip()
    ints = [int(v) for v in text[text.str.fullmatch(r"-?[0-9]+")]]
    if not ints:
        return None
    total = sum(ints)
    q = abs(total) // len(ints)
    return q if total >= 0 else -q
