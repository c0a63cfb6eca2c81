"""Running maximum over a global load order, computed in parallel blocks."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_bounds(df: DataFrame, order_col: str, rows_per_block: int = 1 << 20) -> list[float]:
    """Order values that cut ``df`` into blocks of about ``rows_per_block`` rows, however unevenly the
    values are spread (one pass for approximate quantiles; one bound per block comes back)."""
    blocks = math.ceil(df.count() / rows_per_block)
    if blocks < 2:
        return []
    inner = df.approxQuantile(order_col, [i / blocks for i in range(1, blocks)], 0.1 / blocks)
    return sorted(set(inner))


def prior_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max",
                      block_size: int | None = 1 << 20, block_source: DataFrame | None = None,
                      rows_per_block: int = 1 << 20) -> DataFrame:
    """Add the largest ``value_col`` among rows with a strictly smaller ``order_col``.

    ``order_col`` must be unique in ``df`` and integral. A window over the whole table
    would put every row in one task, so the order is cut into blocks of ``block_size``
    consecutive values: (1) the maximum of each block, (2) an exclusive running maximum
    over the block maxima, which is a small table of one row per block, and (3) an
    exclusive running maximum inside each block, partitioned by block. The answer is the
    greater of (2) and (3); null when no earlier row exists. With ``block_size=None`` the
    blocks are cut at quantiles of the data by :func:`block_bounds`, which keeps them near a million
    rows however the order values are spread. ``block_source`` (default ``df``) is any frame
    with the same order and value columns whose maxima per block are the same, e.g. the raw
    rows before ``df`` removed copies: its block maxima then need no shuffle by order value.
    """
    bounds = block_bounds(df if block_source is None else block_source, order_col, rows_per_block) if block_size is None else []

    def block_of(frame: DataFrame) -> DataFrame:
        if block_size is None:
            splits = [-math.inf, *(bounds or [0.0]), math.inf]
            cut = Bucketizer(splits=splits, inputCol="_order", outputCol="_block", handleInvalid="keep")
            return cut.transform(frame.withColumn("_order", F.col(order_col).cast("double"))).drop("_order")
        return frame.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)).cast("long"))

    blocked = block_of(df)
    source = blocked if block_source is None else block_of(block_source)
    block_max = source.groupBy("_block").agg(F.max(value_col).alias("_block_max"))
    before_block = block_max.select(
        "_block",
        F.max("_block_max").over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before_block"),
    )
    in_block = blocked.withColumn(
        "_before_in_block",
        F.max(value_col).over(
            Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    joined = in_block.join(before_block, "_block", "left")
    return joined.withColumn(out_col, F.greatest("_before_block", "_before_in_block")) \
        .drop("_block", "_before_block", "_before_in_block")
