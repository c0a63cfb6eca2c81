"""Top-k, smallest and largest groups, and rows at a group's maximum.

None of these sorts the whole input: ``orderBy().limit(k)`` plans as a per-partition top-k
(TakeOrderedAndProject), extremes are one aggregate, and rank filters per group are planned
with a window group limit that trims each partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be total for a fixed answer).

    With ``rank_col`` the rows are numbered 1..k; the numbering window sees only k rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in df.columns])


def extremes(counts: DataFrame, key: str, n_col: str = "n", label_col: str = "extreme") -> DataFrame:
    """Two rows, 'least' and 'most': the key with the smallest and the largest count.

    Ties go to the smallest key in binary order. Computed as one global aggregate of
    ``min(struct(n, key))`` and ``min(struct(-n, key))``, which merges per partition and
    needs no sort. Empty input gives no rows.
    """
    agg = counts.agg(
        F.min(F.struct(F.col(n_col).alias("n"), F.col(key).alias("k"))).alias("least"),
        F.min(F.struct((-F.col(n_col)).alias("n"), F.col(key).alias("k"))).alias("most"),
    )
    rows = agg.select(F.inline(F.array(
        F.struct(F.lit("least").alias(label_col), F.col("least.k").alias(key),
                 F.col("least.n").alias(n_col), F.col("least").isNull().alias("_empty")),
        F.struct(F.lit("most").alias(label_col), F.col("most.k").alias(key),
                 (-F.col("most.n")).alias(n_col), F.col("most").isNull().alias("_empty")),
    )))
    return rows.where(~F.col("_empty")).drop("_empty")


def rows_at_group_top(df: DataFrame, group: Sequence[str] | str, order: Sequence[Column],
                      max_rank: int = 1, rank_col: str | None = None) -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``max_rank``; ties are all kept.

    ``rank`` counts strictly better rows, so equal values share a rank and nothing is
    deduplicated. Spark inserts a window group limit below the shuffle, so each partition
    forwards only its own candidates for the top ranks.
    """
    group = [group] if isinstance(group, str) else list(group)
    ranked = df.withColumn("_rank", F.rank().over(Window.partitionBy(*group).orderBy(*order)))
    kept = ranked.where(F.col("_rank") <= max_rank)
    if rank_col:
        return kept.withColumnRenamed("_rank", rank_col)
    return kept.drop("_rank")
