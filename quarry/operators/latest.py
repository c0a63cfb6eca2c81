"""Keep the most recent row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, recency: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``recency`` tuple.

    Implemented as ``max(struct(recency..., row...))`` per key. ``max`` merges partially in
    each partition before the shuffle, so a key repeated millions of times ships one row
    per partition, and no group is ever sorted or held whole. Among rows with equal
    recency the winner is the greatest remaining tuple, a deterministic choice.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(recency)],
                      *[F.col(c) for c in others])
    best = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in df.columns])
