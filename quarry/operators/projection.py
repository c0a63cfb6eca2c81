"""Projection by position: the raw files name no fields, so jobs pick them by place."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_by_position(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Columns at zero-based ``positions``, renamed to ``names``."""
    return df.select(*[F.col(df.columns[p]).alias(n) for p, n in zip(positions, names)])


def split_fields(lines: DataFrame, names: Sequence[str], column: str = "value", sep: str = ",") -> DataFrame:
    """Split unquoted delimited lines at every ``sep`` and name the pieces by position.

    For text without quoting only (a quoted separator would shift later fields; use the CSV
    readers for quoted text). Trailing empty fields are kept, and fields missing from a
    short line are null rather than an error.
    """
    parts = F.split(F.col(column), re.escape(sep), -1)
    return lines.select(*[F.get(parts, i).alias(n) for i, n in enumerate(names)])
