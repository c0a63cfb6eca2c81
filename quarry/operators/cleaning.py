"""Row filters for dirty records.

All three are single Filter nodes over Column expressions, so Catalyst can push what it can
into the scan and keep the rest inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import MISSING_MARKER, is_marker, marker_count


def drop_sparse_rows(df: DataFrame, max_markers: int = 2, columns: Sequence[str] | None = None,
                     marker: str = MISSING_MARKER) -> DataFrame:
    """Keep rows with at most ``max_markers`` fields that equal the missing-value marker.

    Rows are judged one by one and returned unchanged; nothing is deduplicated.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.where(marker_count(cols, marker) <= max_markers)


def require_present(df: DataFrame, columns: Sequence[str], marker: str = MISSING_MARKER) -> DataFrame:
    """Drop rows where any of ``columns`` holds the marker (the exact text, not SQL null)."""
    cond = None
    for c in columns:
        term = ~is_marker(c, marker)
        cond = term if cond is None else cond & term
    return df.where(cond)


def drop_empty_keys(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose key is the empty string; whitespace-only keys and markers stay."""
    return df.where(F.length(F.col(column)) > 0)
