"""Text expressions: missing-value markers, star recoding, prefixes and word splitting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The hotel files mark a missing value with this exact, case-sensitive text.
MISSING_MARKER = "NULL"

# Star labels recoded to star classes by exact match; any other value is OTHER_STAR_CLASS.
STAR_CLASSES = {
    "五星级/豪华": "五星级",
    "四星级/高档": "四星级",
    "三星级/舒适": "三星级",
    "二星及其他": "二星级",
}
OTHER_STAR_CLASS = "其他"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_marker(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """True only for the exact marker text; false for nulls and look-alikes such as ``' NULL'``."""
    return _col(c).eqNullSafe(F.lit(marker))


def marker_count(columns: Iterable[Column | str], marker: str = MISSING_MARKER) -> Column:
    """How many of the given columns hold the marker, as one integer expression."""
    terms = [is_marker(c, marker).cast("int") for c in columns]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def star_class(c: Column | str) -> Column:
    """Recode a star label into one of five classes by exact, case- and space-sensitive match."""
    c = _col(c)
    expr = None
    for label, cls in STAR_CLASSES.items():
        expr = (F.when(c == label, F.lit(cls)) if expr is None
                else expr.when(c == label, F.lit(cls)))
    return expr.otherwise(F.lit(OTHER_STAR_CLASS))


def prefix(c: Column | str, length: int = 3) -> Column:
    """The first ``length`` characters (not bytes); shorter values whole, null stays null."""
    return F.substring(_col(c), 1, length)


def split_words(c: Column | str) -> Column:
    """Words of a line split at ASCII spaces only; empty pieces are dropped.

    Tabs and line breaks are not separators and stay inside words. ``array_remove`` keeps
    the expression inside whole-stage code generation.
    """
    return F.array_remove(F.split(_col(c), " "), "")
