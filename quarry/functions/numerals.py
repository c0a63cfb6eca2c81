"""Parsing numbers held as text.

The inputs keep numbers as strings and contain junk such as ``abc``, ``N/A``, ``35.0`` in an
integer field, or stray spaces. A value counts as a number only when, after trimming white
space, it is a plain numeral; anything else becomes null and drops out of sums and counts.
``try_cast`` keeps the expressions safe under ANSI mode, where a plain cast would raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional minus, digits, optional point followed by digits; white space around is ignored.
DECIMAL_NUMERAL = r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"
# Optional minus and digits only.
INTEGER_NUMERAL = r"^\s*(-?[0-9]+)\s*$"

# The same, cut where nothing but zeros follows the fourth decimal; a numeral with more decimals doesn't match.
SHORT_DECIMAL = r"^\s*(-?[0-9]+(?:\.[0-9]{1,4})?)(?:(?<=\.[0-9]{4})0*)?\s*$"

# Exact type for money and measures: 28 integer digits and 10 decimals, so sums of
# decimal numerals are exact instead of accumulating floating-point error. A numeral with
# more than 10 decimals is rounded half up to 10; one with more than 28 integer digits
# counts as not a number.
EXACT_DECIMAL = T.DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_numeral(c: Column | str) -> Column:
    """True when the trimmed text is a decimal numeral; false for junk, null for null."""
    return _col(c).rlike(DECIMAL_NUMERAL)


def is_integer_numeral(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_NUMERAL)


def decimal_numeral(c: Column | str, dtype: T.DecimalType = EXACT_DECIMAL) -> Column:
    """The exact decimal value of a decimal numeral, else null."""
    return F.regexp_extract(_col(c), DECIMAL_NUMERAL, 1).try_cast(dtype)


def short_decimal(c: Column | str) -> Column:
    """A decimal numeral as decimal(20, 4), null where that type can't hold it exactly."""
    return F.regexp_extract(_col(c), SHORT_DECIMAL, 1).try_cast(T.DecimalType(20, 4))


def integer_numeral(c: Column | str) -> Column:
    """The 64-bit value of an integer numeral (``'007'`` is 7), else null (also on overflow)."""
    return F.regexp_extract(_col(c), INTEGER_NUMERAL, 1).try_cast(T.LongType())


def exact_double(c: Column | str) -> Column:
    """The double nearest to an exact decimal.

    Going through the decimal's text rounds once, correctly; a direct cast of a wide
    decimal may divide an already rounded integer and land one unit off.
    """
    return _col(c).cast(T.StringType()).cast(T.DoubleType())
