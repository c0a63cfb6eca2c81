"""Exact percentages.

Rates are ratios of sums. Dividing doubles and rounding the result can tip an exact half the
wrong way (0.125 printed as 0.13 by one engine and 0.12 by another), so the rate is computed
in integer hundredths of a percent with decimal arithmetic: quotient and remainder of
``100 * 100 * num / den``, rounded half away from zero. A zero or missing denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Operand type: 20 integer digits and 10 decimals. Together with the small literal types
# below, every intermediate result stays within 38 digits, so Spark never rounds one.
_OPERAND = T.DecimalType(30, 10)
_MOST = 10.0 ** 14  # the largest ratio computed exactly; its hundredths fit a long


def hundredths_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``round(100 * num / den, places)`` as an exact long count of ``10**-places`` percent.

    Where an operand has more than 20 integer digits, or the ratio is beyond ``_MOST``, it is computed in
    doubles instead; null if the count does not fit a long.
    """
    scale = F.lit(10 ** (places + 2)).cast(T.DecimalType(places + 3, 0))
    double = lambda x: x.cast("string").cast("double")
    ratio = double(num) / F.when(double(den) != 0, double(den))
    exact = F.abs(ratio) <= _MOST
    n = F.when(exact, num.try_cast(_OPERAND)) * scale
    d = den.try_cast(_OPERAND)
    safe_d = F.when(d != 0, d)
    # ``div`` truncates toward zero and is exact on decimals; ``%`` keeps the dividend's sign.
    quotient = F.call_function("div", n, safe_d)
    remainder = n % safe_d
    away = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    twice = F.abs(remainder) * F.lit(2).cast(T.DecimalType(1, 0))
    rounded = F.when(twice >= F.abs(d), quotient + away).otherwise(quotient)
    return F.coalesce(rounded, F.round(ratio * 10 ** (places + 2)).try_cast("long"))


def percent_half_up(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero to ``places`` decimals, as a double."""
    return (hundredths_half_up(num, den, places) / F.lit(10 ** places)).cast(T.DoubleType())


def percent_text(num: Column, den: Column) -> Column:
    """The rate as text with exactly two decimals and a percent sign, e.g. ``83.33%``."""
    h = hundredths_half_up(num, den, 2)
    sign = F.when(h < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.call_function("div", F.abs(h), F.lit(100)).cast("string")
    frac = F.lpad((F.abs(h) % 100).cast("string"), 2, "0")
    return F.when(h.isNotNull(), F.concat(sign, whole, F.lit("."), frac, F.lit("%")))
