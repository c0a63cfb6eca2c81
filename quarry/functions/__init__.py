"""Column builders shared by the jobs. All are native Spark expressions (no Python UDFs)."""

from quarry.functions.numerals import (
    EXACT_DECIMAL,
    decimal_numeral,
    exact_double,
    integer_numeral,
    is_decimal_numeral,
    is_integer_numeral,
)
from quarry.functions.rates import hundredths_half_up, percent_half_up, percent_text
from quarry.functions.text import (
    OTHER_STAR_CLASS,
    STAR_CLASSES,
    is_marker,
    marker_count,
    prefix,
    split_words,
    star_class,
)

__all__ = [
    "EXACT_DECIMAL", "decimal_numeral", "exact_double", "integer_numeral", "is_decimal_numeral", "is_integer_numeral",
    "hundredths_half_up", "percent_half_up", "percent_text",
    "OTHER_STAR_CLASS", "STAR_CLASSES", "is_marker", "marker_count", "prefix", "split_words", "star_class",
]
