"""Building blocks for the reference SQL kept beside each job.

Each job module carries its expected result as portable SQL (DuckDB dialect) over the raw
tables, registered as views under their table names. The tests run that SQL with DuckDB and
compare it with the Spark job, so the two are independent implementations of one rule.
"""

# A decimal numeral after trimming white space, as an exact decimal; else NULL.
DECIMAL_NUMERAL = r"^\s*(-?[0-9]+(\.[0-9]+)?)\s*$"
INTEGER_NUMERAL = r"^\s*(-?[0-9]+)\s*$"


def dec(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '{DECIMAL_NUMERAL}', 1) AS DECIMAL(38, 10))"


def integer(col: str) -> str:
    return f"TRY_CAST(regexp_extract({col}, '{INTEGER_NUMERAL}', 1) AS BIGINT)"


def to_double(col: str) -> str:
    """Exact decimal to the nearest double (through its decimal text)."""
    return f"CAST(CAST({col} AS VARCHAR) AS DOUBLE)"


def hundredths(num: str, den: str) -> str:
    """100 * num / den in hundredths, rounded half away from zero, exactly; NULL if den = 0."""
    n = f"CAST(({num}) * 10000000000 AS HUGEINT)"
    d = f"CAST(({den}) * 10000000000 AS HUGEINT)"
    return (f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((20000 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def pct(num: str, den: str) -> str:
    return f"(CAST({hundredths(num, den)} AS DOUBLE) / 100)"


def pct_text(num: str, den: str) -> str:
    return f"(printf('%.2f', CAST({hundredths(num, den)} AS DOUBLE) / 100) || '%')"


def share(n: str, total: str) -> str:
    """Share of a count in a total of counts, rounded half up to two decimals."""
    return f"(CAST((20000 * ({n}) + ({total})) // (2 * ({total})) AS DOUBLE) / 100)"
