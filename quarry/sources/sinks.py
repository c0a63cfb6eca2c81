"""Writers. Every writer replaces earlier output at its path (overwrite mode)."""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.files import CSV_QUOTING


def _normal(path: str) -> str:
    parsed = urlparse(path)
    scheme = parsed.scheme if parsed.scheme not in ("", "file") else "file"
    return f"{scheme}://{parsed.netloc}{posixpath.normpath(parsed.path or '/')}"


def ensure_not_input(output: str, *inputs: str) -> None:
    """Refuse to write where a job reads: the same path, inside it, or around it."""
    out = _normal(output)
    for source in inputs:
        src = _normal(source)
        if out == src or out.startswith(src + "/") or src.startswith(out + "/"):
            raise ValueError(f"refusing to overwrite the job's own input: {output}")


def _single(df: DataFrame, single_file: bool) -> DataFrame:
    # One file is meant for small reports only; it funnels the data through one task.
    return df.coalesce(1) if single_file else df


def write_staged_csv(df: DataFrame, path: str, *inputs: str) -> None:
    """Stage rows as delimited text with a header, keeping leading and trailing spaces."""
    ensure_not_input(path, *inputs)
    df.write.mode("overwrite").csv(path, header=True, **CSV_QUOTING)


def write_report_csv(df: DataFrame, path: str, *inputs: str, single_file: bool = False) -> None:
    """Write a report as headerless delimited text."""
    ensure_not_input(path, *inputs)
    _single(df, single_file).write.mode("overwrite").csv(path, header=False, **CSV_QUOTING)


def write_text_lines(df: DataFrame, column: str | Column, path: str, *inputs: str,
                     single_file: bool = False) -> None:
    """Write one text line per row from a string column."""
    ensure_not_input(path, *inputs)
    col = F.col(column) if isinstance(column, str) else column
    _single(df.select(col.alias("value")), single_file).write.mode("overwrite").text(path)
