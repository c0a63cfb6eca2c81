"""Readers and writers: Parquet tables, text, delimited text, JDBC and the catalog."""

from quarry.sources.catalog import list_tables
from quarry.sources.files import (
    read_delimited,
    read_header_csv,
    read_positional_csv,
    read_table,
    read_text_lines,
    table_path,
)
from quarry.sources.jdbc import jdbc_bounds, read_jdbc_ranges
from quarry.sources.sinks import (
    ensure_not_input,
    write_report_csv,
    write_staged_csv,
    write_text_lines,
)

__all__ = [
    "list_tables", "read_delimited", "read_header_csv", "read_positional_csv", "read_table",
    "read_text_lines", "table_path", "jdbc_bounds", "read_jdbc_ranges", "ensure_not_input", "write_report_csv",
    "write_staged_csv", "write_text_lines",
]
