"""File readers.

Every reader declares its schema: no inference pass over the data, and every column of a
delimited file stays a string until a job parses it with the numeral functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options shared by staging writes and reads: RFC 4180 quoting (a quote inside a quoted
# field is doubled) and no trimming, so keys with stray spaces survive a round trip.
CSV_QUOTING = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Reading: only an unquoted empty field is null; a quoted empty field ("") is the empty
# string. Spark's default null text is the empty string, which would turn both into null,
# so it is replaced by a control character that never occurs in the data.
CSV_READ = {**CSV_QUOTING, "nullValue": "\u0000"}


def table_path(folder: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of a data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def _string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_text_lines(spark: SparkSession, path: str, column: str = "value") -> DataFrame:
    """One row per line of a text file or folder."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_header_csv(spark: SparkSession, path: str, names: Sequence[str],
                    multi_line: bool = True) -> DataFrame:
    """The columns ``names`` of a delimited file with a header line, all strings, whatever their order there.

    The header of the first file says where each column is; a folder whose files differ in it fails
    instead of mixing columns up, and so does a file without one of the names. Quoted empty fields read as
    empty strings. ``multi_line`` allows line breaks inside quoted fields; it reads each file in one task,
    so large inputs should come as many files (as Spark's own writers produce them).
    """
    options = {"header": True, "multiLine": multi_line, "mode": "PERMISSIVE", **CSV_READ}
    header = spark.read.csv(path, **options).columns
    if missing := set(names) - set(header):
        raise ValueError(f"no column {', '.join(sorted(missing))} in the header of {path}: {', '.join(header)}")
    return spark.read.csv(path, schema=_string_schema(header), enforceSchema=False, **options).select(*names)


def read_delimited(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                   multi_line: bool = False) -> DataFrame:
    """A headerless delimited file (for example the space-separated play log)."""
    return spark.read.csv(path, header=False, sep=sep, schema=_string_schema(names), multiLine=multi_line,
                          mode="PERMISSIVE", **CSV_READ)


def read_positional_csv(spark: SparkSession, path: str, names: Sequence[str],
                        multi_line: bool = True) -> DataFrame:
    """Recover fields by position from delimited text with a header line.

    The header is consumed; field i gets ``names[i]``. Quoted commas do not shift later
    fields. An unquoted empty field is an empty string, while fields missing at the end
    of a short line are null. The CSV parser reports both as null, so short lines are
    recognised by the parser's malformed-record column and their field count is taken
    from the raw record with quoted sections removed.
    """
    bad = "_malformed"
    schema = T.StructType(_string_schema(names).fields + [T.StructField(bad, T.StringType(), True)])
    raw = spark.read.csv(path, header=True, schema=schema, multiLine=multi_line, mode="PERMISSIVE",
                         columnNameOfCorruptRecord=bad, enforceSchema=True, **CSV_READ)
    unquoted = F.regexp_replace(F.col(bad), r'"(?:[^"]|"")*"', "")
    present = F.when(F.col(bad).isNull(), F.lit(len(names))).otherwise(
        F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    )
    fields = [
        F.when(F.lit(i) < present, F.coalesce(F.col(n), F.lit(""))).alias(n)
        for i, n in enumerate(names)
    ]
    return raw.select(*fields)
