"""Calendar dates of timestamps, independent of the session's time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def moment(when: datetime) -> Column:
    """A point in time given with its time zone, as a timestamp literal that filters can push down."""
    if when.tzinfo is None:
        raise ValueError(f"no time zone in {when}")
    return F.timestamp_micros(F.lit(round(when.timestamp() * 1_000_000)))
