"""Sessions: runs of events per key separated by gaps longer than a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, event_id: str | None = None) -> DataFrame:
    """One row per session: key, session_no (1, 2, ... per key), session_start, session_end, events.

    A new session starts when the time since the key's previous event exceeds
    ``gap_seconds``. Events are first aggregated into buckets of ``gap_seconds`` per key:
    no gap inside a bucket can exceed the threshold, so a bucket always lies in one session,
    and the aggregate is combined map-side, however many events one key has. Only bucket
    summaries reach the per-key window, and their number is bounded by the key's time span
    divided by the gap, not by its event count. ``events`` counts distinct ``event_id``
    values when given (repeated loads of one event count once), else rows.
    """
    width_us = gap_seconds * 1_000_000
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(width_us)).cast("long")
    counted = F.count_distinct(event_id) if event_id else F.count(F.lit(1))
    buckets = df.where(F.col(ts).isNotNull()).groupBy(key, bucket.alias("_bucket")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), counted.alias("_events"))
    order = Window.partitionBy(key).orderBy("_bucket")
    gap_us = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(order))
    starts = buckets.withColumn("_new", F.when(gap_us.isNull() | (gap_us > width_us), 1).otherwise(0))
    numbered = starts.withColumn(
        "session_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return numbered.groupBy(key, "session_no").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
        F.sum("_events").cast("long").alias("events"))
