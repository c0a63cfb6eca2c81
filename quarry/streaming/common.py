"""Sources, sinks and run helpers shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.sources.versions import versions

BATCH_COLUMN = "batch"


def _exact_glob(path: str) -> str:
    """A glob matching exactly ``path``: the stream source needs a folder or a pattern,
    and ``{name}`` names one file or folder without matching anything else."""
    head, name = posixpath.split(path.rstrip("/"))
    if any(ch in name for ch in "*?[{"):
        return path
    return f"{head}/{{{name}}}"


def stream_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None, as_glob: bool = True, **options: str) -> DataFrame:
    """A stream over the files at ``path`` (a folder, one file, or a glob), with ``schema``.

    ``max_files_per_trigger`` bounds the work of one micro-batch, so a backlog is worked off
    in several commits instead of one large one. The path is turned into a glob naming just
    itself, which lets a single file be streamed; pass ``as_glob=False`` for a folder written
    by another stream's file sink, so that only the files its log committed are read.
    """
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_exact_glob(path) if as_glob else path)


def run_to_end(writer: DataStreamWriter, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Start a query with its checkpoint folder.

    By default it processes everything available now and stops (``availableNow``), which is
    how a scheduled job works off arriving files. A rerun with the same checkpoint resumes
    after the last committed micro-batch. With ``continuous`` the query keeps running and
    is returned for the caller to manage.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def append_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 continuous: bool = False) -> StreamingQuery:
    """Append rows to a file sink; its metadata log commits each micro-batch exactly once."""
    writer = stream.writeStream.outputMode("append").format(fmt).option("path", path)
    return run_to_end(writer, checkpoint, continuous)


def append_changelog(stream: DataFrame, path: str, checkpoint: str, keys: Sequence[str], continuous: bool = False,
                     snapshot_every: int = 100) -> StreamingQuery:
    """Write an aggregating stream's updated rows to a change log under ``path``.

    Each micro-batch writes the groups it changed, with their new values, into its own
    ``batch=<id>`` folder, replacing that folder if the batch is ever replayed after a
    failure, so replays never double count. :func:`read_changelog` gives the current state.
    Every ``snapshot_every`` batches the state of all batches before goes into a snapshot, so that readers need that
    and the batches after it. Earlier batches stay; they are no longer read and can be expired by the store's own rules.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        if batch_id and batch_id % snapshot_every == 0:
            write_snapshot(batch.sparkSession, path, keys, batch_id - 1)  # the stream has committed that one

    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    return run_to_end(writer, checkpoint, continuous)


def _since_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot of a change log and the batches after it."""
    log = spark.read.parquet(path)
    _, complete = versions(spark, f"{path}-snapshots", "upto")
    if not complete:
        return log
    batch, snapshot = next(iter(complete.items()))
    return spark.read.parquet(snapshot).unionByName(log.where(F.col(BATCH_COLUMN) > batch))


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest batch per key; ``max(struct(batch, ...))`` merges map-side like any aggregate."""
    values = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in (*values, BATCH_COLUMN)])


def write_snapshot(spark: SparkSession, path: str, keys: Sequence[str], batch: int) -> None:
    """Save the latest row per key of a change log up to ``batch``, beside the log; nothing if that was begun before."""
    folder = f"{path}-snapshots"
    newest, _ = versions(spark, folder, "upto")
    if newest < batch or not newest:
        state = _latest(_since_snapshot(spark, path).where(F.col(BATCH_COLUMN) <= batch), keys)
        state.write.mode("ignore").parquet(f"{folder}/upto-{batch:012d}")


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The latest row per key of a change log (empty, with ``schema``, if nothing was written)."""
    try:
        log = _since_snapshot(spark, path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return _latest(log, keys).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
