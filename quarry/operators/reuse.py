"""Reuse of an intermediate result that feeds more than one computation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import shared_root


def reuse(df: DataFrame, mode: str | None, folder: str | None = None) -> DataFrame:
    """Make ``df`` cheap to read twice.

    ``None`` recomputes it for every use. ``"checkpoint"`` writes it once as Parquet to ``folder`` (a
    shared, reliable location) and returns a frame read back from there, which also cuts the lineage so
    a lost executor never triggers recomputation of the upstream plan. Without a ``folder`` it uses
    Spark's own reliable checkpoint under the session's checkpoint directory. A frame kept in memory
    would outlive the job and answer for later runs; jobs that want one persist it and release it.
    """
    if mode is None:
        return df
    if mode == "checkpoint":
        if not folder:
            shared_root(df.sparkSession)
            return df.checkpoint(eager=True)
        df.write.mode("overwrite").parquet(folder)
        return df.sparkSession.read.parquet(folder)
    raise ValueError(f"unknown reuse mode: {mode}")
