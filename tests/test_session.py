"""The shared folder for staging, checkpoints and outputs."""

from __future__ import annotations

from quarry.session import run_folder, shared_root


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(root + "/") and second.startswith(root + "/")
    assert spark.sparkContext.getCheckpointDir() is not None
