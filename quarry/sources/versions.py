"""Folders written one after another below one path, each complete once its writer has left the success marker."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _children(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of everything in a folder by its name; empty if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return {x.getPath().getName(): x.getPath().toString() for x in files.listStatus(path)} if files.exists(path) else {}


def versions(spark: SparkSession, folder: str, name: str) -> tuple[int, dict[int, str]]:
    """The highest number of a version ``<name>-<number>`` below ``folder``, and the paths of the complete ones, newest first.

    A folder that holds other data but no version is not taken for an empty one.
    """
    found = _children(spark, folder)
    numbers = {int(child.removeprefix(f"{name}-")): path for child, path in found.items() if child.startswith(f"{name}-")}
    if found and not numbers:
        raise ValueError(f"{folder} holds something other than versions named {name}")
    complete = {n: path for n, path in sorted(numbers.items(), reverse=True) if "_SUCCESS" in _children(spark, path)}
    return max(numbers, default=0), complete


def newest_parts(spark: SparkSession, complete: dict[int, str], column: str) -> dict[str, str]:
    """Of versions partitioned by ``column``, newest first: the newest folder of each of its values."""
    parts: dict[str, str] = {}
    for path in complete.values():
        for child, part in _children(spark, path).items():
            if child.startswith(f"{column}="):
                parts.setdefault(child.removeprefix(f"{column}="), part)
    return parts
