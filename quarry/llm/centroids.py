"""Vectors clustered around centroids, in exact integers.

The nearest centroid is searched outward from the vector's own mean among centroids sorted by theirs. The
squared distance of two vectors is at least their length times the squared difference of their means, and that
plus the squared difference of their deviations; so the first bound ends the search on a side, the second
skips a centroid, and only the others are compared component by component. Components are scaled to integers
first, so results don't depend on the order in which Spark adds them up.

Every round reads the vectors once and brings one sum per centroid and component to the driver.

Defined results: vectors that are null, of another length, or that hold a null or non-finite component or one
of ``LARGEST`` or more, whose squared distances would not fit a long, are left out. Repeated rows each count. With
fewer vectors than centroids asked for, each is one; an empty table has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 27  # of a scaled component


def _scaled(vectors: DataFrame, key: str, vector: str, length: int, scale: int) -> DataFrame:
    """(key, vector) of the usable rows, components still unscaled."""
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale)
    return vectors.select(F.col(key), F.col(vector).cast("array<double>").alias("vector")).where(
        (F.size("vector") == length) & F.forall("vector", sound))


def _integers(column: pa.Array, length: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * values.reshape(-1, length)).astype(np.int64)


def _moments(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean of each row's components, and the length of what is left without it."""
    mean = x.mean(axis=1)
    return mean, np.sqrt(((x - mean[:, None]) ** 2).sum(axis=1))


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each row of ``x``; ties go to the smaller number."""
    numbers = np.argsort(centroids.mean(axis=1), kind="stable")
    ordered = centroids[numbers]
    (mean, deviation), (own_mean, own_deviation) = _moments(ordered), _moments(x)
    best, found = np.full(len(x), np.iinfo(np.int64).max), np.full(len(x), len(centroids))
    start = np.searchsorted(mean, own_mean)
    sides = {1: (np.arange(len(x)), start), -1: (np.arange(len(x)), start - 1)}  # rows still searching, and where
    while any(len(rows) for rows, _ in sides.values()):
        for step, (rows, at) in sides.items():
            inside = (at >= 0) & (at < len(ordered))
            rows, at = rows[inside], at[inside]
            least = x.shape[1] * (own_mean[rows] - mean[at]) ** 2
            reach = best[rows] * (1 + 1e-9) + 1  # the bounds are rounded, the distances are not
            near = least <= reach  # further out the means differ even more
            rows, at, least, reach = rows[near], at[near], least[near], reach[near]
            close = least + (own_deviation[rows] - deviation[at]) ** 2 <= reach
            some, number = rows[close], numbers[at[close]]
            distance = ((x[some] - centroids[number]) ** 2).sum(axis=1)
            better = (distance < best[some]) | (distance == best[some]) & (number < found[some])
            best[some[better]], found[some[better]] = distance[better], number[better]
            sides[step] = rows, at + step
    return found, best


def fit(vectors: DataFrame, count: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3,
        key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Integer centroids of ``vectors``, one row each, after a fixed number of rounds.

    The first centroids are the vectors whose ids have the smallest hashes. In every round each centroid
    moves to the mean of the vectors nearest to it, rounded down; one without any stays.
    """
    rows = _scaled(vectors, key, vector, length, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = [r["vector"] for r in rows.orderBy(drawn, "vector").limit(count).collect()]
    centroids = np.floor(scale * np.array(first, float).reshape(-1, length)).astype(np.int64)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, scale)
    return centroids


def _moved(rows: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    length = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), length + 1), np.int64)  # the last column counts the vectors
        for batch in batches:
            if batch.num_rows:
                x = _integers(batch.column("vector"), length, scale)
                number, _ = nearest(x, centroids)
                order = np.argsort(number)
                present, starts = np.unique(number[order], return_index=True)
                sums[present, :-1] += np.add.reduceat(x[order], starts)
                sums[present, -1] += np.diff(starts, append=len(x))
        number, component = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(component), pa.array(sums[number, component])],
                                         names=["cluster", "component", "total"])

    added = rows.select("vector").mapInArrow(add_up, "cluster long, component long, total long")
    sums = np.zeros((len(centroids), length + 1), np.int64)
    for cluster, component, total in added.groupBy("cluster", "component").agg(F.sum("total")).collect():
        sums[cluster, component] = total
    moved, counts = centroids.copy(), sums[:, -1:]
    full = counts[:, 0] > 0
    moved[full] = sums[full, :-1] // counts[full]
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray, scale: int = 1024, key: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """One row (key, cluster, distance) per usable vector: its nearest centroid and the squared distance to it."""
    rows = _scaled(vectors, key, vector, centroids.shape[1], scale)
    kind = rows.schema[0].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_integers(batch.column("vector"), centroids.shape[1], scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=[key, "cluster", "distance"])

    return rows.mapInArrow(place, f"`{key}` {kind}, cluster int, distance long")


def summary(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """One row (cluster, vectors, cluster_inertia, inertia, centroid) per centroid.

    ``cluster_inertia`` adds up the squared distances to the centroid, ``inertia`` those to all; null if beyond a long.
    """
    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    found = {r["cluster"]: (r["n"], r["inertia"]) for r in assigned.groupBy("cluster").agg(
        F.count("*").alias("n"), exact.alias("inertia")).collect()}  # a row per centroid
    counted = [found.get(number, (0, 0)) for number in range(len(centroids))]
    total = sum(int(inertia) for _, inertia in counted)
    fits = lambda value: int(value) if value < 1 << 63 else None
    return assigned.sparkSession.createDataFrame(
        [(number, n, fits(inertia), fits(total), centroid)
         for number, ((n, inertia), centroid) in enumerate(zip(counted, centroids.tolist()))],
        "cluster int, vectors long, cluster_inertia long, inertia long, centroid array<long>")
