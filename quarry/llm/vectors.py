"""Near-duplicate embeddings by Euclidean locality-sensitive hashing and an exact cosine check.

Unit vectors are hashed by quantised projections on random Gaussian directions, whose distribution
is stable: the chance that two vectors share a cell depends only on their distance. Several
projections make a table's key, several tables make it unlikely that a close pair never meets. Only
vectors with an equal label, key and table are compared, each pair in the first table where it meets.

The number of projections follows the size of the largest label, so that unrelated vectors rarely
meet, and the number of tables follows from the recall asked for at the threshold itself; closer
pairs are found with a higher chance.

Equal vectors are compared once, for all their copies. A key that very many vectors share is split into cells, and each pair of cells is compared in its own
group; so no task holds more than two cells and no link is written as a row.

Defined results: vectors that are null, zero or hold a null or non-finite component, and those
without a label, link with nothing. Rows of one id count as one vector; of different ones, the greatest that can link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import components
from quarry.llm.words import U64, mix
from quarry.operators.reuse import reuse
from quarry.session import run_folder

WIDTH = 2.0   # of a quantised cell, for unit vectors
CELL = 1000   # vectors of one key compared with one another at once


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that one projection puts two vectors at ``distance`` into one cell."""
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """(projections per table, tables) for ``vectors`` vectors to be compared with one another."""
    near, far = meeting_chance(math.sqrt(2 - 2 * threshold)), meeting_chance(math.sqrt(2))
    projections = max(4, math.ceil(math.log(max(vectors, 1)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


@lru_cache(maxsize=8)
def _directions(width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions to project on and offsets, the same in every task."""
    draw = np.random.default_rng(11)
    return draw.normal(size=(width, count)), draw.uniform(0, WIDTH, count)


def _units(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors as rows, shorter ones followed by zeros, and their lengths."""
    lengths = np.diff(vectors.offsets.to_numpy())
    unit = np.zeros((len(lengths), lengths.max(initial=0)))
    unit[np.arange(unit.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    unit /= np.abs(unit).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True)), lengths


def _hashes(unit: np.ndarray, lengths: np.ndarray, projections: int, tables: int) -> np.ndarray:
    """One 64-bit key per vector and table; vectors of different lengths never share one."""
    keys = np.zeros((len(unit), tables), U64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        directions, offsets = _directions(int(length), projections * tables)
        cells = np.floor((unit[at, :length] @ directions + offsets) / WIDTH).astype(np.int64)
        for i in range(projections):
            keys[at] = mix(keys[at] * U64(31) + cells[:, i::projections].astype(U64))
        keys[at] ^= U64(length)
    return keys.view(np.int64)


def _pairs_of(sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair (i < j) of places within each group of consecutive places."""
    partners = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)  # earlier places of the group
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
    j = np.repeat(at, partners)
    i = np.arange(len(j)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(at - partners, partners)
    return i, j


def _roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest place that each of n places reaches through the links (i, j)."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[i], root[j])
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(rows: pa.Table, threshold: float, projections: int, tables: int) -> pa.RecordBatch:
    """Links within groups of rows (sorted by group): per row its new links and its smallest id reached."""
    ids, copies, table, side, group = (rows.column(name).to_numpy() for name in ("id", "copies", "table", "side", "group"))
    unit, lengths = _units(rows.column("vector").combine_chunks())
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(group)))
    found_i, found_j = [], []
    small = sizes <= 64
    cuts = np.searchsorted(np.cumsum(sizes[small] ** 2), np.arange(0, int((sizes[small] ** 2).sum()) + 400_000, 400_000), "right")
    for lo, hi in zip(cuts[:-1], np.maximum(cuts[1:], cuts[:-1])):
        i, j = _pairs_of(sizes[small][lo:hi], starts[small][lo:hi])
        keep = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
        found_i.append(i[keep])
        found_j.append(j[keep])
    for start, size in zip(starts[~small], sizes[~small]):
        some = unit[start:start + size]
        i, j = np.nonzero(np.triu(some @ some.T >= threshold, 1))
        found_i.append(i + start)
        found_j.append(j + start)
    i, j = np.concatenate(found_i).astype(np.int64), np.concatenate(found_j).astype(np.int64)
    across = (side[i] != side[j]) | (side[i] < 0)  # pairs within a cell are compared in its own group
    i, j = i[across], j[across]
    on = np.unique(np.concatenate((i, j)))
    keys = _hashes(unit[on], lengths[on], projections, tables)  # cheaper than to send them along
    i_on, j_on = np.searchsorted(on, i), np.searchsorted(on, j)
    first = np.ones(len(i), bool)
    for t in range(table.max(initial=0)):
        first &= ~((keys[i_on, t] == keys[j_on, t]) & (t < table[i]))
    i_new, j_new = i[first], j[first]
    links = np.bincount(i_new, copies[j_new], len(ids)) + np.bincount(j_new, copies[i_new], len(ids))
    root = _roots(len(ids), i, j)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return pa.RecordBatch.from_pydict({"id": ids[on], "links": links[on].astype(np.int64), "reached": least[root[on]]})


def link_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.97, key: str = "vec_id",
                 vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per distinct id: key, n_links (other vectors linked directly), component_id (smallest id
    reachable by links) and kept (whether it is that one)."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "vectors")
    single = vectors.schema[vector].dataType.elementType == T.FloatType()  # half the volume
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                          F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"))
    sound = F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists(
        "vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.where(F.coalesce(sound, F.lit(False)) & F.col("id").isNotNull())
    rows = reuse(rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "checkpoint", f"{folder}/rows")
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    projections, tables = table_sizes(largest, threshold, recall)

    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _hashes(*_units(batch.column("vector")), projections, tables)
            offsets = np.arange(len(keys) + 1, dtype=np.int32) * tables
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, keys.ravel())], names=[*batch.schema.names, "keys"])

    alike = rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    hashed = reuse(alike.mapInArrow(hash_all, T.StructType([*alike.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))])),
                   "checkpoint", f"{folder}/hashed")
    member = hashed.select("id", "label", F.posexplode("keys").alias("table", "bucket"))
    by = ["label", "table", "bucket"]
    shared = member.groupBy(*by).count().where("count > 1")
    cells = F.ceil(F.col("count") / CELL).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("cells")).cast("int")
    # A key of c cells has a group for each cell and for each pair of cells.
    placed = member.join(shared.withColumn("cells", cells), by).withColumn("mine", mine).select(
        "id", "table", "mine", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"), *by[::2])
    groups = placed.select("id", "table", F.when(F.col("mine") == F.col("other"), -1).otherwise(F.col("mine")).alias("side"),
                           F.xxhash64(*by, F.least("mine", "other"), F.greatest("mine", "other")).alias("group"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):  # the rows come sorted by group
            if batch is not None:
                held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if held is None or not held.num_rows:
                continue
            group = held.column("group").to_numpy()
            whole = len(group) if batch is None else int(np.searchsorted(group, group[-1]))  # the last may go on
            if whole and (batch is None or whole > 2000):
                yield _compare(held.slice(0, whole), threshold, projections, tables)
                held = held.slice(whole)

    met = groups.join(hashed.select("id", "copies", "vector"), "id").repartition("group").sortWithinPartitions("group")
    links = reuse(met.mapInArrow(compare, "id long, links long, reached long"), "checkpoint", f"{folder}/links")
    reached = components(links.select(F.col("id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    # What was found for a vector holds for all its copies, which link with one another too.
    found = hashed.select("id", "label", "vector", "copies").join(counted, "id", "left").join(reached, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    linked = rows.join(found.where("n_links > 0"), ["label", "vector"]).select("id", "n_links", "component")
    everyone = vectors.select(F.col(key).cast("long").alias("id")).distinct()
    return everyone.join(linked, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))
