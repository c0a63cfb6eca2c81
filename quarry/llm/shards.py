"""Which hashes occur more than once in a corpus, answered for each shard of its texts.

Texts are dealt into shards by their id, or a number if they have none, so copies of one text lie in many shards. A shard sends each
of its distinct hashes once, packed as sorted numbers, to the bucket of the hash; a bucket counts them
and sends each shard those of its hashes that are repeated. However often something is repeated, a
bucket gets it at most once per shard. The number of shards and buckets follows the size of the corpus,
so neither grows.

The texts are shuffled once: every step that reads them uses the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import U64
from quarry.operators.reuse import reuse
from quarry.session import run_folder

SHARD_BYTES = 8 << 20    # of text
BUCKET_BYTES = 24 << 20  # of text whose hashes one bucket gets
NOTES = "shard int, bucket int, hashes binary, levels binary"


@dataclass
class Shards:
    """Texts as (shard, key, text), dealt out by shard."""

    texts: DataFrame
    count: int
    buckets: int

    def each(self, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str, notes: DataFrame | None = None) -> DataFrame:
        """Apply ``function`` to every shard's texts and the notes sent to it."""
        if notes is None:
            return self.texts.groupBy("shard").applyInArrow(lambda texts: function(texts, None), schema)
        sent = notes.repartition(self.count, "shard").groupBy("shard")
        return self.texts.groupBy("shard").cogroup(sent).applyInArrow(function, schema)


def deal(docs: DataFrame, key: str, text: str) -> Shards:
    """Deal the texts of ``docs`` into shards by id; rows without an id by a number that each gets.

    A row must fall into the same shard whenever it is read, so rows are written with their numbers first.
    """
    size, nameless = docs.agg(F.sum(F.octet_length(text)), F.count_if(F.col(key).isNull())).first()
    size = size or 0
    count = int(size // SHARD_BYTES) + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shard = lambda by: F.pmod(F.xxhash64(F.xxhash64(by)), F.lit(count)).cast("int").alias("shard")
    texts = rows.select(shard("key"), "key", "text")
    if nameless:
        numbered = reuse(rows.where("key is null").withColumn("number", F.monotonically_increasing_id()),
                         "checkpoint", run_folder(docs.sparkSession, "nameless"))
        texts = texts.where("key is not null").unionAll(numbered.select(shard("number"), "key", "text"))
    return Shards(texts.repartition(count, "shard"), count, int(size // BUCKET_BYTES) + 1)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> U64(32)) * U64(buckets) >> U64(32)


def short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Hashes cut to 32 bits within their bucket, the bucket's number above them.

    Two different hashes agree with a chance of one in 2**32 per hash of the bucket, at any size of the
    corpus; for use where a false match only costs a further check.
    """
    return _bucket(hashes, buckets) << U64(32) | (hashes & U64(0xFFFFFFFF))


def contains(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``keys``; most are ruled out by a small table."""
    if not len(keys):
        return np.zeros(len(values), bool)
    bits = U64(max(10, int(len(keys) * 8).bit_length()))
    spread = lambda x: x * U64(0x9E3779B97F4A7C15) >> U64(64) - bits
    table = np.zeros(1 << int(bits), bool)
    table[spread(keys)] = True
    found = table[spread(values)]
    maybe = np.flatnonzero(found)
    at = np.searchsorted(keys, values[maybe])
    at[at == len(keys)] = 0
    found[maybe] = keys[at] == values[maybe]
    return found


def send(shard: int, hashes: np.ndarray, buckets: int, whole: bool, anchors: np.ndarray | None = None) -> pa.Table:
    """Rows that carry a shard's hashes to their buckets.

    ``hashes``: as often as they occur. ``whole``: 64-bit hashes, else those of ``short``. ``anchors``: if
    given, a hash only counts as repeated if it is some shard's anchor.
    """
    kind = np.uint64 if whole else np.uint32
    columns = {}
    parts = dict(zip(("hashes", "counts"), np.unique(hashes, return_counts=True)))
    groups = {"once": parts["hashes"][parts["counts"] == 1], "more": parts["hashes"][parts["counts"] > 1],
              "anchors": np.unique(anchors) if anchors is not None else np.zeros(0, U64)}
    for name, sorted_hashes in groups.items():
        bucket = _bucket(sorted_hashes, buckets) if whole else sorted_hashes >> U64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1).astype(U64))
        packed = sorted_hashes.astype(kind)
        columns[name] = [packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    rows = pa.table({"shard": pa.array(np.full(buckets, shard), pa.int32()), "bucket": pa.array(np.arange(buckets), pa.int32()),
                     **{k: pa.array(v, pa.binary()) for k, v in columns.items()}})
    return rows.filter(pa.array([bool(a or b) for a, b in zip(columns["once"], columns["more"])]))


SENT = "shard int, bucket int, once binary, more binary, anchors binary"


def repeated(sent: DataFrame, whole: bool, anchored: bool = False, levelled: bool = False) -> DataFrame:
    """Notes to each shard with those of its hashes that occur at least twice in all.

    ``levelled``: with how common each is, as the logarithm of the number of shards that sent it.
    """
    kind = np.uint64 if whole else np.uint32

    def count(rows: pa.Table) -> pa.Table:
        read = lambda name: [np.frombuffer(x, kind) for x in rows.column(name).to_pylist()]
        once, more = read("once"), read("more")
        every = np.sort(np.concatenate([*once, *more, *more]))
        live = np.unique(every[1:][every[1:] == every[:-1]])
        if anchored:
            live = live[np.isin(live, np.concatenate(read("anchors")))]
        times = np.searchsorted(every, live, "right") - np.searchsorted(every, live)
        level = np.log2(np.maximum(times, 1)).astype(np.uint8)
        live = live.astype(U64)
        back, levels = [], []
        for a, b in zip(once, more):
            mine = np.concatenate((a, b)).astype(U64)
            mine = np.sort(mine[contains(live, mine)])
            back.append(mine.astype(kind).tobytes())
            levels.append(level[np.searchsorted(live, mine)].tobytes() if levelled else None)
        return pa.table({"shard": rows.column("shard"), "bucket": rows.column("bucket"),
                         "hashes": pa.array(back, pa.binary()), "levels": pa.array(levels, pa.binary())})

    return sent.groupBy("bucket").applyInArrow(count, NOTES)


def received(notes: pa.Table, whole: bool) -> np.ndarray:
    """The sorted hashes that notes carry, in the form in which they were sent."""
    parts = []
    notes = notes.sort_by("bucket")  # buckets are ranges of the hashes, so the parts follow each other
    for bucket, data in zip(notes.column("bucket").to_pylist(), notes.column("hashes").to_pylist()):
        hashes = np.frombuffer(data, np.uint64 if whole else np.uint32).astype(U64)
        parts.append(hashes if whole else hashes | U64(bucket << 32))
    return np.concatenate(parts) if parts else np.zeros(0, U64)


def levels(notes: pa.Table) -> np.ndarray:
    """How common the hashes of ``received`` are, in its order."""
    return np.frombuffer(b"".join(notes.sort_by("bucket").column("levels").to_pylist()), np.uint8)


def text_slices(texts: pa.Table, cut: Callable) -> Iterator[pa.RecordBatch]:
    for batch in texts.to_batches():
        yield from cut(batch, "text")
