"""Benchmark passages found in training texts through an FM-index of each shard of texts.

The benchmark's windows of consecutive words are the phrases to find. A shard is some texts of one
task, written as word numbers. Only runs of benchmark words that are long enough to hold a phrase
can match, so nothing else is indexed. The index is the Burrows-Wheeler transform of the shard with
a wavelet matrix for ranks: all phrases are searched backward at once, one word a step, and their
occurrences are located by walking back to the nearest sampled suffix position.

Defined results: null texts and texts without words have no words and no hits; benchmark items
without words or without an id are left out; items that share an id count as one; each repeated row
gets its own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import ALNUM, LOWER, runs, sequence_hashes, slices, split

SAMPLE = 16                 # every so many suffix positions are kept
SHARD_WORDS = 1_000_000     # indexed words after which a shard is searched
SHARD_TEXTS = 50_000
BENCHMARK_BYTES = 16 << 20  # benchmark text searched in one pass; a larger one takes several


class FMIndex:
    """Backward search in a sequence of small positive integers."""

    def __init__(self, sequence: np.ndarray):
        text = np.append(sequence, 0)  # the end is smaller than all else
        order = _suffix_array(text)
        last = text[order - 1]
        self.size = len(text)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))  # smaller symbols in the text
        self.sampled = order % SAMPLE == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1
        # Wavelet matrix: per bit from the highest, ones up to each place; zeros then go first.
        self.bits = range(int(text.max()).bit_length() - 1, -1, -1)
        self.ones, self.zeros = [], []
        for bit in self.bits:
            one = (last >> bit & 1).astype(bool)
            self.ones.append(np.concatenate(([0], np.cumsum(one))))
            self.zeros.append(len(one) - int(self.ones[-1][-1]))
            last = np.concatenate((last[~one], last[one]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``end`` of the transform."""
        start = np.zeros_like(end)
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            one = (symbol >> bit & 1).astype(bool)
            start, end = (np.where(one, zeros + ones[at], at - ones[at]) for at in (start, end))
        return end - start

    def previous(self, at: np.ndarray) -> np.ndarray:
        """The row of the suffix one place earlier."""
        symbol, start, place = np.zeros_like(at), np.zeros_like(at), at
        for bit, ones, zeros in zip(self.bits, self.ones, self.zeros):
            one = ones[place + 1] > ones[place]
            symbol |= one.astype(at.dtype) << bit
            start, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (start, place))
        return self.before[symbol] + place - start

    def search(self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, end) rows of the suffixes that start with each phrase: the ``length`` symbols before ``end``."""
        first, end = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for step in range(1, lengths.max(initial=0) + 1):
            on = np.flatnonzero((lengths >= step) & (first < end))
            symbol = symbols[ends[on] - step]
            # Symbols beyond the text's largest don't occur in it.
            known = symbol < len(self.before) - 1
            end[on[~known]] = first[on[~known]]
            on, symbol = on[known], symbol[known]
            first[on] = self.before[symbol] + self.rank(symbol, first[on])
            end[on] = self.before[symbol] + self.rank(symbol, end[on])
        return first, end

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions in the text of the suffixes in ``rows``."""
        position, rows, walked = np.empty(len(rows), np.int64), rows.copy(), 0
        on = np.arange(len(rows))
        while len(on):
            found = self.sampled[rows[on]]
            position[on[found]] = self.samples[self.sample_rank[rows[on[found]]]] + walked
            on = on[~found]
            rows[on] = self.previous(rows[on])
            walked += 1
        return position


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Order of all suffixes, by sorting on prefixes of doubling length."""
    rank, span = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-span] = rank[span:] + 1
        both = rank * (len(text) + int(rank.max()) + 2) + after
        order = np.argsort(both, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(both[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = new
        span *= 2
        if new[-1] == len(text) - 1 or span >= len(text):
            return order


@dataclass
class Phrases:
    """Distinct windows of the benchmark, as places in its texts, so that they take no more room than those."""

    words: np.ndarray     # sorted hashes of the benchmark's words
    symbols: np.ndarray   # number of each word of its texts, from 2 on
    ends: np.ndarray      # of a window in ``symbols``
    lengths: np.ndarray
    owner: np.ndarray     # sorted numbers of windows ...
    items: np.ndarray     # ... with an item's number each
    ids: list[str]

    @classmethod
    def of(cls, texts: list[tuple[str, str]], width: int) -> Phrases:
        hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in slices(pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in texts], pa.string())}), "text"):
            found = split(part.column("text"), ALNUM, LOWER)
            hashes.append(found.hashes)
            counts.append(np.diff(found.first))
        hashes, counts = np.concatenate(hashes), np.concatenate(counts)
        words, number = np.unique(hashes, return_inverse=True)
        ids = sorted({i for i, _ in texts})
        place = {x: n for n, x in enumerate(ids)}
        items = np.array([place[i] for i, _ in texts], np.int64)
        windows = np.where(counts > 0, np.maximum(counts - width, 0) + 1, 0)  # of each text
        text = np.repeat(np.arange(len(counts)), windows)
        starts = np.arange(len(text)) + (np.cumsum(counts) - counts - np.cumsum(windows) + windows)[text]
        ends = starts + np.minimum(counts, width)[text]
        _, first, owner = np.unique(sequence_hashes(hashes, starts, ends), return_index=True, return_inverse=True)
        pairs = np.unique(owner * max(len(ids), 1) + items[text])
        return cls(words, (number + 2).astype(np.int32), ends[first], (ends - starts)[first],
                   pairs // max(len(ids), 1), pairs % max(len(ids), 1), ids)


class _Shard:
    """Texts of one task, of which only runs of benchmark words are kept."""

    def __init__(self, phrases: Phrases):
        self.phrases = phrases
        self.least = int(phrases.lengths.min()) if len(phrases.lengths) else 1
        self.keys: list[pa.Array] = []
        self.words: list[np.ndarray] = []     # per text
        self.symbols: list[np.ndarray] = []   # runs, each followed by a 1
        self.texts: list[np.ndarray] = []     # of each symbol
        self.places: list[np.ndarray] = []    # word position of each symbol in its text
        self.size = self.count = 0

    def add(self, key: pa.Array, text: pa.Array) -> None:
        found = split(text, ALNUM, LOWER)
        known = self.phrases.words
        at = np.searchsorted(known, found.hashes)
        at[at == len(known)] = 0
        match = known[at] == found.hashes if len(known) else np.zeros(len(at), bool)
        starts, ends = runs(match, found.first)
        long = ends - starts >= self.least
        starts, ends = starts[long], ends[long]
        sizes = ends - starts + 1
        if len(starts):
            index = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
            symbols = np.append(at, 0)[index] + 2
            symbols[np.cumsum(sizes) - 1] = 1
            texts = np.repeat(np.searchsorted(found.first, starts, "right") - 1, sizes)
            self.symbols.append(symbols)
            self.texts.append(texts + self.count)
            self.places.append(index - found.first[texts])
            self.size += len(symbols)
        self.keys.append(key)
        self.words.append(np.diff(found.first))
        self.count += len(text)

    def full(self) -> bool:
        return self.size >= SHARD_WORDS or self.count >= SHARD_TEXTS

    def search(self) -> list[pa.Array]:
        """Columns key, n_words, n_hit, items, spans."""
        hits, items, spans = np.zeros(self.count, np.int64), [[] for _ in range(self.count)], [[] for _ in range(self.count)]
        if self.size and len(self.phrases.ends):
            texts, places = np.concatenate(self.texts), np.concatenate(self.places)
            index = FMIndex(np.concatenate(self.symbols))
            first, end = index.search(self.phrases.symbols, self.phrases.ends, self.phrases.lengths)
            times = np.maximum(end - first, 0)
            window = np.repeat(np.arange(len(times)), times)
            rows = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
            at = index.locate(rows)
            cover = np.zeros(len(texts) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + self.phrases.lengths[window], -1)
            hit = np.cumsum(cover[:-1]) > 0
            hits = np.bincount(texts[hit], minlength=self.count)
            for lo, hi in zip(*runs(hit, np.array([0, len(hit)]))):
                spans[texts[lo]].append({"start": int(places[lo]), "end": int(places[hi - 1]) + 1})
            seen = np.unique(texts[at] * len(times) + window)
            text, window = seen // len(times), seen % len(times)
            lo, hi = (np.searchsorted(self.phrases.owner, window, side) for side in ("left", "right"))
            pairs = np.repeat(text, hi - lo) * len(self.phrases.ids) + self.phrases.items[
                np.arange((hi - lo).sum()) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)]
            for pair in np.unique(pairs).tolist():
                items[pair // len(self.phrases.ids)].append(self.phrases.ids[pair % len(self.phrases.ids)])
        return [pa.concat_arrays(self.keys), pa.array(np.concatenate(self.words), pa.int64()), pa.array(hits, pa.int64()),
                pa.array(items, pa.list_(pa.string())), pa.array(spans, _SPANS)]


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def _search(docs: DataFrame, phrases: Phrases, key: str, text: str) -> DataFrame:
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(phrases)
        names = [key, "n_words", "n_hit", "items", "spans"]
        for batch in batches:
            for part in slices(batch, "text"):
                shard.add(part.column(0), part.column("text"))
                if shard.full():
                    yield pa.RecordBatch.from_arrays(shard.search(), names=names)
                    shard = _Shard(phrases)
        if shard.count:
            yield pa.RecordBatch.from_arrays(shard.search(), names=names)

    return rows.mapInArrow(search, f"`{key}` {kind}, {_RESULT}")


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 13, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_words, n_hit (words inside a passage), items (sorted ids of
    the items met) and spans (merged word ranges to remove).

    A passage is ``width`` consecutive words of an item, or all words of a shorter one. The phrases go
    to every task, so a benchmark of more than ``BENCHMARK_BYTES`` is searched in several parts and the
    parts' results are joined by text.
    """
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    if parts == 1:
        return _search(docs, Phrases.of([tuple(r) for r in items.collect()], width), key, text)
    keyed = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash")).alias("_key"), F.col(text).alias("text"))
    found = None
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        one = _search(keyed, Phrases.of([tuple(r) for r in some.collect()], width), "_key", "text")
        found = one if found is None else found.unionAll(one)
    inside = F.flatten(F.collect_list(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    merged = found.groupBy("_key").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(inside)).alias("words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / parts).cast("int").alias("copies"))
    starts = F.filter("words", lambda w, i: F.coalesce(F.get("words", i - 1) != w - 1, F.lit(True)))
    ends = F.filter("words", lambda w, i: F.coalesce(F.get("words", i + 1) != w + 1, F.lit(True)))
    return merged.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("_key.key").alias(key), "n_words", F.size("words").cast("long").alias("n_hit"), "items",
        F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end"))).alias("spans"))


def report(found: DataFrame, share: int = 20) -> DataFrame:
    """``found`` with its items as a count and a digest, and whether a text is contaminated: at least
    one in ``share`` of its words lies in benchmark passages."""
    return found.withColumns({
        "n_items": F.size("items").cast("long"),
        "items_sha256": F.sha2(F.array_join(F.array_sort("items"), ","), 256),
        "contaminated": (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))})
