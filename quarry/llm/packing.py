"""Packing of tokenised documents into training sequences of a fixed window.

Documents longer than the window are cut at multiples of it; what is left of them, and all shorter
ones, stay whole. Only the histogram of piece lengths matters for the plan, so it is made on the
driver from at most one number per length: shallow combinations of lengths that fill the window
exactly are enumerated, a non-negative least-squares fit finds how often to repeat each so that
together they use up the histogram, the repeats are rounded down, and the pieces left over are
packed greedily, largest first. The plan says which ranks of which length go to which sequences;
Spark ranks the pieces of each length and looks their places up.

Defined results: a null text counts as empty and gives one piece with only the end token; repeated
rows are packed once each; an empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.operators.reuse import reuse
from quarry.session import run_folder

MAX_WORDS = 350_000  # words whose ids a Python worker keeps, and as many again that it knew before
IDLE = 3             # seconds without a task after which it gives them up
RANKED = 5_000       # pieces of one length ranked in one window partition


# Lines of letters that case folding maps one to one and normalisation leaves alone, then punctuation that
# forms one run of its own. Apostrophes are left out, since "'s" is a run.
_PLAIN_WORDS = re.compile(r"^(([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*))$", re.MULTILINE).findall


class WordEncoder:
    """Token ids as little-endian unsigned 32-bit bytes, kept per word.

    For tokenizers that fold case, drop white space, encode runs of letters, digits and other characters
    one by one and mark the last token of each run: a text's ids are then those of its words in a row.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {"": b""}
        self.before: dict[str, bytes] = {}
        mark = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        if not mark:
            raise ValueError("the tokenizer does not mark the ends of words")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words``; those of letters only are encoded as one text and cut at their ends."""
        plain = _PLAIN_WORDS("\n".join(words))
        cores = [core.lower() for _, core, _ in plain]
        letters = list(set(cores).difference(self.known))
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        data = ids.tobytes()
        self.known.update((w, data[a:b]) for w, a, b in zip(letters, [0, *ends], ends))
        others = list(words.difference(w for w, _, _ in plain).union(tail for _, _, tail in plain).difference(self.known))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, np.array(x.ids, "<u4").tobytes()) for w, x in zip(others, found))
        self.known.update({w: self.known[core] + self.known[tail] for (w, _, tail), core in zip(plain, cores)})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        if len(self.known) > MAX_WORDS:  # what is used again comes back from the words known before, the rest is forgotten
            self.known, self.before = {"": b""}, self.known
        words = [text.replace("\n", " ").split(" ") if text else [] for text in texts]
        new = set().union(*words).difference(self.known)
        again = {w: self.before[w] for w in new if w in self.before}  # an intersection would go through all words known before
        self.known.update(again)
        new.difference_update(again)
        if new:
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


_kept: dict[str, WordEncoder] = {}  # the encoder of a Python worker, shared by the tasks it runs
_release: list[Timer] = []


@contextmanager
def _encoder(tokenizer_json: str) -> Iterator[WordEncoder]:
    """The worker's encoder. It is given up when no task has used it for ``IDLE`` seconds, so that later
    stages have its memory."""
    while _release:
        _release.pop().cancel()
    if tokenizer_json not in _kept:
        _kept.clear()
        _kept[tokenizer_json] = WordEncoder(tokenizer_json)
    try:
        yield _kept[tokenizer_json]
    finally:
        _release.append(Timer(IDLE, _kept.clear))
        _release[-1].daemon = True
        _release[-1].start()


def cut_pieces(docs: DataFrame, tokenizer_path: str, window: int, end_id: int, key: str = "doc_id",
               text: str = "text") -> DataFrame:
    """(key, start, length, ids_crc32, doc_tokens) of the pieces of every document."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _encoder(tokenizer_json) as encoder:
            for batch in batches:
                for part in slices(batch, "text"):
                    row, start, length, crc, total = [], [], [], [], []
                    for i, body in enumerate(encoder.encode(part.column("text").to_pylist())):
                        ids = body + end
                        for at in range(0, len(ids), 4 * window):
                            piece = ids[at:at + 4 * window]
                            row.append(i)
                            start.append(at // 4)
                            length.append(len(piece) // 4)
                            crc.append(zlib.crc32(piece))
                            total.append(len(ids) // 4)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                        names=[key, "start", "length", "ids_crc32", "doc_tokens"])

    return rows.mapInArrow(cut, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def fillings(lengths: np.ndarray, window: int, partners: int = 8) -> np.ndarray:
    """Combinations of up to three distinct lengths with repeats that sum to ``window``.

    ``lengths``: present lengths, the most frequent first. Rows are (length, times) three times over,
    unused places zero: a length repeated as often as it fits with one that fills the rest, and a pair
    with a third that fills the rest.
    """
    present = np.zeros(window + 1, bool)
    present[lengths] = True
    rows = set()
    for a in lengths.tolist():
        for times in {1, 2, 3, window // a}:
            rest = window - times * a
            if rest == 0:
                rows.add(((a, times),))
            elif rest > 0 and present[rest] and rest != a:
                rows.add(tuple(sorted(((a, times), (rest, 1)))))
        for b in lengths[:partners].tolist():
            rest = window - a - b
            if rest > 0 and present[rest] and len({a, b, rest}) == 3:
                rows.add(tuple(sorted(((a, 1), (b, 1), (rest, 1)))))
    return np.array([[*sum(r, ()), *[0] * (6 - 2 * len(r))] for r in sorted(rows)], np.int64).reshape(-1, 3, 2)


def repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative x that minimises the squared difference of the lengths used and the histogram.

    Multiplicative updates keep x non-negative and never raise the error.
    """
    length, times = patterns[..., 0], patterns[..., 1].astype(float)
    wanted = (times * histogram[length]).sum(axis=1)
    x = np.full(len(patterns), max(1.0, histogram.sum() / max(1, len(patterns)) / 2))
    for _ in range(rounds):
        used = np.bincount(length.ravel(), (times * x[:, None]).ravel(), len(histogram))
        x *= wanted / np.maximum((times * used[length]).sum(axis=1), 1e-12)
    return x


def plan(histogram: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Places for every piece, and the number of sequences.

    ``histogram[n]``: pieces of length n, up to ``window``. Rows of the result are (length, first rank,
    times per sequence, first sequence, offset): ranks from the first on fill the sequences in turn.
    """
    left = histogram.astype(np.int64).copy()
    taken = np.zeros_like(left)
    places, sequences = [], 0

    def use(lengths: list[tuple[int, int]], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, each in lengths:
            places.append((length, taken[length], each, sequences, offset))
            taken[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequences += times

    present = np.flatnonzero(left)
    patterns = fillings(present[np.argsort(-left[present], kind="stable")], window)
    if len(patterns):
        for row, x in zip(patterns.tolist(), np.floor(repeats(patterns, left.astype(float)))):
            lengths = [(n, each) for n, each in row if each]
            if (times := min(int(x), *(left[n] // each for n, each in lengths))) > 0:
                use(lengths, int(times))
    open_lengths = np.flatnonzero(left).tolist()
    while open_lengths:
        lengths, room, limit = [], window, len(open_lengths)
        while at := bisect_right(open_lengths, room, 0, limit):
            length = open_lengths[at - 1]
            each = int(min(left[length], room // length))
            lengths.append((length, each))
            room -= each * length
            limit = at - 1
        use(lengths, int(min(left[n] // each for n, each in lengths)))
        for n, _ in lengths:
            if not left[n]:
                open_lengths.remove(n)
    return np.array(places, np.int64).reshape(-1, 5), sequences


def pack(pieces: DataFrame, window: int, key: str = "doc_id") -> DataFrame:
    """``pieces`` with sequence_id and offset. They are read more than once, so pass written ones."""
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row per length
        histogram[row["length"]] = row["count"]
    places, _ = plan(histogram, window)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    # Ranks of a frequent length are counted in cells, each shifted by what the cells before it hold.
    cells = F.split(F.lit(",".join(map(str, histogram // RANKED + 1))), ",").cast("array<int>")  # by length
    spread = pieces.withColumn("_cell", F.pmod(F.xxhash64(key, "start"), F.get(cells, F.col("length").cast("int"))))
    before = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = spread.groupBy("length", "_cell").count().select(
        "length", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    order = Window.partitionBy("length", "_cell").orderBy(key, "start", "ids_crc32")
    ranked = spread.withColumn("_rank", F.row_number().over(order)).join(shifts, ["length", "_cell"]).select(
        *pieces.columns, (F.col("_rank") - 1 + F.col("_shift")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One sorted number per place: its length, then its first rank.
        starts = (places[:, 0] << 40) + places[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, first, each, sequence, offset = places[np.searchsorted(starts, (length << 40) + rank, "right") - 1].T
            sequence = sequence + (rank - first) // each
            offset = offset + (rank - first) % each * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every document, write its pieces once to the run's folder, and place them."""
    pieces = cut_pieces(docs, tokenizer_path, window, end_id, key, text)
    return pack(reuse(pieces, "checkpoint", run_folder(docs.sparkSession, "packing")), window, key)
