"""Removal of word sequences that occur more than once in a corpus.

Any window of at least 2 * block - 1 words holds a whole block of a grid laid over its text. So the
blocks of the grid, which don't overlap, serve as anchors: every rolling window of a block's length
probes them, and a hit on a block of another place marks a possible repeat. Around hits, windows of
full length are compared with each other, and overlapping repeated ones join into maximal repeats.

Defined results: null texts and texts without words have no words and keep nothing; texts shorter than
a window keep all words; copies of a text, and repeated rows, count as repeats of each other.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.shards import SENT, contains, deal, received, repeated, send, short, text_slices
from quarry.llm.words import U64, Words, slices, split


def _covered(at: np.ndarray, width: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in one of the ranges of ``width`` that start at ``at``."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + width, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, width: int = 35, key: str = "doc_id", text: str = "text",
                   with_text: bool = True) -> DataFrame:
    """One row per row of ``docs``: key, n_words, n_removed, kept_sha256 and kept (the words that no
    repeated window of ``width`` words covers, joined by single spaces; null unless ``with_text``)."""
    block = (width + 1) // 2
    dealt = deal(docs, key, text)
    buckets = dealt.buckets
    kind = dealt.texts.schema["key"].dataType.simpleString()

    def blocks(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = found.grams(block)
        within = at - found.first[np.searchsorted(found.first, at, "right") - 1]
        return at, short(hashes, buckets), within % block == 0

    def probe(texts: pa.Table, _: None) -> pa.Table:
        every, anchors = [np.zeros(0, U64)], [np.zeros(0, U64)]
        for part in text_slices(texts, slices):
            _, hashes, on_grid = blocks(split(part.column("text")))
            every.append(hashes)
            anchors.append(hashes[on_grid])
        return send(texts.column("shard")[0].as_py(), np.concatenate(every), buckets, False, np.concatenate(anchors))

    def extend(texts: pa.Table, notes: pa.Table) -> pa.Table:
        hits, windows = received(notes, False), [np.zeros(0, U64)]
        if not len(hits) or not texts.num_rows:
            return pa.table({n: pa.array([], t) for n, t in _SENT})
        for part in text_slices(texts, slices):
            found = split(part.column("text"))
            at, hashes, _ = blocks(found)
            at = at[contains(hits, hashes)]
            starts, full = found.grams(width)
            # A window is compared if a hit lies within it.
            seen = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(found.hashes) + 1))))
            windows.append(full[seen[starts + width - block + 1] > seen[starts]])
        return send(texts.column("shard")[0].as_py(), np.concatenate(windows), buckets, True)

    def keep(texts: pa.Table, notes: pa.Table) -> pa.Table:
        again, out = received(notes, True), {n: [] for n in ("n_words", "n_removed", "kept_sha256", "kept")}
        for part in text_slices(texts, slices):
            found = split(part.column("text"))
            starts, full = found.grams(width)
            stays = ~_covered(starts[contains(again, full)], width, len(found.hashes))
            for i, body in enumerate(part.column("text").cast(pa.binary()).to_pylist()):
                lo, hi = found.first[i:i + 2]
                kept = stays[lo:hi]
                words = (body or b"").split()  # bytes are split at ASCII white space only
                left = b" ".join(words if kept.all() else compress(words, kept.tolist()))
                for name, value in zip(out, (hi - lo, hi - lo - kept.sum(), hashlib.sha256(left).hexdigest(), left.decode() if with_text else None)):
                    out[name].append(value)
        return pa.table({key: texts.column("key"), "n_words": pa.array(out["n_words"], pa.int64()),
                         "n_removed": pa.array(out["n_removed"], pa.int64()), "kept_sha256": pa.array(out["kept_sha256"], pa.string()),
                         "kept": pa.array(out["kept"], pa.string())})

    hits = repeated(dealt.each(probe, SENT), whole=False, anchored=True)
    again = repeated(dealt.each(extend, SENT, hits), whole=True)
    return dealt.each(keep, f"`{key}` {kind}, n_words long, n_removed long, kept_sha256 string, kept string", again)


_SENT = [("shard", pa.int32()), ("bucket", pa.int32()), ("once", pa.binary()), ("more", pa.binary()), ("anchors", pa.binary())]
