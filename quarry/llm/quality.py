"""Text quality scored by a factorisation machine.

A text becomes a vector of hashed word frequencies, statistics of its structure and its length. The
score is a bias, a weight per feature and, for each pair of features, the product of their values
and the dot product of their low-rank factors. The sum over all pairs takes linear time, because it
is half of the square of the factor-weighted sum less the sum of the squares.

Defined results: null and empty texts have all features at zero and get the score of that vector.
Without labelled texts every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, U64, Words, slices, split

WORD_BUCKETS = 512
TRAINING_TEXTS = 6000  # labelled texts learned from, chosen by a hash of id and text
FACTORS = 6
STEPS = 400

_KINDS = np.array([
    0 if chr(b).islower() and b < 128 else 1 if chr(b).isupper() and b < 128 else 2 if b >= 128 else
    3 if chr(b).isdigit() else 4 if b == 0x0A else 5 if b <= 0x20 else 6 if chr(b) in ".,;:?'\"-()" else 7
    for b in range(256)], np.uint8)
STRUCTURE = 15


def features(words: Words) -> np.ndarray:
    """One row per text: square roots of hashed word shares, then structure and length."""
    n = len(words.offsets) - 1
    out = np.zeros((n, WORD_BUCKETS + STRUCTURE), np.float32)
    kinds = _KINDS[words.data]
    bucket = (words.hashes >> U64(64 - 9)).astype(np.int64)
    sizes = words.ends - words.starts
    for i in range(n):
        a, b = words.offsets[i:i + 2]
        lo, hi = words.first[i:i + 2]
        if lo == hi:
            continue
        out[i, :WORD_BUCKETS] = np.sqrt(np.bincount(bucket[lo:hi], minlength=WORD_BUCKETS) / (hi - lo))
        share = np.bincount(kinds[a:b], minlength=8) / (b - a)
        _, counts = np.unique(words.hashes[lo:hi], return_counts=True)
        lines = max(1, np.count_nonzero(kinds[a:b] == 4))
        size = sizes[lo:hi]
        out[i, WORD_BUCKETS:] = (*np.sqrt(share), len(counts) / (hi - lo), counts.max() / (hi - lo), size.mean() / 10,
                                 (size == 1).mean(), np.log1p(hi - lo) / 10, np.log1p((hi - lo) / lines) / 10, 1.0)
    return out


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # features x rank
    centre: np.ndarray
    scale: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive label."""
        x = (rows - self.centre) * self.scale
        pairs = 0.5 * ((x @ self.factors) ** 2 - (x ** 2) @ self.factors ** 2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, decay: float = 2e-3) -> FactorisationMachine:
    """Fit by full-batch gradient steps with per-parameter rates (Adam) on the logistic loss."""
    width = rows.shape[1]
    centre, spread = rows.mean(axis=0), rows.std(axis=0)
    scale = 1 / (spread + 0.02)
    scale[:WORD_BUCKETS] *= 0.2  # single words say less than structure
    x = (rows - centre) * scale
    squares = x ** 2
    draw = np.random.default_rng(3)
    params = [np.zeros(1), np.zeros(width), draw.normal(0, 0.02, (width, FACTORS))]
    params[0][0] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, STEPS + 1):
        bias, weights, factors = params
        sums = x @ factors
        margin = bias + x @ weights + 0.5 * (sums ** 2 - squares @ factors ** 2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        slopes = [np.array([error.sum()]), x.T @ error + decay * weights,
                  x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * factors + decay * factors]
        for p, g, m, v in zip(params, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return FactorisationMachine(float(params[0][0]), params[1], params[2], centre, scale)


def _vectors(text: pa.Array) -> np.ndarray:
    return features(split(text, fold=LOWER))


def fit(labelled: DataFrame, text: str = "text", label: str = "quality",
        training_texts: int = TRAINING_TEXTS, key: str = "doc_id") -> FactorisationMachine | None:
    """Learn from about ``training_texts`` of the rows that have a text and a label of 0 or 1.

    Copies of a text under other ids are drawn one by one, so a frequent text takes no more than its share.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isin(0, 1))
    share = min(1.0, training_texts / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64("key", "text"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "label")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = _vectors(part.column("text"))
                yield pa.RecordBatch.from_pydict({"label": part.column("label"), "x": [r.tobytes() for r in x]})

    found = drawn.mapInArrow(vectors, "label int, x binary").toPandas()
    if found["label"].nunique() < 2:
        return None
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(len(found), -1).astype(np.float64)
    order = np.lexsort(x[:, WORD_BUCKETS:].T)  # sums don't depend on the order rows arrive in
    return train(x[order], found["label"].to_numpy(float)[order])


def score(docs: DataFrame, model: FactorisationMachine | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, score, predicted) per row of ``docs``, from the whole text."""
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                s = np.full(part.num_rows, 0.5) if model is None else model.score(_vectors(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(s), pa.array((s >= 0.5).astype(np.int32))],
                                                 names=[key, "score", "predicted"])

    return rows.mapInArrow(predict, f"`{key}` {kind}, score double, predicted int")
