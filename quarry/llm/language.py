"""Language identification with error-correcting output codes.

Every language gets a codeword. One binary classifier per bit tells the languages with a one there
from those with a zero, by log-odds of hashed letter trigrams. A text's bits need not form a
codeword: the language whose codeword has the smallest weighted loss wins, so a few wrong bits are
corrected, and a close runner-up marks the text as ambiguous.

Defined results: a null text, or one without a letter, is ``und`` with score 0 and not ambiguous.
Without any labelled text every prediction is ``und``. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import LOWER, slices, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 13
TEXTS_PER_LANGUAGE = 3000  # labelled texts used to learn a language, chosen by a hash of the text
HELD = 500                 # languages whose trigram counts a task adds up before it hands them on
SMOOTHING = 0.5            # added to each trigram count
BLOCK_BYTES = 1 << 18      # text whose trigrams are held at once
EVIDENCE = 12.0            # trigrams after which further text no longer raises a bit's confidence

# Folded bytes: ASCII letters in lower case, everything else in ASCII as a blank.
_FOLD = np.array([LOWER[b] if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed letter trigrams of each text, a blank before and after it; bucket 0 holds those of blanks only."""
    data, offsets = text_bytes(column)
    number = np.arange(len(offsets))
    folded = np.full(len(data) + len(offsets), 0x20, np.uint32)  # a blank before each text and after the last
    folded[np.arange(len(data)) + np.repeat(number[1:], np.diff(offsets))] = _FOLD[data]
    blanks = (folded[:-2] == 0x20) & (folded[1:-1] == 0x20)
    code = folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 13)
    bucket[blanks] = 0
    for start, end in zip((offsets[:-1] + number[:-1]).tolist(), (offsets[1:] + number[:-1]).tolist()):
        yield np.bincount(bucket[start:end], minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray     # languages x bits, -1 or 1
    weights: np.ndarray  # buckets x bits, log-odds of each bit
    trust: np.ndarray    # weight of each bit's loss

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Probability-like score of each language for rows of trigram counts."""
        total = np.maximum(counts[:, 1:].sum(axis=1, keepdims=True), 1)
        margins = counts @ self.weights / total * np.minimum(total, EVIDENCE)
        # The loss of a bit depends on the codeword's bit only, so each is computed once for all languages.
        loss = ((np.logaddexp(0.0, -margins) * self.trust) @ (self.code > 0).T
                + (np.logaddexp(0.0, margins) * self.trust) @ (self.code < 0).T)
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(languages: int) -> np.ndarray:
    """A -1/1 matrix with one row per language and far-apart rows, the same on every run."""
    bits = max(7, 5 * max(languages - 1, 1).bit_length())
    draw = np.random.default_rng(7)
    best, apart = np.ones((languages, bits)), -1
    block = 1000  # languages compared with all at once; with more of them, fewer matrices are tried
    for _ in range(max(5, 200 // (1 + languages // block) ** 2) if languages > 1 else 0):
        code = draw.choice((-1.0, 1.0), (languages, bits))
        least = min(((bits - code[at:at + block] @ code.T) / 2 + bits * np.eye(min(block, languages - at), languages, at)).min()
                    for at in range(0, languages, block))
        if least > apart and (np.abs(code.sum(axis=0)) < languages).all():
            best, apart = code, least
    return best


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn a model of every language in labelled texts; rows without a text or a language are left out.

    At most about ``texts_per_language`` texts of each language are read, drawn evenly by a hash
    of the text. Their trigram counts are added up in Spark; the driver gets one row per language
    and bucket.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    found = sorted(rows.groupBy("lang").count().collect())
    languages = [name for name, _ in found]
    if not languages:
        return LanguageModel([], np.zeros((0, 7)), np.zeros((BUCKETS, 7)), np.ones(7))
    shares = labelled.sparkSession.createDataFrame(
        [(name, number, min(1.0, texts_per_language / n)) for number, (name, n) in enumerate(found)],
        "lang string, number int, share double")
    drawn = rows.join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("number", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}

        def summed() -> Iterator[pa.RecordBatch]:
            while sums:
                number, counts = sums.popitem()
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"number": pa.array(np.full(len(at), number), pa.int32()),
                                                  "bucket": pa.array(at, pa.int32()), "n": counts[at]})

        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                for number, counts in zip(part.column("number").to_pylist(), trigram_counts(part.column("text"))):
                    sums[number] = sums.get(number, 0) + counts
                    if len(sums) > HELD:
                        yield from summed()
        yield from summed()

    counted = (drawn.mapInArrow(count, "number int, bucket int, n long")
               .groupBy("number", "bucket").agg(F.sum("n").alias("n")).toPandas())
    profile = np.full((len(languages), BUCKETS), SMOOTHING)
    profile[counted["number"].to_numpy(int), counted["bucket"].to_numpy(int)] += counted["n"].to_numpy(float)
    profile[:, 0] = SMOOTHING
    profile /= profile.sum(axis=1, keepdims=True)
    code = codewords(len(languages))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    mean = [side.T @ profile / np.maximum(side.sum(axis=0), 1)[:, None] for side in (ones, zeros)]
    weights = np.log(np.maximum(mean[0], 1e-12) / np.maximum(mean[1], 1e-12)).T if len(languages) > 1 else np.ones((BUCKETS, code.shape[1]))
    weights[0] = 0
    # A bit that separates its two groups of languages well counts more.
    trust = np.clip((profile @ weights * code).min(axis=0), 0.05, None)
    return LanguageModel(languages, code, weights, trust / trust.mean())


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _predict(column: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    names, scores = [], []
    for start in range(0, len(column), 64):
        some = column.slice(start, 64)
        best, score = np.zeros(len(some), int), np.zeros(len(some))
        known = np.zeros(len(some), bool)
        if model.languages:
            counts = np.stack(list(trigram_counts(some)))
            odds = model.scores(counts)
            best = odds.argmax(axis=1)
            score = odds[np.arange(len(some)), best]
            known = counts[:, 1:].any(axis=1)  # has letters or other non-ASCII characters
        for text, b, s, maybe in zip(some, best.tolist(), score.tolist(), known.tolist()):
            letters = maybe and _has_letter(text.as_py())
            names.append(model.languages[b] if letters else UNDETERMINED)
            scores.append(s if letters else 0.0)
    return names, np.array(scores, float)


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
             ambiguous_below: float = 0.6) -> DataFrame:
    """One row (key, lang_pred, score, ambiguous) per row of ``docs``, from the whole text."""
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    kind = rows.schema[0].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                names, score = _predict(part.column("text"), model)
                unsure = (score < ambiguous_below) & (np.array(names, object) != UNDETERMINED)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(unsure.astype(bool))],
                    names=[key, "lang_pred", "score", "ambiguous"])

    return rows.mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double, ambiguous boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages; texts without a letter go.

    A kept row without a value in ``lang`` gets the predicted language there; ambiguous
    texts stay. A model without languages can't tell any apart, so every text with a letter stays.
    """
    place = docs.columns.index(lang) if lang in docs.columns else None

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, BLOCK_BYTES):
                if model.languages:
                    names = pa.array(_predict(part.column(text), model)[0], pa.string())
                    if place is not None:
                        filled = pc.coalesce(part.column(place), names.cast(part.schema.types[place]))
                        part = part.set_column(place, part.schema.field(place), filled)
                    yield part.filter(pc.not_equal(names, UNDETERMINED))
                else:
                    yield part.filter(pa.array([_has_letter(x.as_py()) for x in part.column(text)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
