"""The operators applied to whole tables of a data folder, one function of (spark, folder) each.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (centroids, decontaminate, infill, language, licenses, packing, quality, repeats, reply_trees, secrets,
                        set_join, token_counts, vectors)
from quarry.operators.reuse import reuse
from quarry.session import run_folder
from quarry.sources import read_table


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Cross-validation fold of a document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("piece_bpe_32k.model"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    model = quality.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "score", "predicted")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts and positions."""
    return secrets.report(secrets.find_secrets(read_table(spark, folder, "documents")))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in every document."""
    return licenses.find_licenses(read_table(spark, folder, "documents"), licenses.known_digests(spark))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, and which documents they contaminate."""
    found = decontaminate.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return decontaminate.report(found).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "spans")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label, one row per vector."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), with_text=False).drop("kept")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by their sets of five-word shingles, one row per document."""
    return set_join.similar_texts(read_table(spark, folder, "documents"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows (conv_id, turn, role, text) and sum up what a reader gets back from the result.

    One row per conversation: its turns, the text that a model is to learn from it, and its formatted length.
    """
    parts = reply_trees.conversations(reply_trees.thread(rows), best=1).select(F.col("root.key").alias("conv_id"), "leaf", "formatted", "learn")
    kind = parts.schema[0].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, done, last = None, [], None

        def flush(kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*[(key, n, turns.hexdigest(), chars, loss.hexdigest(), size)
                                 for key, n, turns, chars, loss, size in done])) or [[]] * 6
            done.clear()
            return pa.RecordBatch.from_arrays([*map(pa.array, columns, [kind, *types])], names=names)

        for batch in batches:  # the parts of a conversation follow one another
            for key, now, formatted, learn in zip(*(column.to_pylist() for column in batch.columns)):
                if last is None or now != leaf:
                    if last:
                        done.append(last)
                    leaf, last = now, [key, 0, sha256(), 0, sha256(), 0]
                for role, text in reply_trees.read_turns(formatted):
                    last[1] += 1
                    last[2].update(f"{role}\n{text}\n".encode())
                for span in learn:
                    text = reply_trees.unescape(formatted[span["start"]:span["end"]])
                    last[3] += len(text)
                    last[4].update(text.encode())
                last[5] += len(formatted)
            yield flush(batch.schema.types[0])
        if last:
            done.append(last)
            yield flush(batch.schema.types[0])

    return parts.mapInArrow(read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the new text and of the one restored from it."""
    cut = infill.rearrange(read_table(spark, folder, "documents"))
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("output", 256).alias("output_sha256"), F.sha2(infill.restore(), 256).alias("restored_sha256"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings clustered around eight centroids, with how close each cluster is."""
    vectors = read_table(spark, folder, "embeddings")
    found = centroids.fit(vectors)
    assigned = reuse(centroids.assign(vectors, found), "checkpoint", run_folder(spark, "clusters"))
    clusters = centroids.summary(assigned, found).select(
        "cluster", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
