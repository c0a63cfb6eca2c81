"""From a crawled ``documents`` table to packed training sequences, stage by stage.

Every stage takes what its predecessor kept, written as Parquet in the run's folder, so a lost executor
never sends the job back further than the last stage. The first stage gives each row a key of its own, since
ids can be missing or repeated; later stages look rows up by it. All stages but the last return the columns
of ``documents`` and that key; a column of that name from an earlier run is replaced. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language, packing, secrets, set_join
from quarry.llm.queries import tokenizer_path
from quarry.operators.reuse import reuse
from quarry.session import run_folder
from quarry.sources import read_table


ROW = "_corpus_row"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language, which have no letter, and fill in the language of those without a label.

    The model is learned from the labelled documents. If none is labelled, all with a letter stay.
    The kept rows get their keys here. The keys hold once the result is written.
    """
    return language.keep_identified(docs, language.fit(docs)).withColumn(ROW, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, if any has one."""
    folder = run_folder(spark, "near-duplicates")
    found = reuse(set_join.similar_texts(docs, key=ROW).select(ROW, "component_id"), "checkpoint", f"{folder}/groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = found.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first.alias(ROW))
    others = reuse(found.select(ROW).join(kept, ROW, "left_anti"), "checkpoint", f"{folder}/others")
    return docs.join(others, ROW, "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth lies in benchmark passages."""
    found = decontaminate.report(decontaminate.find_passages(docs, read_table(spark, sf_dir, "benchmark"), key=ROW))
    bad = found.where("contaminated").select(ROW)
    return docs.join(reuse(bad, "checkpoint", run_folder(spark, "contaminated")), ROW, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; null texts stay null."""
    return secrets.redact(docs, secrets.find_secrets(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of at most 4096; a null text counts as empty."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = reuse(stage(spark, docs, sf_dir), "checkpoint", f"{folder}/{name}")
    return docs
