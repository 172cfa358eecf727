"""Prepare a training corpus: drop unwanted documents, mask personal data, and pack the rest into sequences.

Run it with ``run(spark, folder)``, where the folder holds the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import decontamination, near_duplicates, packing, personal_data, toxicity
from riskroll.llm.queries import tokenizer_file
from riskroll.llm.storage import read_corpus_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, scores below one half."""
    labels = read_corpus_table(spark, base_dir, "labels").select("doc_id", "toxic")
    labelled = read_corpus_table(spark, base_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(labelled), score=score)
    return scored.where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark_text(docs, read_corpus_table(spark, base_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read back before the next begins."""
    docs = read_corpus_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
