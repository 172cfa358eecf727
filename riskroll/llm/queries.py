"""Named jobs over a folder of corpus tables: each reads whole tables and returns its operator's full result."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.llm import compression, credentials, decontamination, licenses, merkle, near_duplicates, nearest
from riskroll.llm import packing, personal_data, perspectives, token_counts, toxicity
from riskroll.llm.spans import counted, listed, plain_only
from riskroll.llm.storage import read_corpus_table


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and which items it holds."""
    overlap = decontamination.benchmark_overlap(
        read_corpus_table(spark, base_dir, "documents"), read_corpus_table(spark, base_dir, "benchmark")
    )
    return overlap.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, by a model that has not seen the labels of one document in five."""
    documents = read_corpus_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = read_corpus_table(spark, base_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(documents.join(labels, "doc_id"))
    return toxicity.with_toxicity(documents.select("doc_id", "text"), model, score="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its spans of personal data, and a digest of those found in the clear."""
    spans = F.col("personal_spans")
    found = personal_data.with_personal_spans(read_corpus_table(spark, base_dir, "documents"))
    return found.select("doc_id", spans).select(
        "doc_id", *[counted(spans, kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(plain_only(spans)), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the spans of credentials in it, and a digest of those that a pattern alone decides."""
    spans = F.col("secret_spans")
    found = credentials.with_secret_spans(read_corpus_table(spark, base_dir, "documents"))
    return found.select("doc_id", spans).select(
        "doc_id", *[counted(spans, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(plain_only(spans)), 256).alias("base_sha256"), listed(spans).alias("spans"),
    )


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def unigram_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many tokens a unigram model makes of it."""
    return token_counts.token_counts(read_corpus_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def dialogue_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dialogue rendered once per participant, with loss masks."""
    return perspectives.perspectives(read_corpus_table(spark, base_dir, "conversations"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4,096 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    return packing.pack_documents(read_corpus_table(spark, base_dir, "documents"), tokenizer)


def near_duplicates_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links to different texts."""
    return near_duplicates.near_duplicate_classes(read_corpus_table(spark, base_dir, "documents")).drop("text_hash")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest.nearest_neighbours(read_corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle proof for every document, and whether it still holds after a third of the texts were altered."""
    columns = ["doc_id", "source", "lang", "n_chars"]
    documents = read_corpus_table(spark, base_dir, "documents")
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    now = F.when(altered, F.translate("text", licenses.UPPER, licenses.UPPER.lower())).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "lang", merkle.row_digest(*map(F.col, columns), F.col("text")).alias("leaf"),
        merkle.row_digest(*map(F.col, columns), now).alias("leaf_now"),
    )
    proven = merkle.manifest(leaves, leaf="leaf", group="lang", order="doc_id")
    proven = proven.withColumn("folded_root", merkle.folded(F.col("leaf_now"), F.col("proof")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, where plain licence phrases stand, and all licences that it names."""
    found = licenses.with_licenses(read_corpus_table(spark, base_dir, "documents")).select("doc_id", "n_words", "license_spans")
    spans = F.col("license_spans")
    phrases = F.filter(spans, lambda s: s["phrase"])

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda s: s["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["confidence"])), F.lit(0.0)).alias("score"),
    )


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as four bytes, with its error and that of all embeddings with its label."""
    coded, books = compression.compress(read_corpus_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label"))
    entries = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return compression.with_group_error(coded.select("vec_id", "label", "code", "error"), "label", "label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256")
    )
