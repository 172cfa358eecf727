"""Score texts for toxicity with a linear classifier on character n-grams, scaled by naive Bayes ratios.

A feature says whether an n-gram occurs in a text. Its value is the log of how much more common the n-gram is in
toxic texts than in others, and logistic regression weighs the features so scaled. The model is fitted on a
bounded sample of the labelled texts; every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.storage import releasing

SIZES = (3, 4, 5)
BUCKETS = 1 << 20
TRAINING_ROWS = 20_000
FIT_PARTITIONS = 8
LEAST_TEXTS = 5  # n-grams in fewer training texts carry no weight
LEAST_RATIO = 1.0  # nor do those about as common in either class
PART = 1 << 20  # characters handled at a time


def gram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of the text in lower case, part by part; grams may repeat."""
    text = f" {(text or '').lower()} "
    for at in range(0, len(text), PART):
        part = text[at : at + PART + SIZES[-1] - 1]  # the parts overlap, so that no n-gram is lost
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        hashed = codes * np.uint32(0x9E3779B1)
        for size in range(2, min(SIZES[-1], len(codes)) + 1):
            hashed = (hashed[:-1] ^ codes[size - 1 :]) * np.uint32(0x85EBCA6B)
            hashed ^= hashed >> np.uint32(15)
            if size in SIZES:
                yield hashed & np.uint32(BUCKETS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for every bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        known = [b[self.weights[b] != 0] for b in gram_buckets(text)]
        buckets = np.unique(np.concatenate(known)) if known else np.empty(0, np.uint32)
        margin = self.intercept + float(self.weights[buckets].sum(dtype=np.float64))
        return float(1 / (1 + np.exp(-np.clip(margin, -700, 700))))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on about ``rows`` rows of ``labelled``, chosen by a hash of the text, or on all if there are fewer.

    Rows without a label are left out, and null texts count as empty. Without a row of either class the model
    gives every text the same score: the share of toxic rows, or 0 for an empty table.
    """
    known = labelled.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    known = known.where("label is not null")
    total = known.count()
    share = min(1.0, rows / max(total, 1))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).repartition(FIT_PARTITIONS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, texts = np.zeros((2, BUCKETS), np.uint32), [0, 0]
        for batch in releasing(batches):
            for body, toxic in zip(batch["text"], batch["label"], strict=True):
                texts[toxic] += 1
                found[toxic][np.unique(np.concatenate([*gram_buckets(body), np.empty(0, np.uint32)]))] += 1
        yield pd.DataFrame({"clean": [texts[0]], "toxic": [texts[1]], "found": [found.tobytes()]})

    found, clean, toxic = np.zeros((2, BUCKETS), np.int64), 0, 0
    for row in sample.mapInPandas(count, "clean long, toxic long, found binary").toLocalIterator():
        clean, toxic = clean + row["clean"], toxic + row["toxic"]
        found += np.frombuffer(row["found"], np.uint32).reshape(2, BUCKETS)
    if not clean or not toxic:
        share = np.clip(toxic / max(clean + toxic, 1), 1e-9, 1 - 1e-9)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
    ratios = np.log((found[1] + 1) / (toxic + 1)) - np.log((found[0] + 1) / (clean + 1))
    kept = np.flatnonzero((found.sum(0) >= LEAST_TEXTS) & (np.abs(ratios) >= LEAST_RATIO))
    place = np.full(BUCKETS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    scales = ratios[kept]

    @F.udf(VectorUDT())
    def features(body: str):
        at = np.unique(place[np.concatenate([*gram_buckets(body), np.empty(0, np.uint32)])])
        at = at[at >= 0]
        return Vectors.sparse(len(kept), at, scales[at])

    training = sample.select(F.col("label").cast("double").alias("label"), features("text").alias("features")).persist()
    fitted = LogisticRegression(regParam=0.01, maxIter=40, standardization=False).fit(training)
    training.unpersist()
    weights = np.zeros(BUCKETS, np.float32)
    weights[kept] = fitted.coefficients.toArray() * scales
    return ToxicityModel(weights, float(fitted.intercept))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``documents`` with one more column, the score from 0 to 1. Null texts are scored as empty ones.

    Rows are handled one by one. A column named ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in releasing(batches):
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return documents.withColumn(score, scored(F.col(text)))
