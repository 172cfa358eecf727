"""Intermediate tables in the session's shared folder, and joins that broadcast only what is known to be small."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.session import work_path

# Rows of at most a few dozen bytes each, so a broadcast stays within tens of megabytes.
BROADCAST_ROWS = 1_000_000

Batch = TypeVar("Batch")


def release_memory() -> None:
    """Give the memory of batches done with back to the system; a Python worker would keep it while it waits for work."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # that of texts and arrays, where the C library can
        trim(0)


def releasing(batches: Iterator[Batch]) -> Iterator[Batch]:
    """The same batches; the memory of earlier ones is given back as soon as the next is asked for."""
    for batch in batches:
        yield batch
        del batch
        release_memory()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    The written copy cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``max_rows`` rows; else leave the join to shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def read_corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
