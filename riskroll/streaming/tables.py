"""Versioned Parquet tables for idempotent micro-batch upserts.

Each batch writes a complete new version ``v=<batch>`` of the table (overwrite, so replaying a batch after a
failure rewrites the same version); readers take the highest version. Versions are never rewritten by a
later batch, so a stop between writes leaves the last finished version readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, root: str) -> list[int]:
    """Finished versions of a table (a version is finished once its ``_SUCCESS`` marker exists)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"v={version:012d}")


def read_version(spark: SparkSession, root: str, version: int | None = None, schema: str | None = None) -> DataFrame | None:
    """The given (default: latest) finished version, or None when the table has none."""
    vs = versions(spark, root)
    if version is not None:
        vs = [v for v in vs if v <= version]
    if not vs:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(version_path(root, vs[-1]))


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))


def upsert(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    keys: list[str],
    version: int,
    previous: DataFrame | None = None,
) -> None:
    """New version = previous version with the updated keys replaced by ``updates``.

    ``previous`` may be passed when the caller already holds the previous version.
    """
    if previous is None:
        previous = read_version(spark, root, version - 1)
    merged = updates if previous is None else previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    write_version(merged, root, version)
