"""Keep the feature matrix current as bureau loans, status lines and point-of-sale and card months arrive.

Each feed is a folder of arriving Parquet files read by Structured Streaming. Every micro-batch is landed
as its own folder (``batch-<id>``, overwritten on replay, so landing is exactly-once with the stream's
checkpoint). A refresh then:

1. fits the dictionaries on the whole landed and static tables (codes follow first appearance, which
   arrival order preserves);
2. collects the applicants touched by batches not yet refreshed (status lines reach applicants through the
   landed bureau loans);
3. rebuilds only those applicants' matrix rows and upserts them into a new version of the matrix.

The first refresh builds the whole matrix. Applications and earlier applications are static tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.plans.matrix import feature_matrix, fit_matrix_dictionaries
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import BUREAU_KEY as BUREAU
from riskroll.sources.tables import FILE_PATH, ROW_INDEX, SCHEMAS, read_table, schema_of, table_feed, with_file_position
from riskroll.streaming.jobs import feed_stream
from riskroll.streaming.tables import read_version, upsert, versions, write_version

FEEDS = ("bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance")
STATIC = ("application_train", "application_test", "previous_application")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _batches(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().startswith("batch-"))


def land_feed(
    spark: SparkSession, source: str, table: str, landed: str, checkpoint: str, files_per_batch=None, file_glob=None
) -> None:
    """Land every available file of one feed, one folder per micro-batch."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(landed, table, f"batch-{batch_id:012d}"))

    query = (
        feed_stream(spark, source, table, files_per_batch, file_glob)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", os.path.join(checkpoint, table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_landed(spark: SparkSession, landed: str, table: str, with_order: bool = False) -> DataFrame:
    """All landed rows of a feed in arrival order (empty with the declared schema before any batch)."""
    folder = os.path.join(landed, table)
    ddl = " ".join(SCHEMAS[table].split())
    if _batches(spark, folder):
        df = spark.read.schema(ddl).option("recursiveFileLookup", "true").parquet(folder)
        if with_order:
            df = with_file_position(
                df.select("*", F.col("_metadata.file_path").alias(FILE_PATH), F.col("_metadata.row_index").alias(ROW_INDEX))
            )
        return df
    empty = spark.createDataFrame([], schema_of(table))
    if with_order:
        empty = empty.select("*", F.lit(None).cast("string").alias(FILE_PATH), F.lit(None).cast("long").alias(ROW_INDEX),
                             F.lit(None).cast("long").alias("_position"))
    return empty


def refresh_matrix(spark: SparkSession, base_dir: str, landed: str, root: str) -> DataFrame:
    """Bring the matrix up to date with every landed batch; returns the current matrix."""
    matrix_root = os.path.join(root, "matrix")
    log_root = os.path.join(root, "refreshed")
    tables = {n: read_table(spark, base_dir, n, with_order=n != "application_test") for n in STATIC}
    tables["application_train"] = with_file_position(tables["application_train"])
    tables["previous_application"] = with_file_position(tables["previous_application"])
    for feed in FEEDS:
        tables[feed] = read_landed(spark, landed, feed, with_order=feed == "bureau_balance")
    done = read_version(spark, log_root)
    done_set = {(r["table_name"], r["batch"]) for r in done.collect()} if done is not None else set()
    new = [(feed, b) for feed in FEEDS for b in _batches(spark, os.path.join(landed, feed)) if (feed, b) not in done_set]
    have = versions(spark, matrix_root)
    version = (have[-1] if have else 0) + 1
    if have and not new:
        return read_version(spark, matrix_root)
    dictionaries = fit_matrix_dictionaries(tables)
    if not have:
        write_version(feature_matrix(tables, dictionaries), matrix_root, version)
    else:
        touched = None
        loans = tables["bureau"].select(BUREAU, CURR).distinct()
        ddl = {f: " ".join(SCHEMAS[f].split()) for f in FEEDS}
        for feed, b in new:
            rows = spark.read.schema(ddl[feed]).parquet(os.path.join(landed, feed, b))
            keys = rows.join(loans, BUREAU).select(CURR) if feed == "bureau_balance" else rows.select(CURR)
            touched = keys if touched is None else touched.unionByName(keys)
        applicants = touched.distinct()
        rows = feature_matrix(tables, dictionaries, applicants)
        upsert(spark, matrix_root, rows, [CURR], version, read_version(spark, matrix_root, version - 1))
    log = spark.createDataFrame(sorted(done_set | set(new)), "table_name string, batch string")
    write_version(log, log_root, version)
    return read_version(spark, matrix_root)


def continuous_feature_refresh(
    spark: SparkSession, base_dir: str, feed_dir: str, root: str, files_per_batch=None, sources=None
) -> DataFrame:
    """Land what has arrived on every feed, then refresh the matrix; safe to call again as files arrive.

    Each feed is a folder of its name in ``feed_dir``, unless ``sources`` gives its folder and file pattern.
    """
    landed = os.path.join(root, "landed")
    for feed in FEEDS:
        source, glob = (sources or {}).get(feed, (os.path.join(feed_dir, feed), None))
        land_feed(spark, source, feed, landed, os.path.join(root, "_checkpoint"), files_per_batch, glob)
    return refresh_matrix(spark, base_dir, landed, root)


def continuous_feature_refresh_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the history tables of ``base_dir`` as feeds and return the refreshed matrix."""
    from riskroll.session import work_path

    sources = {f: table_feed(spark, base_dir, f) for f in FEEDS}
    return continuous_feature_refresh(spark, base_dir, base_dir, work_path(spark, "feature_refresh"), sources=sources)
