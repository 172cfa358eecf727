"""Streaming and incremental jobs over the payment, status and point-of-sale feeds.

- ``installments_rollup_stream``: payments in arrival order; repeated deliveries are recognised across
  batches and restarts, and per-applicant totals are kept current after every micro-batch.
- ``daily_payments_stream``: per booking day totals, emitted once the 32-day lateness bound has passed.
- ``bureau_flags_stream``: per-loan line counts, recent-month and arrears flags.
- ``pos_cash_upsert``: per-applicant arrears merged month by month, resumable from its progress log.

Micro-batches write through ``foreachBatch`` into versioned tables keyed by batch id, so a batch replayed
after a failure rewrites the same version and the results stay exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.plans.installments import LATE_FEED_MICROS, PAYMENT_COLUMNS
from riskroll.plans.pos_cash import dpd_stats_from_counts
from riskroll.session import work_path
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import BUREAU_KEY as BUREAU
from riskroll.sources.tables import SCHEMAS, read_table, table_feed
from riskroll.streaming.tables import read_version, upsert

LATENESS = "32 days"
ARREARS_STATUSES = ["1", "2", "3", "4", "5"]
FRESH_MONTHS = -3


def feed_stream(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None, file_glob: str | None = None
) -> DataFrame:
    """The feed folder ``source`` as a stream of ``table`` rows; ``file_glob`` picks its files in a shared folder."""
    reader = spark.readStream.schema(" ".join(SCHEMAS[table].split()))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _payment_key() -> F.Column:
    return F.xxhash64(*[F.col(c) for c in PAYMENT_COLUMNS])


# ----------------------------------------------------------------------------------------------------------
# Per-applicant payment totals


def _rollup_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Count this batch's new payments into the per-applicant totals.

    Payment keys already counted live in ``seen/batch=<id>/_day=<booking day>``, one append-only folder per
    batch. A repeat carries the same booking time as the payment it repeats, so only the booking days
    present in this batch are read back: partition pruning bounds the state read per batch by the batch's
    day range, not by the whole history. Replaying a batch rewrites its own folder and ignores it when
    reading, so replays change nothing.
    """
    version = batch_id + 1
    seen_root = os.path.join(root, "seen")
    totals_root = os.path.join(root, "totals")
    # Payments of this batch: copies within the batch collapse to the earliest load.
    fresh = batch.groupBy(*PAYMENT_COLUMNS).agg(F.min("LOADED_AT").alias("LOADED_AT")).withColumn("_key", _payment_key())
    fresh = fresh.withColumn("_day", F.to_date("RECORDED_AT")).persist()
    days = fresh.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi")).first()
    if days["lo"] is not None and _has_batches(spark, seen_root):
        seen = (
            spark.read.parquet(seen_root)
            .where((F.col("batch") < batch_id) & F.col("_day").between(F.lit(days["lo"]), F.lit(days["hi"])))
            .select("_key", *PAYMENT_COLUMNS)
        )
        # Missed payments have null amounts and days, which must match as well.
        same = [fresh[c].eqNullSafe(seen[c]) for c in PAYMENT_COLUMNS]
        new = fresh.join(seen, [fresh["_key"] == seen["_key"], *same], "left_anti")
    else:
        new = fresh
    new = new.persist()
    new.select("_key", *PAYMENT_COLUMNS, "_day").write.mode("overwrite").partitionBy("_day").parquet(
        os.path.join(seen_root, f"batch={batch_id}")
    )
    late = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")
    delta = new.groupBy(CURR).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(late).alias("n_late"),
        F.sum(F.coalesce(F.col("AMT_PAYMENT"), F.lit(0.0))).alias("total_paid"),
        F.max("LOADED_AT").alias("last_loaded_at"),
    )
    previous = read_version(spark, totals_root, version - 1)
    if previous is None:
        updates = delta
    else:
        touched = previous.join(delta.select(CURR), CURR, "left_semi")
        both = touched.unionByName(delta)
        updates = both.groupBy(CURR).agg(
            F.sum("n_payments").alias("n_payments"),
            F.sum("n_late").alias("n_late"),
            F.sum("total_paid").alias("total_paid"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    upsert(spark, totals_root, updates, [CURR], version, previous)
    new.unpersist()
    fresh.unpersist()


def _has_batches(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and any(st.getPath().getName().startswith("batch=") for st in fs.listStatus(p))


def installments_rollup_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Run the payment stream to the end of the available input and return the current totals table."""
    stream = feed_stream(spark, source, "installments_payments", files_per_batch, file_glob)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _rollup_batch(spark, root, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_version(spark, os.path.join(root, "totals")).select(
        CURR, "n_payments", "n_late", "total_paid", "last_loaded_at"
    )


# ----------------------------------------------------------------------------------------------------------
# Daily totals by booking day


def event_time(col: str) -> F.Column:
    """A wall-clock (time-zone-free) timestamp as the instant with that wall clock in UTC.

    Watermarks need an instant; reading the wall clock as UTC keeps day windows on calendar days whatever
    the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(col)))


def with_event_time(feed: DataFrame) -> DataFrame:
    return feed.withColumn("_event_at", event_time("RECORDED_AT"))


def _daily_payments(feed: DataFrame) -> DataFrame:
    """Per-payment first load within each day window, then day totals (chained window aggregates).

    ``feed`` must carry ``_event_at`` (see ``with_event_time``).
    """
    per_payment = feed.groupBy(F.window("_event_at", "1 day").alias("window"), *PAYMENT_COLUMNS).agg(
        F.min("LOADED_AT").alias("LOADED_AT")
    )
    delay = F.timestamp_diff("MICROSECOND", F.col("RECORDED_AT"), F.col("LOADED_AT"))
    days = per_payment.groupBy("window").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(F.coalesce(F.col("AMT_PAYMENT"), F.lit(0.0))).alias("total_paid"),
        F.count_if(delay > LATE_FEED_MICROS).alias("n_late_arrivals"),
    )
    day = F.date_from_unix_date((F.unix_micros(F.col("window.start")) / 86_400_000_000).cast("int"))
    return days.select(day.alias("recorded_day"), "n_payments", "total_paid", "n_late_arrivals")


def daily_payments_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Emit each booking day once its lateness bound has passed, into an append-only Parquet table.

    Returns the days emitted so far together with the days still open at the end of the available input,
    computed the same way from the same feed (no more rows will arrive for them in a bounded replay).
    """
    feed = feed_stream(spark, source, "installments_payments", files_per_batch, file_glob)
    feed = with_event_time(feed).withWatermark("_event_at", LATENESS)
    query = (
        _daily_payments(feed)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    emitted = spark.read.parquet(sink)
    reader = spark.read.schema(" ".join(SCHEMAS["installments_payments"].split()))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    pending = _daily_payments(with_event_time(reader.parquet(source)))
    pending = pending.join(emitted.select("recorded_day"), "recorded_day", "left_anti")
    return emitted.unionByName(pending)


# ----------------------------------------------------------------------------------------------------------
# Per-loan status flags


def _flags_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    upsert(spark, root, batch, [BUREAU], batch_id + 1)


def bureau_flags_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    lines = feed_stream(spark, source, "bureau_balance", files_per_batch, file_glob)
    flags = lines.groupBy(BUREAU).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max((F.col("MONTHS_BALANCE") >= FRESH_MONTHS).cast("int")).alias("HAS_FRESH_INSTALLMENT"),
        F.max(F.col("STATUS").isin(*ARREARS_STATUSES).cast("int")).alias("HAS_DPDs"),
    )
    query = (
        flags.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: _flags_batch(spark, root, df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_version(spark, root).select(BUREAU, "n_lines", "HAS_FRESH_INSTALLMENT", "HAS_DPDs")


# ----------------------------------------------------------------------------------------------------------
# Month-by-month arrears upsert


def _month_counts(pos: DataFrame) -> DataFrame:
    """Per (month, applicant) counts over distinct rows; a repeated row can only repeat within its month."""
    return pos.dropDuplicates().groupBy("MONTHS_BALANCE", CURR).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(F.col("SK_DPD") > 0).alias("n_dpd"),
        F.max("SK_DPD").alias("max_dpd"),
        F.max("SK_DPD_DEF").alias("max_dpd_def"),
    )


def pos_cash_upsert(spark: SparkSession, pos: DataFrame, root: str, stop_after: int | None = None) -> DataFrame:
    """Merge monthly batches, oldest month first, into the per-applicant arrears table.

    The table is an upsert log partitioned by month: the records of month ``m`` are the applicants that
    month touches, with their arrears over all months up to ``m``. The table as of a month is the latest
    record of each applicant at or before it (``pos_cash_state``). All pending months are merged in one
    distributed pass: a running window per applicant adds each month's counts to the state before it.
    Months already in the log are never merged again, a rerun resumes after the last one, and a month's
    partition is written with dynamic overwrite, so a replay changes nothing. ``stop_after`` limits how
    many months this call applies (for staged runs).
    """
    log = os.path.join(root, "log")
    counts = _month_counts(pos)
    months = [r[0] for r in counts.select("MONTHS_BALANCE").distinct().orderBy("MONTHS_BALANCE").collect()]
    applied = _applied_months(spark, log)
    last = max(applied) if applied else None
    todo = [m for m in months if last is None or m > last]
    if stop_after is not None:
        todo = todo[:stop_after]
    if todo:
        batch = counts.where(F.col("MONTHS_BALANCE").isin(*todo))
        running = Window.partitionBy(CURR).orderBy("MONTHS_BALANCE").rowsBetween(Window.unboundedPreceding, 0)
        cumulative = batch.select(
            CURR,
            "MONTHS_BALANCE",
            F.sum("n_months").over(running).alias("_n_months"),
            F.sum("n_dpd").over(running).alias("_n_dpd"),
            F.max("max_dpd").over(running).alias("_max_dpd"),
            F.max("max_dpd_def").over(running).alias("_max_dpd_def"),
        )
        if last is not None:
            before = pos_cash_state_counts(spark, log).select(
                CURR, *[F.col(c).alias(f"_base_{c}") for c in ("n_months", "n_dpd", "max_dpd", "max_dpd_def")]
            )
            cumulative = cumulative.join(before, CURR, "left")
        else:
            cumulative = cumulative.select(
                "*", *[F.lit(None).cast("long").alias(f"_base_{c}") for c in ("n_months", "n_dpd", "max_dpd", "max_dpd_def")]
            )
        records = cumulative.select(
            CURR,
            (F.col("_n_months") + F.coalesce("_base_n_months", F.lit(0))).alias("n_months"),
            (F.col("_n_dpd") + F.coalesce("_base_n_dpd", F.lit(0))).alias("n_dpd"),
            F.greatest("_max_dpd", "_base_max_dpd").cast("int").alias("max_dpd"),
            F.greatest("_max_dpd_def", "_base_max_dpd_def").cast("int").alias("max_dpd_def"),
            "MONTHS_BALANCE",
        )
        (
            records.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("MONTHS_BALANCE")
            .parquet(log)
        )
    return dpd_stats_from_counts(pos_cash_state_counts(spark, log))


def _applied_months(spark: SparkSession, log: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(log)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("MONTHS_BALANCE="))


def pos_cash_state_counts(spark: SparkSession, log: str, month: int | None = None) -> DataFrame:
    """Per applicant, the latest upsert record at or before ``month`` (default: the newest)."""
    records = spark.read.schema(
        "SK_ID_CURR long, n_months long, n_dpd long, max_dpd int, max_dpd_def int, MONTHS_BALANCE int"
    ).parquet(log)
    if month is not None:
        records = records.where(F.col("MONTHS_BALANCE") <= month)
    latest = F.max_by(F.struct("n_months", "n_dpd", "max_dpd", "max_dpd_def"), "MONTHS_BALANCE")
    return records.groupBy(CURR).agg(latest.alias("s")).select(CURR, "s.*")


# ----------------------------------------------------------------------------------------------------------
# Jobs over a folder of tables


def streaming_installments_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "installments_rollup")
    source, glob = table_feed(spark, base_dir, "installments_payments")
    return installments_rollup_stream(spark, source, root, os.path.join(root, "_checkpoint"), file_glob=glob)


def streaming_daily_payments_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "daily_payments")
    source, glob = table_feed(spark, base_dir, "installments_payments")
    return daily_payments_stream(
        spark, source, os.path.join(root, "days"), os.path.join(root, "_checkpoint"), file_glob=glob
    )


def streaming_bureau_balance_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    root = work_path(spark, "bureau_balance_flags")
    source, glob = table_feed(spark, base_dir, "bureau_balance")
    return bureau_flags_stream(spark, source, os.path.join(root, "flags"), os.path.join(root, "_checkpoint"), file_glob=glob)


def incremental_pos_cash_upsert_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_cash_upsert(spark, read_table(spark, base_dir, "pos_cash_balance"), work_path(spark, "pos_cash_upsert"))
