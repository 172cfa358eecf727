"""Instalment payments of earlier loans: matching payments to instalments, lateness and feed delays.

The payment feed holds exact repeats and re-deliveries that differ only in ``LOADED_AT``; ``payments``
keeps one copy of each. Aggregates go instalment first, applicant second, so each shuffle carries
already-reduced rows and a busy applicant is pre-aggregated in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators.rollups import filled_means
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import PREVIOUS_KEY as PREV
from riskroll.sources.tables import read_table

INSTALMENT = [PREV, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER"]
PAID_TOLERANCE = 0.01
LATE_FEED_MICROS = 48 * 3600 * 1_000_000
PAYMENT_COLUMNS = [
    PREV, CURR, "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT", "AMT_PAYMENT", "RECORDED_AT",
]


def payments(feed: DataFrame) -> DataFrame:
    """One row per payment: rows equal in every column but LOADED_AT are collapsed to the earliest load."""
    return feed.groupBy(*PAYMENT_COLUMNS).agg(F.min("LOADED_AT").alias("LOADED_AT"))


def installment_payment_match(feed: DataFrame) -> DataFrame:
    paid = F.coalesce(F.col("AMT_PAYMENT"), F.lit(0.0))
    per = payments(feed).groupBy(*INSTALMENT).agg(
        F.min(CURR).alias(CURR),
        F.min("DAYS_INSTALMENT").alias("due_day"),
        F.max("AMT_INSTALMENT").alias("amount_due"),
        F.sum(paid).alias("amount_paid"),
        F.count("AMT_PAYMENT").alias("n_payments"),
        F.min("DAYS_ENTRY_PAYMENT").alias("first_payment_day"),
        F.max("DAYS_ENTRY_PAYMENT").alias("last_payment_day"),
    )
    return per.withColumn("fully_paid", F.col("amount_paid") >= F.col("amount_due") - PAID_TOLERANCE)


def installments_lateness(feed: DataFrame) -> DataFrame:
    delay = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    late = F.col("DAYS_ENTRY_PAYMENT") > F.col("DAYS_INSTALMENT")
    per_instalment = payments(feed).groupBy(CURR, *INSTALMENT).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("DAYS_ENTRY_PAYMENT").isNull()).alias("_missed"),
        F.count_if(late).alias("_late"),
        F.max(F.when(late, delay)).alias("_max_late"),
        F.sum(F.coalesce(F.col("AMT_PAYMENT"), F.lit(0.0))).alias("_paid"),
        F.max("AMT_INSTALMENT").alias("_due"),
    )
    return per_instalment.groupBy(CURR).agg(
        F.sum("_rows").alias("n_payments"),
        F.sum("_missed").alias("n_missed"),
        F.sum("_late").alias("n_late"),
        F.max("_max_late").alias("max_days_late"),
        F.sum("_paid").alias("total_paid"),
        F.sum("_due").alias("total_due"),
    )


def installments_mean_rollup(feed: DataFrame) -> DataFrame:
    return feed.groupBy(CURR).agg(*filled_means(feed, exclude=(CURR, PREV)))


def late_row_report(feed: DataFrame) -> DataFrame:
    delay = F.timestamp_diff("MICROSECOND", F.col("RECORDED_AT"), F.col("LOADED_AT"))
    return feed.groupBy(F.to_date("RECORDED_AT").alias("recorded_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > LATE_FEED_MICROS).alias("n_late"),
        (F.max(delay) / 3_600_000_000.0).alias("max_delay_hours"),
    )


def installments_lateness_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return installments_lateness(read_table(spark, base_dir, "installments_payments"))


def installment_payment_match_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return installment_payment_match(read_table(spark, base_dir, "installments_payments"))


def installments_mean_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return installments_mean_rollup(read_table(spark, base_dir, "installments_payments"))


def late_row_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_row_report(read_table(spark, base_dir, "installments_payments"))
