"""Point-of-sale and cash loan months: status counts, arrears, latest status and a status cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.operators.rollups import filled_means, nunique_with_null
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import PREVIOUS_KEY as PREV
from riskroll.sources.tables import read_table


def pos_cash_features(pos: DataFrame) -> DataFrame:
    """Per applicant: means of the numeric columns (-99 for missing), then status count and distinct count."""
    return pos.groupBy(CURR).agg(
        *filled_means(pos, exclude=(CURR, PREV)),
        F.count(F.lit(1)).cast("double").alias("NAME_CONTRACT_STATUS_count"),
        nunique_with_null("NAME_CONTRACT_STATUS").alias("NAME_CONTRACT_STATUS_nunique"),
    )


def dpd_stats(pos: DataFrame) -> DataFrame:
    """Arrears per applicant over distinct rows: months, months past due, share and worst delays."""
    rows = pos.dropDuplicates()
    return dpd_stats_from_counts(
        rows.groupBy(CURR).agg(
            F.count(F.lit(1)).alias("n_months"),
            F.count_if(F.col("SK_DPD") > 0).alias("n_dpd"),
            F.max("SK_DPD").alias("max_dpd"),
            F.max("SK_DPD_DEF").alias("max_dpd_def"),
        )
    )


def dpd_stats_from_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        CURR,
        "n_months",
        "n_dpd",
        (F.col("n_dpd") / F.col("n_months")).alias("share_dpd"),
        F.col("max_dpd").cast("int"),
        F.col("max_dpd_def").cast("int"),
    )


def pos_cash_latest_status(pos: DataFrame) -> DataFrame:
    per_month = pos.groupBy(PREV, "MONTHS_BALANCE").agg(
        F.min(CURR).alias("_curr"), F.array_sort(F.collect_set("NAME_CONTRACT_STATUS")).alias("_statuses")
    )
    return per_month.groupBy(PREV).agg(
        F.min("_curr").alias(CURR),
        F.max("MONTHS_BALANCE").alias("last_month"),
        F.max_by("_statuses", "MONTHS_BALANCE").alias("statuses"),
    )


def pos_cash_status_cube(pos: DataFrame) -> DataFrame:
    has_dpd = (F.col("SK_DPD") > 0).alias("has_dpd")
    cube = pos.select("NAME_CONTRACT_STATUS", has_dpd, "SK_DPD").cube("NAME_CONTRACT_STATUS", "has_dpd")
    return cube.agg(
        (F.grouping("NAME_CONTRACT_STATUS") == 1).alias("all_statuses"),
        (F.grouping("has_dpd") == 1).alias("all_dpd"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("SK_DPD").cast("long")).alias("sum_dpd"),
    ).select("NAME_CONTRACT_STATUS", "has_dpd", "all_statuses", "all_dpd", "n_rows", "sum_dpd")


def pos_cash_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_cash_features(read_table(spark, base_dir, "pos_cash_balance"))


def pos_cash_dpd_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return dpd_stats(read_table(spark, base_dir, "pos_cash_balance"))


def pos_cash_latest_status_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_cash_latest_status(read_table(spark, base_dir, "pos_cash_balance"))


def pos_cash_status_cube_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return pos_cash_status_cube(read_table(spark, base_dir, "pos_cash_balance"))
