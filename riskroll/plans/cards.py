"""Monthly credit card balances: per-applicant rollups, limit utilisation and rolling balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.functions.columns import clean
from riskroll.operators.rollups import filled_means, nunique_with_null
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import PREVIOUS_KEY as PREV
from riskroll.sources.tables import read_table


def credit_card_features(cards: DataFrame) -> DataFrame:
    return cards.groupBy(CURR).agg(
        *filled_means(cards, exclude=(CURR, PREV)),
        nunique_with_null("NAME_CONTRACT_STATUS").alias("NAME_CONTRACT_STATUS_nunique"),
        F.count(F.lit(1)).cast("double").alias("NAME_CONTRACT_STATUS_count"),
    )


def credit_card_utilization(cards: DataFrame) -> DataFrame:
    rows = cards.dropDuplicates()
    limit = F.col("AMT_CREDIT_LIMIT_ACTUAL")
    balance = clean(cards, "AMT_BALANCE")
    limited = limit > 0
    utilization = F.when(limited, balance / limit)
    return rows.groupBy(CURR).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count_if(limited).alias("n_limited"),
        F.avg(utilization).alias("mean_utilization"),
        F.max(utilization).alias("max_utilization"),
        F.count_if(limited & (balance > limit)).alias("n_over_limit"),
    )


def card_rolling_balance(cards: DataFrame, months: int = 3) -> DataFrame:
    """Per card and month: the month's mean balance and its mean over the current and preceding months.

    The window is a range over month values, so a missing month shortens the window instead of reaching
    further back. Each card holds at most one row per month after the first aggregate.
    """
    per_month = cards.dropDuplicates().groupBy(PREV, "MONTHS_BALANCE").agg(
        F.min(CURR).alias(CURR), F.avg(clean(cards, "AMT_BALANCE")).alias("balance_month")
    )
    window = Window.partitionBy(PREV).orderBy("MONTHS_BALANCE").rangeBetween(-(months - 1), 0)
    return per_month.select(
        PREV,
        "MONTHS_BALANCE",
        CURR,
        "balance_month",
        F.avg("balance_month").over(window).alias("rolling_3m_mean"),
        F.count(F.lit(1)).over(window).cast("int").alias("months_in_window"),
    )


def credit_card_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_card_features(read_table(spark, base_dir, "credit_card_balance"))


def credit_card_utilization_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return credit_card_utilization(read_table(spark, base_dir, "credit_card_balance"))


def card_rolling_balance_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_rolling_balance(read_table(spark, base_dir, "credit_card_balance"))
