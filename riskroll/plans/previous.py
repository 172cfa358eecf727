"""Earlier applications at the lender: coded means, distinct counts, decision pivots and recency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import clean, string_columns
from riskroll.operators.encoding import apply_dictionary, fit_dictionary
from riskroll.operators.rollups import filled_means, nunique
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import PREVIOUS_KEY as PREV
from riskroll.sources.tables import data_columns_of, read_table, with_file_position

DECISIONS = {"n_approved": "Approved", "n_refused": "Refused", "n_canceled": "Canceled", "n_unused_offer": "Unused offer"}
RECENT_DAYS = -365


def previous_app_features(previous: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """Means per applicant of every column but SK_ID_PREV, strings first replaced by first-appearance codes.

    Pass a ``dictionary`` fitted on the whole table, or a ``previous`` carrying file positions to fit it
    here. Codes are averaged like numbers, as the model pipeline does.
    """
    cols = data_columns_of(previous)
    strings = string_columns(previous.select(*cols))
    fitted = dictionary if dictionary is not None else fit_dictionary(previous, strings)
    coded = apply_dictionary(previous.select(*cols), fitted, strings)
    means = filled_means(coded, exclude=(CURR, PREV))
    return coded.groupBy(CURR).agg(*means)


def previous_app_nunique(previous: DataFrame) -> DataFrame:
    strings = string_columns(previous)
    return previous.groupBy(CURR).agg(
        *filled_means(previous, exclude=(CURR, PREV)),
        *[nunique(c).alias(f"NUNIQUE_{c}") for c in strings],
    )


def previous_status_pivot(previous: DataFrame) -> DataFrame:
    status = F.col("NAME_CONTRACT_STATUS")
    n_total = F.count(F.lit(1))
    return previous.groupBy(CURR).agg(
        n_total.alias("n_total"),
        *[F.count_if(status == label).alias(name) for name, label in DECISIONS.items()],
        F.sum(F.when(status == "Approved", F.coalesce(clean(previous, "AMT_CREDIT"), F.lit(0.0))).otherwise(0.0)).alias(
            "approved_credit"
        ),
        (F.count_if(status == "Refused") / n_total).alias("refused_share"),
    )


def previous_decision_recency(previous: DataFrame) -> DataFrame:
    """Latest decision day, decisions in the last year, and the statuses decided on the latest day.

    Rows are reduced to one per (applicant, decision day) first, holding that day's distinct statuses.
    """
    per_day = previous.groupBy(CURR, "DAYS_DECISION").agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_set("NAME_CONTRACT_STATUS")).alias("_statuses")
    )
    return per_day.groupBy(CURR).agg(
        F.max("DAYS_DECISION").alias("last_decision_day"),
        F.coalesce(F.sum(F.when(F.col("DAYS_DECISION") >= RECENT_DAYS, F.col("_n"))), F.lit(0)).alias(
            "n_decisions_last_year"
        ),
        F.max_by("_statuses", "DAYS_DECISION").alias("last_statuses"),
    )


def previous_app_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_app_features(with_file_position(read_table(spark, base_dir, "previous_application", True)))


def previous_app_nunique_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_app_nunique(read_table(spark, base_dir, "previous_application"))


def previous_status_pivot_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_status_pivot(read_table(spark, base_dir, "previous_application"))


def previous_decision_recency_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return previous_decision_recency(read_table(spark, base_dir, "previous_application"))
