"""Bureau loans and their monthly status lines: gaps between loans, debt ratios, arrears flags.

Gaps between an applicant's loan openings are computed on the distinct (applicant, opening day) pairs, not
on the loans: a tie on a day gives a gap of 0 and the sum of gaps is the newest day minus the oldest. An
applicant then holds at most one row per calendar day, so even an applicant with a large share of all loans
is ordered in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskroll.functions.columns import MISSING, clean, numeric_columns, signed_ratio, string_columns
from riskroll.operators.encoding import apply_dictionary, fit_dictionary
from riskroll.operators.rollups import filled_means, nunique_with_null
from riskroll.session import work_path
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import BUREAU_KEY as BUREAU
from riskroll.sources.tables import read_table, with_file_position

ACTIVE = "Active"
FRESH_MONTHS = -3
DPD_FIRST_CODE = 3
STATUS_LETTERS = ["C", "X", "0", "1", "2", "3", "4", "5"]


def active_loans(bureau: DataFrame) -> DataFrame:
    """Bureau loans whose CREDIT_ACTIVE is exactly 'Active' (case and blanks matter)."""
    return bureau.where(F.col("CREDIT_ACTIVE") == ACTIVE)


def _opening_days(bureau: DataFrame) -> DataFrame:
    """One row per (applicant, DAYS_CREDIT): loans that day, first loan id, previous (newer) day and loans before."""
    days = bureau.groupBy(CURR, "DAYS_CREDIT").agg(
        F.count(F.lit(1)).alias("_n_day"), F.min(BUREAU).alias("_first_loan")
    )
    newest_first = Window.partitionBy(CURR).orderBy(F.desc("DAYS_CREDIT"))
    return days.select(
        "*",
        F.lag("DAYS_CREDIT").over(newest_first).alias("_prev_day"),
        F.coalesce(
            F.sum("_n_day").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_n_before"),
    )


def loan_gaps(bureau: DataFrame) -> DataFrame:
    """Each loan's place among its applicant's loans (newest first, ties by loan id) and the gap in days."""
    days = _opening_days(bureau)
    loans = bureau.select(CURR, BUREAU, "DAYS_CREDIT").join(days, [CURR, "DAYS_CREDIT"])
    within_day = Window.partitionBy(CURR, "DAYS_CREDIT").orderBy(BUREAU)
    return loans.select(
        CURR,
        BUREAU,
        "DAYS_CREDIT",
        (F.col("_n_before") + F.row_number().over(within_day)).cast("int").alias("loan_order"),
        F.when(F.col(BUREAU) == F.col("_first_loan"), F.coalesce(F.col("_prev_day") - F.col("DAYS_CREDIT"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("DAYS_CREDIT_DIFF"),
    )


def gap_deviation(bureau: DataFrame) -> DataFrame:
    """Per applicant, the sample standard deviation of the non-zero gaps (NULL below two gaps)."""
    days = _opening_days(bureau)
    return days.groupBy(CURR).agg(
        F.stddev_samp(F.col("_prev_day") - F.col("DAYS_CREDIT")).alias("DAYS_CREDIT_DIFF_STD")
    )


def active_loan_counts(bureau: DataFrame) -> DataFrame:
    counts = bureau.groupBy(CURR).agg(
        F.count(F.lit(1)).alias("entries_in"),
        F.count_if(F.col("CREDIT_ACTIVE") == ACTIVE).alias("amt_active_credits"),
    )
    return counts.join(gap_deviation(bureau), CURR, "left")


def _totals(bureau: DataFrame) -> list:
    def total(c):
        return F.sum(F.coalesce(clean(bureau, c), F.lit(0.0)))

    return [
        total("AMT_CREDIT_SUM").alias("TOTAL_CREDIT"),
        total("AMT_CREDIT_SUM_DEBT").alias("TOTAL_DEBT"),
        total("AMT_CREDIT_SUM_OVERDUE").alias("TOTAL_OVERDUE_DEBT"),
    ]


def bureau_debt_ratios(bureau: DataFrame) -> DataFrame:
    t = bureau.groupBy(CURR).agg(*_totals(bureau))
    return t.select(
        CURR,
        "TOTAL_CREDIT",
        "TOTAL_DEBT",
        "TOTAL_OVERDUE_DEBT",
        signed_ratio(F.col("TOTAL_DEBT"), F.col("TOTAL_CREDIT")).alias("DEBT_CREDIT_RATIO"),
        signed_ratio(F.col("TOTAL_OVERDUE_DEBT"), F.col("TOTAL_DEBT")).alias("OVERDUE_DEBT_RATIO"),
    )


def status_dictionary(balance: DataFrame) -> DataFrame:
    """STATUS codes of the status feed, by first appearance in file order."""
    return fit_dictionary(balance, ["STATUS"])


def balance_flags(balance: DataFrame, status_codes: DataFrame | None = None) -> DataFrame:
    """Every status line with its STATUS code and whether it is recent and in arrears.

    Without ``status_codes`` (a dictionary from ``status_dictionary``), ``balance`` must carry file
    positions (``read_table(..., with_order=True)`` then ``with_file_position``) and codes are fitted on it.
    """
    lines = balance.select(BUREAU, "MONTHS_BALANCE", "STATUS", F.col("STATUS").alias("STATUS_CODE"))
    fitted = status_codes if status_codes is not None else status_dictionary(balance)
    codes = fitted.withColumn("column_name", F.lit("STATUS_CODE"))
    coded = apply_dictionary(lines, codes, ["STATUS_CODE"])
    return coded.select(
        BUREAU,
        "MONTHS_BALANCE",
        "STATUS",
        "STATUS_CODE",
        F.coalesce(F.col("MONTHS_BALANCE") >= FRESH_MONTHS, F.lit(False)).alias("IS_FRESH_INSTALLMENT"),
        F.coalesce(F.col("STATUS_CODE") > DPD_FIRST_CODE - 1, F.lit(False)).alias("IS_DPD"),
    )


def loan_balance_flags(balance: DataFrame, status_codes: DataFrame | None = None) -> DataFrame:
    """Per bureau loan: status lines, any recent line, any line in arrears (by first-appearance code)."""
    flags = balance_flags(balance, status_codes)
    return flags.groupBy(BUREAU).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("IS_FRESH_INSTALLMENT").cast("int")).alias("HAS_FRESH_INSTALLMENT"),
        F.max(F.col("IS_DPD").cast("int")).alias("HAS_DPDs"),
    )


def bureau_balance_rollup(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    per_loan = loan_balance_flags(balance)
    return bureau.select(BUREAU, CURR).join(per_loan, BUREAU, "left").select(
        BUREAU,
        CURR,
        F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
        F.col("HAS_FRESH_INSTALLMENT").cast("int"),
        F.col("HAS_DPDs").cast("int"),
    )


def bureau_balance_status_counts(balance: DataFrame) -> DataFrame:
    counts = [F.count_if(F.col("STATUS") == s).alias(f"n_status_{s}") for s in STATUS_LETTERS]
    other = F.count_if(~F.col("STATUS").isin(*STATUS_LETTERS) | F.col("STATUS").isNull()).alias("n_status_other")
    return balance.groupBy(BUREAU).agg(
        F.count(F.lit(1)).alias("n_lines"),
        *counts,
        other,
        F.min("MONTHS_BALANCE").alias("first_month"),
        F.max("MONTHS_BALANCE").alias("last_month"),
    )


def bureau_status_as_of(balance: DataFrame, month: int = -12) -> DataFrame:
    """Per loan, the statuses of its latest line at or before ``month``.

    Lines are first reduced to one row per (loan, month) holding that month's distinct statuses, so a loan
    with many conflicting lines per month is never gathered whole.
    """
    per_month = (
        balance.where(F.col("MONTHS_BALANCE") <= month)
        .groupBy(BUREAU, "MONTHS_BALANCE")
        .agg(F.array_sort(F.collect_set("STATUS")).alias("_statuses"))
    )
    return per_month.groupBy(BUREAU).agg(
        F.max("MONTHS_BALANCE").alias("asof_month"),
        F.max_by("_statuses", "MONTHS_BALANCE").alias("statuses"),
    )


def status_roll_rates(balance: DataFrame) -> DataFrame:
    """How often loans move from one status to another between two consecutive months.

    A loan's state in a month is its worst arrears digit; without one, closed goes before unknown. Repeated and
    conflicting lines are reduced to one state per loan and month first, so no loan has more rows than months.
    """
    status = F.upper("STATUS")
    standing = F.when(status.isin(*"012345"), F.concat(F.lit("2"), status)).when(status == "C", "1C").when(status == "X", "0X")
    states = balance.groupBy(BUREAU, "MONTHS_BALANCE").agg(F.substring(F.max(standing), 2, 1).alias("from_state"))
    states = states.where("from_state IS NOT NULL")
    ahead = Window.partitionBy(BUREAU).orderBy("MONTHS_BALANCE")
    following = F.when(F.lead("MONTHS_BALANCE").over(ahead) == F.col("MONTHS_BALANCE") + 1, F.lead("from_state").over(ahead))
    moves = states.withColumn("to_state", following).where("to_state IS NOT NULL").groupBy("from_state", "to_state").agg(F.count("*").alias("n_moves"))
    return moves.withColumn("share", F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_state")))


def vintage_arrears_curve(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Per year of opening and months since the first status line, the share of loans that have ever been in arrears.

    A loan counts up to the age of its last line. Each loan adds at most three changes to the counts (it appears,
    falls into arrears, ends), and running sums over the ages turn these into the curve.
    """
    month, arrears = F.col("MONTHS_BALANCE"), F.col("STATUS").isin(*"12345")
    ages = balance.groupBy(BUREAU).agg(
        (F.max(month) - F.min(month) + 1).alias("ended"), (F.min(F.when(arrears, month)) - F.min(month)).alias("fell")
    )
    opened = bureau.select(BUREAU, F.floor(-F.col("DAYS_CREDIT") / 365).cast("int").alias("vintage")).distinct()
    loans = opened.join(ages, BUREAU)
    change = "STRUCT({} AS age, {} AS loans, {} AS ever)".format
    changes = loans.selectExpr("vintage", "INLINE(ARRAY({}, {}, {}))".format(
        change("0", "1", "0"), change("ended", "-1", "-INT(fell IS NOT NULL)"), change("COALESCE(fell, 0)", "0", "INT(fell IS NOT NULL)")
    ))
    changes = changes.groupBy("vintage", "age").agg(F.sum("loans").alias("loans"), F.sum("ever").alias("ever"))
    whole = changes.groupBy("vintage").agg(F.max("age").alias("end")).selectExpr("vintage", "EXPLODE(SEQUENCE(0, end - 1)) AS age")
    so_far = Window.partitionBy("vintage").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    counts = whole.join(changes, ["vintage", "age"], "left").select(
        "vintage", "age", F.sum(F.coalesce("loans", F.lit(0))).over(so_far).alias("n_loans"), F.sum(F.coalesce("ever", F.lit(0))).over(so_far).alias("n_ever")
    )
    return counts.withColumn("share_ever", F.col("n_ever") / F.col("n_loans"))


def dedupe_balance_feed(balance: DataFrame) -> DataFrame:
    return balance.groupBy(BUREAU, "MONTHS_BALANCE", "STATUS").agg(F.count(F.lit(1)).alias("n_copies"))


def top_exposure_applicants(bureau: DataFrame, k: int = 100) -> DataFrame:
    totals = bureau.groupBy(CURR).agg(
        F.sum(F.coalesce(clean(bureau, "AMT_CREDIT_SUM_DEBT"), F.lit(0.0))).alias("total_debt"),
        F.count(F.lit(1)).alias("n_loans"),
    )
    top = totals.orderBy(F.desc("total_debt"), F.asc(CURR)).limit(k)
    order = Window.orderBy(F.desc("total_debt"), F.asc(CURR))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), CURR, "total_debt", "n_loans")


def bureau_features(bureau: DataFrame, balance: DataFrame, status_codes: DataFrame | None = None) -> DataFrame:
    """Per-applicant loan-history features: means (-99 for missing), distinct counts, gaps, ratios, flags.

    The arrears flag depends on STATUS first-appearance codes: pass ``status_codes`` fitted on the whole
    status feed, or a ``balance`` carrying file positions to fit them here.
    """
    per_loan = loan_balance_flags(balance, status_codes).select(BUREAU, "HAS_FRESH_INSTALLMENT", "HAS_DPDs")
    loans = bureau.join(per_loan, BUREAU, "left")
    strings = string_columns(bureau)
    means = filled_means(bureau, exclude=(CURR, BUREAU))
    agg = loans.groupBy(CURR).agg(
        *means,
        *[nunique_with_null(c).alias(f"{c}_nunique") for c in strings],
        F.count(F.lit(1)).cast("double").alias("entries_in"),
        F.count_if(F.col("CREDIT_ACTIVE") == ACTIVE).cast("double").alias("amt_active_credits"),
        ((F.max("DAYS_CREDIT") - F.min("DAYS_CREDIT")) / F.count(F.lit(1))).alias("DAYS_CREDIT_DIFF"),
        *_totals(bureau),
        F.avg(F.coalesce(F.col("HAS_FRESH_INSTALLMENT").cast("double"), F.lit(float(MISSING)))).alias(
            "HAS_FRESH_INSTALLMENT"
        ),
        F.avg(F.coalesce(F.col("HAS_DPDs").cast("double"), F.lit(float(MISSING)))).alias("HAS_DPDs"),
    )
    out = agg.join(gap_deviation(bureau), CURR, "left")
    missing = F.lit(float(MISSING))
    numeric = numeric_columns(bureau, exclude=(CURR, BUREAU))
    return out.select(
        CURR,
        *numeric,
        *[f"{c}_nunique" for c in strings],
        "entries_in",
        "amt_active_credits",
        "DAYS_CREDIT_DIFF",
        F.coalesce(F.col("DAYS_CREDIT_DIFF_STD"), missing).alias("DAYS_CREDIT_DIFF_STD"),
        signed_ratio(F.col("TOTAL_DEBT"), F.col("TOTAL_CREDIT"), missing).alias("DEBT_CREDIT_RATIO"),
        signed_ratio(F.col("TOTAL_OVERDUE_DEBT"), F.col("TOTAL_DEBT"), missing).alias("OVERDUE_DEBT_RATIO"),
        "HAS_FRESH_INSTALLMENT",
        "HAS_DPDs",
    )


def _balance_with_position(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_file_position(read_table(spark, base_dir, "bureau_balance", with_order=True))


def active_loans_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_loans(read_table(spark, base_dir, "bureau"))


def loan_gaps_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_gaps(read_table(spark, base_dir, "bureau"))


def active_loan_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_loan_counts(read_table(spark, base_dir, "bureau"))


def bureau_debt_ratios_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bureau_debt_ratios(read_table(spark, base_dir, "bureau"))


def balance_flags_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return balance_flags(_balance_with_position(spark, base_dir))


def bureau_balance_rollup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bureau_balance_rollup(read_table(spark, base_dir, "bureau"), _balance_with_position(spark, base_dir))


def bureau_balance_status_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bureau_balance_status_counts(read_table(spark, base_dir, "bureau_balance"))


def bureau_status_as_of_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bureau_status_as_of(read_table(spark, base_dir, "bureau_balance"))


def dedupe_balance_feed_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated status feed as a Parquet table and return the table read back."""
    out = work_path(spark, "bureau_balance_dedup")
    dedupe_balance_feed(read_table(spark, base_dir, "bureau_balance")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def status_roll_rates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_roll_rates(read_table(spark, base_dir, "bureau_balance"))


def vintage_arrears_curve_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return vintage_arrears_curve(read_table(spark, base_dir, "bureau"), read_table(spark, base_dir, "bureau_balance"))


def top_exposure_applicants_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_exposure_applicants(read_table(spark, base_dir, "bureau"))


def bureau_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return bureau_features(read_table(spark, base_dir, "bureau"), _balance_with_position(spark, base_dir))
