"""Applicant tables: dictionaries and coding, fills, feature flags, ranks, scaling and single-column AUCs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import MISSING, clean, filled_sql, numeric_columns, string_columns
from riskroll.functions.ranking import average_rank, minmax_scaled, roc_auc, roc_auc_from_counts
from riskroll.operators.encoding import apply_dictionary, fit_dictionary
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import LABEL, data_columns_of, read_table, with_file_position

LOW_SKILL = "low-skill laborers"
AFTERNOON_HOUR = 13
QUANTILES = [0.1, 0.5, 0.9]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Fixed-width score bins for the one-pass AUC estimate.
AUC_BINS = 1 << 16


def fit_application_dictionary(train: DataFrame) -> DataFrame:
    """Training dictionary of every string column; ``train`` must carry file positions."""
    cols = string_columns(train.select(*data_columns_of(train)))
    return fit_dictionary(train, cols)


def encode_applications(test: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Code the string columns of ``test`` with the training dictionary; NULL and unseen values give -1."""
    cols = data_columns_of(test)
    return apply_dictionary(test.select(*cols), dictionary, string_columns(test.select(*cols)))


def fill_missing(df: DataFrame, value=MISSING, exclude=()) -> DataFrame:
    """Replace NULL and NaN in every numeric column not in ``exclude`` with ``value`` cast to the column's type."""
    numeric = numeric_columns(df, exclude)

    def column(name: str, kind: str) -> str:
        if name not in numeric:
            return f"`{name}`"
        if kind in ("float", "double"):
            return f"CAST({filled_sql(name, kind, value)} AS {kind}) AS `{name}`"
        return f"COALESCE(`{name}`, CAST({value} AS {kind})) AS `{name}`"

    return df.selectExpr(*[column(name, kind) for name, kind in df.dtypes])


def unseen_test_categories(train: DataFrame, test: DataFrame) -> DataFrame:
    cols = string_columns(test)
    test_values = test.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    train_values = train.unpivot([], [c for c in cols if c in train.columns], "column_name", "value").distinct()
    unseen = test_values.join(train_values, ["column_name", "value"], "left_anti")
    return unseen.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def application_flag_features(train: DataFrame, test: DataFrame) -> DataFrame:
    apps = train.select(CURR, "AMT_CREDIT", "AMT_ANNUITY", "HOUR_APPR_PROCESS_START", "OCCUPATION_TYPE").unionByName(
        test.select(CURR, "AMT_CREDIT", "AMT_ANNUITY", "HOUR_APPR_PROCESS_START", "OCCUPATION_TYPE")
    )

    def sq(c):
        return F.coalesce(F.pow(clean(train, c), 2), F.lit(0.0))

    return apps.select(
        CURR,
        (sq("AMT_CREDIT") + sq("AMT_ANNUITY")).alias("CREDIT_ANNUITY_SQ"),
        (F.col("HOUR_APPR_PROCESS_START") < AFTERNOON_HOUR).alias("APPLIED_BEFORE_1PM"),
        F.coalesce(F.lower(F.trim(F.col("OCCUPATION_TYPE"))) == LOW_SKILL, F.lit(False)).alias("LOW_SKILL_OCCUPATION"),
    )


def sum_of_squares(df: DataFrame, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """Row-wise sum of squares of ``cols`` in a column named like ``a^2+b^2``; a missing value counts as 0."""
    name = "+".join(f"{c}^2" for c in cols)
    total = sum((F.coalesce(F.pow(clean(df, c).cast("double"), 2), F.lit(0.0)) for c in cols), F.lit(0.0))
    return df.select(*(keep or []), total.alias(name))


def income_rank(train: DataFrame) -> DataFrame:
    base = train.select(CURR, "NAME_CONTRACT_TYPE", "AMT_INCOME_TOTAL")
    return average_rank(base, "AMT_INCOME_TOTAL", ["NAME_CONTRACT_TYPE"], out="income_rank")


def minmax_scale(df: DataFrame, col: str, out: str, key: str = CURR) -> DataFrame:
    """Rescale ``col`` to [0, 1] over the whole column; NULL/NaN stay NULL, a constant column gives NULL.

    The range is one aggregate row; its two values reach the driver and enter the projection as literals.
    """
    x = clean(df, col)
    r = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = F.lit(r["lo"]).cast("double"), F.lit(r["hi"]).cast("double")
    return df.select(key, x.alias(col), minmax_scaled(x, lo, hi).alias(out))


def income_quantiles(train: DataFrame) -> DataFrame:
    income = clean(train, "AMT_INCOME_TOTAL")
    q = F.percentile_approx(income, QUANTILES, QUANTILE_ACCURACY)
    t = train.groupBy("NAME_INCOME_TYPE").agg(F.count(income).alias("n_rows"), q.alias("_q"))
    return t.select(
        "NAME_INCOME_TYPE", "n_rows", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]
    )


def feature_auc_screen(train: DataFrame) -> DataFrame:
    """Exact ROC AUC of every numeric column alone against TARGET (NULL and NaN rows left out per column)."""
    cols = numeric_columns(train, exclude=(CURR, LABEL))
    long = train.select(LABEL, *[clean(train, c).cast("double").alias(c) for c in cols]).unpivot(
        [LABEL], cols, "column_name", "value"
    )
    aucs = roc_auc(long, LABEL, "value", ["column_name"])
    # Every numeric column gets a row, also one with no usable value (no rows, no AUC).
    names = train.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(aucs, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("n_positive"), F.lit(0)).cast("long").alias("n_positive"),
        "auc",
    )


def auc_binned_estimate(train: DataFrame, score: str = "EXT_SOURCE_2", bins: int = AUC_BINS) -> DataFrame:
    """One-pass AUC estimate: scores fall into fixed-width bins and pairs within a bin count as ties.

    Memory is one (positives, negatives) pair per occupied bin. The error is at most half the share of
    (positive, negative) pairs that share a bin.
    """
    x = clean(train, score)
    rows = train.where(x.isNotNull())
    binned = rows.groupBy(F.floor(x * bins).alias("_bin")).agg(
        F.count_if(F.col(LABEL) == 1).alias("_pos"), F.count_if(F.col(LABEL) != 1).alias("_neg")
    )
    auc = roc_auc_from_counts(binned, "_bin", "_pos", "_neg")
    return auc.select(F.col("n_rows").cast("long"), "auc")


def _train(spark, base_dir, ordered=False):
    df = read_table(spark, base_dir, "application_train", ordered)
    return with_file_position(df) if ordered else df


def fit_application_dictionary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_application_dictionary(_train(spark, base_dir, True))


def encode_applications_query(spark: SparkSession, base_dir: str) -> DataFrame:
    dictionary = fit_application_dictionary(_train(spark, base_dir, True))
    return encode_applications(read_table(spark, base_dir, "application_test"), dictionary)


def fill_missing_applications_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_missing(_train(spark, base_dir))


def unseen_test_categories_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return unseen_test_categories(_train(spark, base_dir), read_table(spark, base_dir, "application_test"))


def application_flag_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return application_flag_features(_train(spark, base_dir), read_table(spark, base_dir, "application_test"))


def average_rank_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_rank(_train(spark, base_dir))


def minmax_scale_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return minmax_scale(_train(spark, base_dir), "EXT_SOURCE_3", "EXT_SOURCE_3_SCALED")


def income_quantiles_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_quantiles(_train(spark, base_dir))


def feature_auc_screen_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_auc_screen(_train(spark, base_dir))


def auc_binned_estimate_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return auc_binned_estimate(_train(spark, base_dir))
