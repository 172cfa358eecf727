"""Checks of the raw tables against their promises: profiles, keys, skew, variants and coverage."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import is_floating, string_columns
from riskroll.operators.encoding import fit_dictionary
from riskroll.operators.profiling import apply_downcast, column_profile, downcast_plan
from riskroll.session import work_path
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import BUREAU_KEY as BUREAU
from riskroll.sources.tables import HISTORY_TABLES, PREVIOUS_KEY as PREV
from riskroll.sources.tables import TABLES, data_columns_of, key_columns, read_table, read_tables, with_file_position

SKEW_TOP = 5
HEAVY_SHARE = 0.01
DISTINCT_RSD = 0.01
DEBUG_ROWS = 10_000

# Parent-child key relations: (child table, child column, parent tables, parent column).
RELATIONS = [
    ("bureau", CURR, ("application_train", "application_test"), CURR),
    ("previous_application", CURR, ("application_train", "application_test"), CURR),
    ("pos_cash_balance", CURR, ("application_train", "application_test"), CURR),
    ("credit_card_balance", CURR, ("application_train", "application_test"), CURR),
    ("installments_payments", CURR, ("application_train", "application_test"), CURR),
    ("bureau_balance", BUREAU, ("bureau",), BUREAU),
    ("pos_cash_balance", PREV, ("previous_application",), PREV),
    ("credit_card_balance", PREV, ("previous_application",), PREV),
    ("installments_payments", PREV, ("previous_application",), PREV),
]


def _value_text(df: DataFrame, name: str) -> F.Column:
    """The value as text that keeps values apart exactly (NaN one value, -0.0 equal to 0.0)."""
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        return F.when(c == 0, F.lit("0")).otherwise(c.cast("double").cast("string"))
    return c.cast("string")


def null_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, NaNs and exact distinct values (NaN one value) of every column of every table.

    Each table is read once in long form (column index, value as exact text): one grouped count with
    map-side combining gives, per column, the NULL count, the NaN count and the number of distinct values.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        floating = [i for i, f in enumerate(fields) if is_floating(f.dataType)]
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _value_text(df, f.name).alias("v")) for i, f in enumerate(fields)])).alias("kv")
        ).select("kv.i", "kv.v")
        per_value = long.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
        is_nan = F.col("i").isin(*floating) & (F.col("v") == "NaN") if floating else F.lit(False)
        stats = per_value.groupBy("i").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(is_nan, F.col("n"))), F.lit(0)).alias("nans"),
            F.count("v").alias("distinct_values"),
        )
        got = {r["i"]: r for r in stats.collect()}
        for i, f in enumerate(fields):
            r = got.get(i)
            parts.append((name, f.name, r["rows"] if r else 0, r["nulls"] if r else 0, r["nans"] if r else 0,
                          r["distinct_values"] if r else 0))
    return spark.createDataFrame(
        parts, "table_name string, column_name string, rows long, nulls long, nans long, distinct_values long"
    )


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per parent-child key relation: child rows, orphan rows and keys, childless parents.

    Child keys are counted per key first, so the comparison with the parent keys joins reduced tables.
    """
    out = None
    for child, col, parents, pcol in RELATIONS:
        child_keys = tables[child].groupBy(F.col(col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parent_keys = None
        for p in parents:
            keys = tables[p].select(F.col(pcol).alias("k"))
            parent_keys = keys if parent_keys is None else parent_keys.unionByName(keys)
        parent_keys = parent_keys.where(F.col("k").isNotNull()).distinct().withColumn("p", F.lit(True))
        joined = child_keys.join(parent_keys, "k", "full")
        relation = f"{child}.{col} -> {'applications' if len(parents) > 1 else parents[0]}.{pcol}"
        orphan = F.col("p").isNull()
        row = joined.agg(
            F.lit(relation).alias("relation"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan & F.col("k").isNotNull()).alias("orphan_keys"),
            F.count_if(F.col("n").isNull()).alias("parents_without_children"),
        )
        out = row if out is None else out.unionByName(row)
    return out


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


def category_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Labels written in several ways (case, blanks, Unicode form) per table and string column.

    Distinct (table, column, value) counts are taken first; only distinct values go through the normal-form
    function, which runs batched in Python.
    """
    counts = None
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        long = df.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
        c = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    normed = counts.withColumn("normal_form", normal_form("value"))
    grouped = normed.groupBy("table_name", "column_name", "normal_form").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("n").alias("n_rows"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def history_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    def per_applicant(name, out):
        return tables[name].groupBy(CURR).agg(F.count(F.lit(1)).alias(out))

    lines = tables["bureau_balance"].groupBy(BUREAU).agg(F.count(F.lit(1)).alias("_lines"))
    loans = tables["bureau"].select(BUREAU, CURR).distinct()
    balance_lines = loans.join(lines, BUREAU).groupBy(CURR).agg(F.sum("_lines").alias("n_bureau_balance"))
    apps = (
        tables["application_train"].select(CURR, F.lit(True).alias("is_train"))
        .unionByName(tables["application_test"].select(CURR, F.lit(False).alias("is_train")))
    )
    counts = {
        "n_bureau": per_applicant("bureau", "n_bureau"),
        "n_bureau_balance": balance_lines,
        "n_previous": per_applicant("previous_application", "n_previous"),
        "n_pos_cash": per_applicant("pos_cash_balance", "n_pos_cash"),
        "n_credit_card": per_applicant("credit_card_balance", "n_credit_card"),
        "n_installments": per_applicant("installments_payments", "n_installments"),
    }
    out = apps
    for name, df in counts.items():
        out = out.join(df, CURR, "left")
    return out.select(CURR, "is_train", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in counts])


def exact_key_skew(tables: dict[str, DataFrame]) -> DataFrame:
    """Top five values of every key column; each top-k is a distributed take-ordered over key counts."""
    out = None
    for name, df in tables.items():
        cols = key_columns(df.columns)
        if not cols:
            continue
        # The table's row count is one number; it enters the projection as a literal.
        total = F.lit(df.count()).cast("long")
        for col in cols:
            counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value")).agg(
                F.count(F.lit(1)).alias("n_rows")
            )
            top = counts.orderBy(F.desc("n_rows"), F.asc("key_value")).limit(SKEW_TOP)
            part = top.select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("key_value"))).cast("int").alias("rank"),
                F.col("key_value").cast("long"),
                "n_rows",
                (F.col("n_rows") / total).alias("share"),
            )
            out = part if out is None else out.unionByName(part)
    return out


def heavy_hitter_keys(tables: dict[str, DataFrame], share: float = HEAVY_SHARE) -> DataFrame:
    """Key values holding at least ``share`` of their table's rows, with their exact number of rows."""
    out = None
    for name, df in tables.items():
        cols = key_columns(df.columns)
        if not cols:
            continue
        long = df.select(*[F.col(c).cast("long").alias(c) for c in cols]).unpivot([], cols, "column_name", "key_value")
        counts = long.where("key_value is not null").groupBy("column_name", "key_value").agg(F.count("*").alias("est_rows"))
        hits = counts.crossJoin(F.broadcast(df.agg(F.count("*").alias("_n")))).where(F.col("est_rows") >= share * F.col("_n"))
        hits = hits.select(F.lit(name).alias("table_name"), "column_name", "key_value", "est_rows")
        out = hits if out is None else out.unionByName(hits)
    return out


def approx_distinct(df: DataFrame, by: str, col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    return df.groupBy(by).agg(F.approx_count_distinct(col, rsd).alias(out))


def fit_history_dictionaries(tables: dict[str, DataFrame]) -> DataFrame:
    """A separate first-appearance dictionary for each history table; tables must carry file positions."""
    out = None
    for name, df in tables.items():
        cols = string_columns(df.select(*data_columns_of(df)))
        if not cols:
            continue
        d = fit_dictionary(df, cols).select(F.lit(name).alias("table_name"), "column_name", "value", "code")
        out = d if out is None else out.unionByName(d)
    return out


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a table with file positions.

    Rows past position ``n`` in their file can never be among them, so they are filtered before the distributed
    take-ordered.
    """
    return df.where(F.col("_row_index") < n).orderBy("_position").limit(n)


def debug_sample(tables: dict[str, DataFrame], n: int = DEBUG_ROWS) -> dict[str, DataFrame]:
    """The first ``n`` rows of each table in file order, each table cut on its own. Tables must carry file positions."""
    return {name: first_rows(df, n).select(*data_columns_of(df)) for name, df in tables.items()}


def debug_sample_report(spark: SparkSession, samples: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each kept set as ``<table>_debug`` under ``out_dir`` and report rows and first-column range."""
    import os

    rows = []
    for name, df in samples.items():
        path = os.path.join(out_dir, f"{name}_debug")
        df.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        first = back.columns[0]
        r = back.agg(F.count(F.lit(1)).alias("n"), F.min(first).alias("lo"), F.max(first).alias("hi")).first()
        rows.append((name, r["n"], r["lo"], r["hi"]))
    return spark.createDataFrame(rows, "table_name string, rows_kept long, first_col_min long, first_col_max long")


def column_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile(spark, read_tables(spark, base_dir))


def null_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return null_profile(spark, read_tables(spark, base_dir))


def downcast_plan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the narrowing plan, apply it to every table and write the narrowed tables."""
    tables = read_tables(spark, base_dir)
    plan = downcast_plan(spark, tables)
    rows = plan.collect()
    out = work_path(spark, "narrowed")
    for name, df in tables.items():
        apply_downcast(df, [r for r in rows if r["table_name"] == name]).write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.createDataFrame(rows, plan.schema)


def referential_integrity_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return referential_integrity(read_tables(spark, base_dir))


def category_variant_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_variants(read_tables(spark, base_dir))


def history_coverage_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_coverage(read_tables(spark, base_dir))


def exact_key_skew_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return exact_key_skew(read_tables(spark, base_dir))


def heavy_hitter_keys_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_keys(read_tables(spark, base_dir))


def approx_distinct_applicants_by_credit_type_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct(read_table(spark, base_dir, "bureau"), "CREDIT_TYPE", CURR, "approx_applicants")


def approx_distinct_loans_by_month_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct(read_table(spark, base_dir, "bureau_balance"), "MONTHS_BALANCE", BUREAU, "approx_loans")


def fit_history_dictionaries_query(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {n: with_file_position(read_table(spark, base_dir, n, True)) for n in HISTORY_TABLES}
    return fit_history_dictionaries(tables)


def debug_sample_query(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {n: with_file_position(read_table(spark, base_dir, n, True)) for n in TABLES}
    return debug_sample_report(spark, debug_sample(tables), work_path(spark, "debug_sample"))
