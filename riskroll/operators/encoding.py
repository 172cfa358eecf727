"""Category dictionaries: number each string column's values by first appearance, then code tables with them.

A dictionary is a table ``(column_name, value, code)``, written once to the session's work folder when fitted. Codes
follow the value's first position in file order, so they match a reader that walks the file top to bottom, and test data
coded with the training dictionary gets the same numbers. NULL and unseen values get -1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import string_columns
from riskroll.functions.ranking import positions
from riskroll.session import work_path
from riskroll.sources.tables import POSITION

UNKNOWN_CODE = -1


def fit_dictionary(df: DataFrame, columns: list[str] | None = None, order: str = POSITION) -> DataFrame:
    """Dictionary of ``columns`` (default: every string column) ordered by first appearance in ``order``.

    Distinct values with their first position are aggregated first (map-side), then numbered by position; values
    with the same position go by their text.
    """
    spark = df.sparkSession
    cols = columns if columns is not None else string_columns(df)
    if not cols:
        return spark.createDataFrame([], "column_name string, value string, code int")
    long = df.unpivot([order], cols, "column_name", "value").where(F.col("value").isNotNull())
    first = long.groupBy("column_name", "value").agg(F.min(order).alias("_first"))
    coded = positions(first, ["_first", "value"], by=["column_name"], out="code")
    # Every column to be coded joins the dictionary; as a file its size is known, so Spark can broadcast a small one.
    path = work_path(spark, "dictionary")
    coded.select("column_name", "value", F.col("code").cast("int").alias("code")).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each of ``columns`` (default: every string column) by its int code.

    NULL and values that the dictionary doesn't hold for the column get -1. Columns not in ``df`` are ignored.
    """
    cols = [c for c in (columns if columns is not None else string_columns(df)) if c in df.columns]
    out = df
    for i, c in enumerate(cols):
        entries = dictionary.where(F.col("column_name") == c).selectExpr(f"value AS _v{i}", f"code AS _code{i}")
        out = out.join(entries, F.expr(f"`{c}` = _v{i}"), "left")
    codes = {c: f"COALESCE(_code{i}, {UNKNOWN_CODE}) AS `{c}`" for i, c in enumerate(cols)}
    return out.selectExpr(*[codes.get(c, f"`{c}`") for c in df.columns])


def filter_by_label(df: DataFrame, dictionary: DataFrame, column: str, label: str) -> DataFrame:
    """Rows of a coded table whose ``column`` code is the code of ``label``; none when the label is absent."""
    code = dictionary.where((F.col("column_name") == column) & (F.col("value") == label)).select(
        F.col("code").alias("_label_code")
    )
    return df.join(code, F.col(column) == F.col("_label_code"), "left_semi")
