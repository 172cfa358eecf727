"""Per-key rollups: means with the -99 fill, exact distinct counts, counts and flags.

Every rollup is a single ``groupBy(key).agg(...)`` so Spark aggregates map-side before the shuffle; a key
that holds a large share of the rows is reduced in every task before it reaches one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import MISSING, filled_sql, numeric_columns


def filled_means(df: DataFrame, exclude=(), fill=MISSING) -> list[Column]:
    """``avg`` of every numeric column not in ``exclude``, NULL/NaN counted as ``fill``; names kept."""
    types = dict(df.dtypes)
    return [F.expr(f"avg({filled_sql(c, types[c], fill)}) AS `{c}`") for c in numeric_columns(df, exclude)]


def nunique_with_null(col: str) -> Column:
    """Number of distinct exact values, NULL counted as one value when present."""
    return (F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))).cast("double")


def nunique(col: str) -> Column:
    """Number of distinct non-null exact values (0 when all are NULL).

    Each key gathers its own few values. Several distinct counts in one aggregate would copy every row once for each.
    """
    return F.size(F.collect_set(F.col(col))).cast("double")
