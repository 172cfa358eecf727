"""Distributed ranking: prefix sums within groups, average ranks, positions and exact ROC AUC.

A window ordered within one large group runs in a single task, which does not scale when a group holds a large share of
the rows (five folds, two classes, a handful of contract types). ``prefix_sums`` instead sorts all rows by range over
the tasks. Each task sums its own part of a group, and the parts before it are added from one total for each task and
group. Rows with equal values are collapsed by an aggregate first, so ties cost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.functions.columns import null_safe_join
from riskroll.session import work_path

_GROUP = "_rank_group"


def prefix_sums(df: DataFrame, by: list[str], order: list[str], measures: list[str]) -> DataFrame:
    """For each row add ``<m>_before``: the sum of ``m`` over rows of its ``by`` group ordered strictly before.

    ``df`` must hold one row per distinct ``by`` + ``order`` combination. NULL groups are groups of their own. The
    sorted rows are written to the session's work folder: which task a row belongs to must not change afterwards.
    """
    keys = list(by) or [_GROUP]
    grouped = df if by else df.withColumn(_GROUP, F.lit(0))
    path = work_path(df.sparkSession, "ranked")
    grouped.repartitionByRange(*keys, *order).withColumn("_task", F.spark_partition_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path)
    own = Window.partitionBy(*keys, "_task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.select("*", *[F.coalesce(F.sum(m).over(own), F.lit(0)).alias(f"_{m}_own") for m in measures])
    totals = placed.groupBy(*keys, "_task").agg(*[F.sum(m).alias(f"_{m}_all") for m in measures])
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_task", *[F.coalesce(F.sum(f"_{m}_all").over(earlier), F.lit(0)).alias(f"_{m}_offset") for m in measures])
    return null_safe_join(summed, offsets, [*keys, "_task"]).select(
        *df.columns, *[(F.col(f"_{m}_offset") + F.col(f"_{m}_own")).alias(f"{m}_before") for m in measures]
    )


def average_rank(df: DataFrame, value: str, by: list[str] | None = None, out: str = "rank") -> DataFrame:
    """Add ``out``: 1-based ascending rank of ``value`` within ``by``; ties share their mean rank.

    NULL values get a NULL rank and do not count for the others.
    """
    by = list(by or [])
    present = df.where(F.col(value).isNotNull())
    counts = present.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sums(counts, by, [value], ["_n"]).select(
        *by, value, (F.col("_n_before") + (F.col("_n") + 1) / 2.0).alias(out)
    )
    return null_safe_join(df, ranked, by + [value], "left")


def positions(df: DataFrame, order: list[str], by: list[str] | None = None, out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``by`` ordered by ``order``.

    ``order`` must identify rows uniquely within a group.
    """
    by = list(by or [])
    t = df.withColumn("_one", F.lit(1))
    res = prefix_sums(t, by, order, ["_one"])
    return res.withColumnRenamed("_one_before", out).drop("_one")


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs ordered correctly, ties one half.

    Returns ``by`` columns plus ``n_rows``, ``n_positive`` and ``auc`` (NULL when a class is absent). Rows
    with a NULL score or label are left out. Scores are first collapsed to (group, score) counts.
    """
    by = list(by or [])
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    counts = rows.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg")
    )
    return roc_auc_from_counts(counts, score, "_pos", "_neg", by)


def roc_auc_from_counts(counts: DataFrame, score: str, pos: str, neg: str, by: list[str] | None = None) -> DataFrame:
    """ROC AUC from one row per (group, score) holding its positive and negative counts."""
    by = list(by or [])
    pre = prefix_sums(counts.select(*by, score, F.col(pos).alias("_pos"), F.col(neg).alias("_neg")), by, [score], ["_neg"])
    p, n = F.sum("_pos"), F.sum("_neg")
    return pre.groupBy(*by).agg(
        F.coalesce(p + n, F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(p, F.lit(0)).cast("long").alias("n_positive"),
        F.when(
            (p > 0) & (n > 0),
            F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg") / 2.0)) / (p.cast("double") * n.cast("double")),
        ).alias("auc"),
    )


def minmax_scaled(col: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``; NULL when the range is empty."""
    return F.when(hi > lo, (col - lo) / (hi - lo))
