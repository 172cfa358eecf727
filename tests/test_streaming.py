"""Streaming and incremental jobs equal a one-shot computation, whatever the batch sizes and restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskroll.plans.pos_cash import dpd_stats
from riskroll.streaming import jobs

PAYMENT_KEY = [
    "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
    "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT", "RECORDED_AT",
]


def split_feed(src: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files in file order; returns the folder and the file names."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="riskroll-feed-")
    names = []
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for i in range(parts):
        name = f"part-{i:05d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, name))
        names.append(name)
    return folder, names


def brute_force_rollup(path: str) -> pd.DataFrame:
    df = pq.read_table(path).to_pandas()
    first = df.sort_values("LOADED_AT").drop_duplicates(PAYMENT_KEY, keep="first")
    first = first.assign(late=first["DAYS_ENTRY_PAYMENT"] > first["DAYS_INSTALMENT"], paid=first["AMT_PAYMENT"].fillna(0))
    return first.groupby("SK_ID_CURR").agg(
        n_payments=("late", "size"), n_late=("late", "sum"), total_paid=("paid", "sum"), last_loaded_at=("LOADED_AT", "max")
    )


def as_frame(df) -> pd.DataFrame:
    return df.toPandas().set_index("SK_ID_CURR").sort_index()


@pytest.mark.parametrize("parts", [1, 4])
def test_installments_rollup_matches_batch(spark, sf0001, parts):
    src = os.path.join(sf0001, "installments_payments.parquet")
    folder, _ = split_feed(src, parts)
    root = tempfile.mkdtemp(prefix="riskroll-rollup-")
    got = as_frame(jobs.installments_rollup_stream(spark, folder, root, os.path.join(root, "ckpt"), files_per_batch=1))
    want = brute_force_rollup(src).sort_index()
    assert list(got.index) == list(want.index)
    assert (got["n_payments"].values == want["n_payments"].values).all()
    assert (got["n_late"].values == want["n_late"].values).all()
    assert np.allclose(got["total_paid"].values, want["total_paid"].values)
    assert (pd.to_datetime(got["last_loaded_at"]).values == pd.to_datetime(want["last_loaded_at"]).values).all()


def test_installments_rollup_resumes_without_double_counting(spark, sf0001):
    src = os.path.join(sf0001, "installments_payments.parquet")
    folder, names = split_feed(src, 4)
    hidden = tempfile.mkdtemp(prefix="riskroll-later-")
    for n in names[2:]:
        os.rename(os.path.join(folder, n), os.path.join(hidden, n))
    root = tempfile.mkdtemp(prefix="riskroll-rollup-")
    ckpt = os.path.join(root, "ckpt")
    jobs.installments_rollup_stream(spark, folder, root, ckpt, files_per_batch=1)
    for n in names[2:]:
        os.rename(os.path.join(hidden, n), os.path.join(folder, n))
    got = as_frame(jobs.installments_rollup_stream(spark, folder, root, ckpt, files_per_batch=1))
    want = brute_force_rollup(src).sort_index()
    assert (got["n_payments"].values == want["n_payments"].values).all()


def test_missed_payment_delivered_twice_counts_once(spark, sf0001):
    table = pq.read_table(os.path.join(sf0001, "installments_payments.parquet"))
    missed = table.filter(pc.is_null(table["AMT_PAYMENT"])).slice(0, 1)
    folder = tempfile.mkdtemp(prefix="riskroll-feed-")
    for name in ("part-00000.parquet", "part-00001.parquet"):
        pq.write_table(missed, os.path.join(folder, name))
    root = tempfile.mkdtemp(prefix="riskroll-rollup-")
    got = jobs.installments_rollup_stream(spark, folder, root, os.path.join(root, "_checkpoint"), files_per_batch=1).collect()
    assert [r["n_payments"] for r in got] == [1]


def test_streaming_jobs_read_tables_of_several_files(spark, sf0001):
    base = tempfile.mkdtemp(prefix="riskroll-tables-")
    folder, _ = split_feed(os.path.join(sf0001, "bureau_balance.parquet"), 3)
    os.rename(folder, os.path.join(base, "bureau_balance.parquet"))
    one, several = (jobs.streaming_bureau_balance_flags_query(spark, d) for d in (sf0001, base))
    assert one.count() > 0 and one.exceptAll(several).count() == 0 and several.exceptAll(one).count() == 0
    with pytest.raises(FileNotFoundError):
        jobs.streaming_installments_rollup_query(spark, base)


def test_bureau_flags_stream_matches_batch(spark, sf0001):
    src = os.path.join(sf0001, "bureau_balance.parquet")
    folder, _ = split_feed(src, 3)
    root = tempfile.mkdtemp(prefix="riskroll-flags-")
    got = jobs.bureau_flags_stream(spark, folder, os.path.join(root, "t"), os.path.join(root, "c"), files_per_batch=1)
    got = got.toPandas().set_index("SK_ID_BUREAU").sort_index()
    df = pq.read_table(src).to_pandas()
    want = df.assign(
        fresh=(df["MONTHS_BALANCE"] >= -3).astype(int), dpd=df["STATUS"].isin(["1", "2", "3", "4", "5"]).astype(int)
    ).groupby("SK_ID_BUREAU").agg(n_lines=("fresh", "size"), HAS_FRESH_INSTALLMENT=("fresh", "max"), HAS_DPDs=("dpd", "max"))
    assert (got[["n_lines", "HAS_FRESH_INSTALLMENT", "HAS_DPDs"]].values == want.sort_index().values).all()


def test_daily_payments_count_every_payment(spark, sf0001):
    src = os.path.join(sf0001, "installments_payments.parquet")
    folder, _ = split_feed(src, 3)
    root = tempfile.mkdtemp(prefix="riskroll-daily-")
    got = jobs.daily_payments_stream(spark, folder, os.path.join(root, "d"), os.path.join(root, "c"), files_per_batch=1)
    got = got.toPandas().set_index("recorded_day").sort_index()
    df = pq.read_table(src).to_pandas()
    first = df.sort_values("LOADED_AT").drop_duplicates(PAYMENT_KEY, keep="first")
    first = first.assign(day=first["RECORDED_AT"].dt.date, late=(first["LOADED_AT"] - first["RECORDED_AT"]) > pd.Timedelta(hours=48))
    want = first.groupby("day").agg(n_payments=("late", "size"), n_late_arrivals=("late", "sum"))
    assert got.index.is_unique
    assert list(got.index) == list(want.index)
    assert (got["n_payments"].values == want["n_payments"].values).all()
    assert (got["n_late_arrivals"].values == want["n_late_arrivals"].values).all()


def test_pos_cash_upsert_resumes_and_matches_batch(spark, sf0001):
    pos = spark.read.parquet(os.path.join(sf0001, "pos_cash_balance.parquet"))
    months = sorted(r[0] for r in pos.select("MONTHS_BALANCE").distinct().collect())
    early = pos.where(pos.MONTHS_BALANCE <= months[2])
    root = tempfile.mkdtemp(prefix="riskroll-upsert-")
    staged = jobs.pos_cash_upsert(spark, pos, root, stop_after=3)
    assert sorted(staged.collect()) == sorted(dpd_stats(early).collect())
    again = jobs.pos_cash_upsert(spark, pos, root, stop_after=0)
    assert sorted(again.collect()) == sorted(staged.collect())
    final = jobs.pos_cash_upsert(spark, pos, root)
    assert sorted(final.collect()) == sorted(dpd_stats(pos).collect())
    from riskroll.plans.pos_cash import dpd_stats_from_counts

    middle = months[len(months) // 2]
    as_of = dpd_stats_from_counts(jobs.pos_cash_state_counts(spark, os.path.join(root, "log"), middle))
    assert sorted(as_of.collect()) == sorted(dpd_stats(pos.where(pos.MONTHS_BALANCE <= middle)).collect())


def test_feature_refresh_equals_full_rebuild(spark, sf0001):
    import math

    from riskroll.plans.matrix import feature_matrix, matrix_tables
    from riskroll.streaming import refresh

    feeds = tempfile.mkdtemp(prefix="riskroll-feeds-")
    later = tempfile.mkdtemp(prefix="riskroll-later-")
    for feed in refresh.FEEDS:
        table = pq.read_table(os.path.join(sf0001, f"{feed}.parquet"))
        os.makedirs(os.path.join(feeds, feed))
        os.makedirs(os.path.join(later, feed))
        bounds = np.linspace(0, table.num_rows, 4).astype(int)
        for i in range(3):
            target = feeds if i == 0 else later
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(target, feed, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="riskroll-refresh-")
    refresh.continuous_feature_refresh(spark, sf0001, feeds, root)
    for feed in refresh.FEEDS:
        for i in (1, 2):
            os.rename(os.path.join(later, feed, f"part-{i}.parquet"), os.path.join(feeds, feed, f"part-{i}.parquet"))
    current = refresh.continuous_feature_refresh(spark, sf0001, feeds, root, files_per_batch=1)
    full = feature_matrix(matrix_tables(spark, sf0001))
    got = sorted(tuple(r) for r in current.select(*full.columns).collect())
    want = sorted(tuple(r) for r in full.collect())

    def same(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        return x == y

    assert len(got) == len(want)
    assert all(all(same(p, q) for p, q in zip(a, b)) for a, b in zip(got, want))
