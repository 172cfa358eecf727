"""Jobs without SQL, checked against brute-force pandas computations on the same tables."""

from __future__ import annotations

import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskroll.plans import applications, quality
from riskroll.sources.tables import TABLES


def table(base: str, name: str) -> pd.DataFrame:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pandas()


def test_column_profile(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r for r in quality.column_profile_query(spark, sf001).collect()}
    for name in TABLES:
        df = table(sf001, name)
        for c in df.columns:
            r = got[(name, c)]
            s = df[c]
            assert r["has_null"] == bool(s.isna().any())
            if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
                vals = s.dropna()
                assert r["min_value"] == pytest.approx(float(vals.min())) and r["max_value"] == pytest.approx(float(vals.max()))
                if pd.api.types.is_integer_dtype(s) or (pd.api.types.is_float_dtype(s) and r["kind"] != "float"):
                    assert r["kind"] == ("int" if vals.min() < 0 else "uint")


def test_null_profile(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r for r in quality.null_profile_query(spark, sf001).collect()}
    for name in TABLES:
        arrow = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        for c in arrow.column_names:
            col = arrow.column(c).to_pandas()
            r = got[(name, c)]
            is_float = pd.api.types.is_float_dtype(col)
            nulls = int(arrow.column(c).null_count)
            nans = int(np.isnan(col.to_numpy(dtype=float, na_value=0.0)).sum() - 0) if is_float else 0
            if is_float:
                nans = int(pd.isna(col).sum()) - nulls
            values = pd.Series(arrow.column(c).drop_null().to_pylist(), dtype=object)
            distinct = len({("nan" if isinstance(v, float) and math.isnan(v) else v) for v in values})
            assert (r["rows"], r["nulls"], r["nans"], r["distinct_values"]) == (arrow.num_rows, nulls, nans, distinct), (name, c)


def test_approx_distinct_within_five_percent(spark, sf001):
    bureau = table(sf001, "bureau")
    exact = bureau.groupby("CREDIT_TYPE", dropna=False)["SK_ID_CURR"].nunique()
    got = {r["CREDIT_TYPE"]: r["approx_applicants"] for r in quality.approx_distinct_applicants_by_credit_type_query(spark, sf001).collect()}
    assert len(got) == len(exact)
    for k, v in exact.items():
        key = None if (isinstance(k, float) and math.isnan(k)) else k
        assert abs(got[key] - v) <= 0.05 * v
    lines = table(sf001, "bureau_balance")
    exact = lines.groupby("MONTHS_BALANCE")["SK_ID_BUREAU"].nunique()
    got = {r["MONTHS_BALANCE"]: r["approx_loans"] for r in quality.approx_distinct_loans_by_month_query(spark, sf001).collect()}
    assert set(got) == set(exact.index)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_income_quantiles_rank_bound(spark, sf001):
    train = table(sf001, "application_train")
    got = {r["NAME_INCOME_TYPE"]: r for r in applications.income_quantiles_query(spark, sf001).collect()}
    for key, grp in train.groupby("NAME_INCOME_TYPE", dropna=False):
        vals = np.sort(grp["AMT_INCOME_TOTAL"].dropna().to_numpy())
        n = len(vals)
        r = got[None if (isinstance(key, float) and math.isnan(key)) else key]
        assert r["n_rows"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            lo_rank = np.searchsorted(vals, r[col], side="left") + 1
            hi_rank = np.searchsorted(vals, r[col], side="right")
            assert lo_rank - slack <= target <= hi_rank + slack


def test_heavy_hitters_against_exact_counts(spark, sf001):
    got = {(r["table_name"], r["column_name"], r["key_value"]): r["est_rows"] for r in quality.heavy_hitter_keys_query(spark, sf001).collect()}
    for name in TABLES:
        df = table(sf001, name)
        for col in [c for c in ("SK_ID_CURR", "SK_ID_BUREAU", "SK_ID_PREV") if c in df.columns]:
            counts = df[col].value_counts()
            n = len(df)
            for value, count in counts.items():
                key = (name, col, int(value))
                if count >= 0.01 * n:
                    assert key in got and abs(got[key] - count) <= 0.01 * count
                if count < 0.005 * n:
                    assert key not in got


def test_heavy_hitters_are_counted_exactly_among_many_keys(spark):
    keys = spark.range(60_000).union(spark.range(2_000).selectExpr("7L")).coalesce(1).toDF("SK_ID_CURR")
    got = quality.heavy_hitter_keys({"loans": keys}).collect()
    assert [tuple(r) for r in got] == [("loans", "SK_ID_CURR", 7, 2_001)]


def exact_auc(y: np.ndarray, s: np.ndarray) -> float | None:
    pos, neg = s[y == 1], s[y != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_auc_estimate_and_screen(spark, sf001):
    train = table(sf001, "application_train")
    keep = train["EXT_SOURCE_2"].notna()
    exact = exact_auc(train.loc[keep, "TARGET"].to_numpy(), train.loc[keep, "EXT_SOURCE_2"].to_numpy())
    r = applications.auc_binned_estimate_query(spark, sf001).first()
    assert r["n_rows"] == int(keep.sum()) and abs(r["auc"] - exact) <= 0.005
    screen = {r["column_name"]: r for r in applications.feature_auc_screen_query(spark, sf001).collect()}
    for c in ("AMT_CREDIT", "EXT_SOURCE_1", "DAYS_BIRTH", "CNT_CHILDREN"):
        k = train[c].notna()
        assert screen[c]["auc"] == pytest.approx(exact_auc(train.loc[k, "TARGET"].to_numpy(), train.loc[k, c].to_numpy()))
        assert screen[c]["n_rows"] == int(k.sum())


def test_category_variants(spark, sf001):
    got = {(r["table_name"], r["column_name"], r["normal_form"]): (r["n_variants"], list(r["variants"]), r["n_rows"])
           for r in quality.category_variant_report_query(spark, sf001).collect()}
    want = {}
    for name in TABLES:
        df = table(sf001, name)
        for c in df.columns:
            if df[c].dtype != object:
                continue
            vals = df[c].dropna()
            forms = vals.map(lambda v: unicodedata.normalize("NFC", v).strip().lower())
            for form, grp in vals.groupby(forms):
                exact = sorted(set(grp))
                if len(exact) >= 2:
                    want[(name, c, form)] = (len(exact), exact, len(grp))
    assert got == want


def test_debug_sample_report(spark, sf001):
    got = {r["table_name"]: r for r in quality.debug_sample_query(spark, sf001).collect()}
    for name in TABLES:
        df = table(sf001, name).head(10_000)
        first = df.columns[0]
        r = got[name]
        assert (r["rows_kept"], r["first_col_min"], r["first_col_max"]) == (len(df), df[first].min(), df[first].max())
