"""Hand-worked cases: dictionaries, loan history, ranks and AUC, blends, narrowing, folds, early stopping."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskroll.functions.ranking import average_rank, positions, roc_auc
from riskroll.operators.encoding import apply_dictionary, fit_dictionary
from riskroll.operators.profiling import downcast_plan
from riskroll.plans.applications import sum_of_squares
from riskroll.plans.bureau import bureau_features, loan_gaps
from riskroll.sources.tables import POSITION


def test_first_appearance_dictionary_and_coding(spark):
    train = spark.createDataFrame([(0, "b"), (1, None), (2, "a"), (3, "b"), (4, "c")], f"{POSITION} long, x string")
    d = fit_dictionary(train, ["x"])
    assert {r["value"]: r["code"] for r in d.collect()} == {"b": 0, "a": 1, "c": 2}
    coded = apply_dictionary(train.drop(POSITION), d, ["x"]).collect()
    assert [r["x"] for r in coded] == [0, -1, 1, 0, 2]
    test = spark.createDataFrame([("c",), ("z",), (None,)], "x string")
    assert [r["x"] for r in apply_dictionary(test, d, ["x"]).collect()] == [2, -1, -1]


@pytest.fixture()
def loan_history(spark):
    bureau = spark.createDataFrame(
        [
            (1, 10, "Active", "EUR", -10, 100.0, 50.0, 5.0),
            (1, 11, "Closed", "EUR", -40, 200.0, None, 0.0),
            (1, 12, "Active", "EUR", -40, 100.0, 50.0, 0.0),
            (1, 13, "Closed", "EUR", -100, None, 0.0, 0.0),
            (2, 20, "Closed", "EUR", -5, 0.0, 0.0, 7.0),
        ],
        "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT int, "
        "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_OVERDUE double",
    )
    # Status lines in file order: codes C=0, 0=1, X=2, 1=3.
    lines = [(10, 0, "C"), (10, -4, "0"), (11, -3, "X"), (11, -9, "1"), (12, -4, "0")]
    balance = spark.createDataFrame(
        [(i, b, m, s) for i, (b, m, s) in enumerate(lines)], f"{POSITION} long, SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"
    )
    return bureau, balance


def test_bureau_features_hand_case(loan_history):
    bureau, balance = loan_history
    rows = {r["SK_ID_CURR"]: r for r in bureau_features(bureau, balance).collect()}
    one, two = rows[1], rows[2]
    assert one["DAYS_CREDIT"] == pytest.approx(-47.5)
    assert one["AMT_CREDIT_SUM"] == pytest.approx(75.25)
    assert one["AMT_CREDIT_SUM_DEBT"] == pytest.approx(0.25)
    assert one["AMT_CREDIT_SUM_OVERDUE"] == pytest.approx(1.25)
    assert one["CREDIT_ACTIVE_nunique"] == 2 and two["CREDIT_ACTIVE_nunique"] == 1
    assert (one["entries_in"], one["amt_active_credits"]) == (4, 2)
    assert two["amt_active_credits"] == 0
    assert one["DAYS_CREDIT_DIFF"] == pytest.approx(22.5)
    assert one["DAYS_CREDIT_DIFF_STD"] == pytest.approx(21.213203, abs=1e-6)
    assert two["DAYS_CREDIT_DIFF_STD"] == -99
    assert one["DEBT_CREDIT_RATIO"] == pytest.approx(0.25) and two["DEBT_CREDIT_RATIO"] == -99
    assert one["OVERDUE_DEBT_RATIO"] == pytest.approx(0.05) and two["OVERDUE_DEBT_RATIO"] == math.inf
    assert one["HAS_FRESH_INSTALLMENT"] == pytest.approx(-24.25) and one["HAS_DPDs"] == pytest.approx(-24.5)
    assert two["HAS_FRESH_INSTALLMENT"] == -99 and two["HAS_DPDs"] == -99


def test_loan_gaps_ties_and_order(loan_history):
    bureau, _ = loan_history
    rows = {r["SK_ID_BUREAU"]: (r["loan_order"], r["DAYS_CREDIT_DIFF"]) for r in loan_gaps(bureau).collect()}
    assert rows == {10: (1, 0), 11: (2, 30), 12: (3, 0), 13: (4, 60), 20: (1, 0)}


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 7.0), (4, 9.0), (5, None)], "id long, v double")
    got = {r["id"]: r["rank"] for r in average_rank(df, "v").collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0, 5: None}


def test_exact_auc_with_ties_and_missing_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.9)], "y int, s double")
    assert roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)
    one_class = spark.createDataFrame([(1, 0.1), (1, 0.4)], "y int, s double")
    assert roc_auc(one_class, "y", "s").first()["auc"] is None


def test_downcast_plan_ladder(spark):
    df = spark.createDataFrame(
        [(0, 0, -129, 0, 0.5, 0.5, 1.0, 1.0), (127, 200, 5, 70000, 65504.0, 70000.0, None, math.inf)],
        "a long, b long, c long, d long, e double, f double, g double, h double",
    )
    plan = {r["column_name"]: (r["to_type"], r["action"]) for r in downcast_plan(spark, {"t": df}).collect()}
    assert plan["a"] == ("byte", "cast") and plan["b"] == ("short", "cast") and plan["c"] == ("short", "cast")
    assert plan["d"] == ("int", "cast") and plan["e"] == ("float", "cast") and plan["f"] == ("float", "cast")
    assert plan["g"] == ("double", "keep") and plan["h"] == ("double", "drop")
    from_types = {r["column_name"]: r["from_type"] for r in downcast_plan(spark, {"t": df}).collect()}
    assert from_types["a"] == "long" and from_types["e"] == "double"


def test_feature_auc_screen_keeps_empty_columns(spark):
    from riskroll.plans.applications import feature_auc_screen

    df = spark.createDataFrame(
        [(1, 1, 0.9, None), (2, 0, 0.1, None), (3, 0, 0.5, None)], "SK_ID_CURR long, TARGET int, a double, b double"
    )
    got = {r["column_name"]: (r["n_rows"], r["n_positive"], r["auc"]) for r in feature_auc_screen(df).collect()}
    assert got == {"a": (3, 1, 1.0), "b": (0, 0, None)}


def test_sum_of_squares(spark):
    df = spark.createDataFrame([(3.0, 4.0), (None, 2.0), (None, None)], "a double, b double")
    out = sum_of_squares(df, ["a", "b"])
    assert out.columns == ["a^2+b^2"]
    assert [r[0] for r in out.collect()] == [25.0, 4.0, 0.0]


def test_positions_unchanged_by_repartition(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("k"), (F.col("id") % 3).alias("g"))
    a = {(r["g"], r["k"]): r["p"] for r in positions(df, ["k"], ["g"], "p").collect()}
    b = {(r["g"], r["k"]): r["p"] for r in positions(df.repartition(7), ["k"], ["g"], "p").collect()}
    assert a == b and sorted(v for (g, _), v in a.items() if g == 0) == list(range(334))


def test_ranking_over_many_tasks(spark):
    df = spark.range(3000).select((F.col("id") * 7919 % 997).cast("double").alias("v"), (F.col("id") % 2).alias("g"))
    labels = df.select("g", "v", (F.hash("v") % 3 == 0).cast("int").alias("y"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep each sorted range a task of its own
    try:
        ranked = average_rank(df, "v", ["g"], "rank").toPandas()
        aucs = {r["g"]: r["auc"] for r in roc_auc(labels, "y", "v", ["g"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (ranked["rank"] == ranked.groupby("g")["v"].rank()).all()
    for g, rows in labels.toPandas().groupby("g"):
        ranks, hits = rows["v"].rank(), (rows["y"] == 1)
        n, p = len(rows), int(hits.sum())
        assert aucs[g] == pytest.approx((ranks[hits].sum() - p * (p + 1) / 2) / (p * (n - p)), abs=1e-12)


def test_ingest_quarantines_null_keys_and_counts_nans(spark, tmp_path):
    from riskroll.sources.ingest import SchemaMismatch, ingest_raw_tables

    # Made-up status lines: one NULL key, one NaN-free repeat.
    rows = [(1, -1, "C"), (1, -1, "C"), (None, -2, "X"), (2, -3, "0")]
    lines = spark.createDataFrame(rows, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string")
    loans = spark.createDataFrame(
        [(1, 1, "Active", "EUR", -5, 0, float("nan"), None, None, 0, 1.0, float("nan"), 0.0, 0.0, "Car loan", -1, None)],
        "SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT int, "
        "CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, "
        "CNT_CREDIT_PROLONG int, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
        "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int, AMT_ANNUITY double",
    )
    report = {r["table_name"]: r for r in ingest_raw_tables(spark, {"bureau_balance": lines, "bureau": loans}, str(tmp_path)).collect()}
    assert tuple(report["bureau_balance"])[1:] == (4, 3, 1, 1, 0)
    assert tuple(report["bureau"])[1:] == (1, 1, 0, 0, 2)
    written = spark.read.parquet(str(tmp_path / "bureau"))
    assert written.where(F.isnan("AMT_CREDIT_SUM_DEBT")).count() == 0
    assert spark.read.parquet(str(tmp_path / "_quarantine" / "bureau_balance")).count() == 1
    wrong = lines.withColumn("MONTHS_BALANCE", F.col("MONTHS_BALANCE").cast("double"))
    with pytest.raises(SchemaMismatch):
        ingest_raw_tables(spark, {"bureau_balance": wrong}, str(tmp_path / "again"))


def test_dictionary_matches_a_walk_through_the_file(spark, sf001):
    from riskroll.sources.tables import read_table, with_file_position

    train = with_file_position(read_table(spark, sf001, "application_train", with_order=True))
    cols = ["NAME_INCOME_TYPE", "ORGANIZATION_TYPE", "OCCUPATION_TYPE"]
    walked = {c: {} for c in cols}
    for row in train.orderBy(POSITION).select(cols).collect():
        for c in cols:
            if row[c] is not None:
                walked[c].setdefault(row[c], len(walked[c]))
    assert {(r["column_name"], r["value"], r["code"]) for r in fit_dictionary(train, cols).collect()} == {
        (c, v, i) for c in cols for v, i in walked[c].items()
    }
