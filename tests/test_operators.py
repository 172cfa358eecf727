"""Small operators: CSV source, label filter, projections, flags, fills, stats join, best trial."""

from __future__ import annotations


import pytest
from riskroll.operators.encoding import apply_dictionary, filter_by_label, fit_dictionary
from riskroll.plans.search import best_trial
from riskroll.sources.csv import read_csv
from riskroll.sources.tables import POSITION, read_table


def test_csv_missing_tokens_and_declared_types(spark, tmp_path):
    path = tmp_path / "bureau_balance.csv"
    path.write_text("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,-1,C\n2,NA,X\n3,,N/A\n")
    df = read_csv(spark, str(path), "bureau_balance")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "int", "string"]
    assert [tuple(r) for r in df.orderBy("SK_ID_BUREAU").collect()] == [(1, -1, "C"), (2, None, "X"), (3, None, None)]


def test_csv_type_inference(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text("a,b,c,d\n1,1.5,x,2018-01-01 10:00:00\nNA,2,y,\n3,null,z,2018-01-02 00:00:00.5\n")
    df = read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string", "timestamp_ntz"]


def test_csv_round_trip_of_a_table(spark, sf0001, tmp_path):
    original = read_table(spark, sf0001, "bureau")
    original.write.option("header", True).csv(str(tmp_path / "bureau.csv"))
    back = read_csv(spark, str(tmp_path / "bureau.csv"), "bureau")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))


def test_filter_by_label_and_absent_label(spark):
    rows = spark.createDataFrame([(0, "Closed"), (1, "Active"), (2, "active")], f"{POSITION} long, CREDIT_ACTIVE string")
    d = fit_dictionary(rows, ["CREDIT_ACTIVE"])
    coded = apply_dictionary(rows, d, ["CREDIT_ACTIVE"])
    assert [r[POSITION] for r in filter_by_label(coded, d, "CREDIT_ACTIVE", "Active").collect()] == [1]
    assert filter_by_label(coded, d, "CREDIT_ACTIVE", "Sold").count() == 0


def test_best_trial_summary(spark):
    trials = spark.createDataFrame(
        [(0, 0.1, 16, 0.70001), (1, 0.2, 32, 0.75004), (2, 0.3, 64, 0.75004)],
        "trial int, learning_rate double, num_leaves int, mean_test_score double",
    )
    import riskroll.plans.search as search

    space = search.SPACE
    try:
        search.SPACE = {"learning_rate": space["learning_rate"], "num_leaves": space["num_leaves"]}
        r = best_trial(trials).first()
    finally:
        search.SPACE = space
    assert r["n_trials"] == 3 and r["best_score"] == pytest.approx(0.75)
    assert r["best_settings"]["learning_rate"] == 0.2
