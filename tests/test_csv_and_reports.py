"""CSV loading, status moves and score bands on small rows made up for the tests."""

from __future__ import annotations

import csv

import pytest

from riskroll.plans.bureau import status_roll_rates
from riskroll.sources.csv import load_csv_tables


def test_csv_text_and_positions_survive(spark, tmp_path):
    header = ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"]
    odd = ['a "quoted", part', "line\nbreak", "  blanks  ", "back\\slash", "\u00e9", "e\u0301", "NA", "", "null", "None", "cr\r\nlf"]
    rows = [[i, -i, text] for i, text in enumerate(odd)] + [[90, "soon", "C"], [91, "1.5", "C"], [92, "NaN", "C"]]
    folder = tmp_path / "bureau_balance.csv"
    folder.mkdir()
    for part, own in (("part-0", rows[:6]), ("part-1", rows[6:])):
        with open(folder / f"{part}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows([header, *own])
    report = load_csv_tables(spark, str(tmp_path), str(tmp_path / "out"), ["bureau_balance"]).first()
    assert (report["rows_loaded"], report["rows_set_aside"]) == (len(rows) - 2, 2)
    loaded = {r["row_position"]: r for r in spark.read.parquet(str(tmp_path / "out" / "bureau_balance")).collect()}
    assert set(loaded) == set(range(len(rows))) - {11, 12}
    assert [loaded[i]["STATUS"] for i in range(len(odd))] == [None if t in ("NA", "", "null") else t for t in odd]
    assert [loaded[i]["MONTHS_BALANCE"] for i in range(3)] == [0, -1, -2] and loaded[13]["MONTHS_BALANCE"] is None
    aside = spark.read.parquet(str(tmp_path / "out" / "set_aside")).orderBy("row_position").collect()
    assert [(r["table_name"], r["row_position"], r["_fields"]) for r in aside] == [
        ("bureau_balance", 11, ["90", "soon", "C"]), ("bureau_balance", 12, ["91", "1.5", "C"])
    ]


def test_moves_need_two_months_in_a_row(spark):
    lines = [(1, -3, "0"), (1, -2, "1"), (1, -2, "c"), (1, -2, "1"), (1, 0, "0"), (2, -1, "x"), (2, 0, "C"), (2, 1, "?"), (2, 2, "C")]
    moves = status_roll_rates(spark.createDataFrame(lines, "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string"))
    assert {tuple(r) for r in moves.collect()} == {("0", "1", 1, 1.0), ("X", "C", 1, 1.0)}
