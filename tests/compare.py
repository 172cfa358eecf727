"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

from riskroll.sources.tables import TABLES


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("n", float(v))
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("d", v.isoformat())
    return ("s", str(v))


def _coarse(v):
    if isinstance(v, tuple) and v and v[0] == "n":
        return v if float(v[1]).is_integer() else ("n", float(f"{v[1]:.5g}"))
    if isinstance(v, tuple) and v and v[0] == "l":
        return ("l", tuple(_coarse(x) for x in v[1]))
    return v


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == y[0] == "n":
        return math.isclose(x[1], y[1], rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple) and x and y and x[0] == y[0] == "l":
        return len(x[1]) == len(y[1]) and all(_close(a, b) for a, b in zip(x[1], y[1]))
    return x == y


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(tuple(_coarse(v) for v in r)))


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(base_dir, sql)
    got_df = spark_df.select(*cols)
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = normalise(got), normalise(expected)
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"\nspark:  {x}\nduckdb: {y}"
