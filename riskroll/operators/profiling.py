"""Column profiles and the narrowing plan: one aggregate per table gives every column's statistics.

The statistics of all columns come from a single ``agg`` (one scan) and reach the driver as one row per
table; the long-form result is then built from that metadata.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.functions.columns import clean, is_floating, is_integral

# Narrowing ladders: integer types by range, then floating. Ranges are inclusive.
INT_LADDER = [("byte", -(2**7), 2**7 - 1), ("short", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1), ("long", -(2**63), 2**63 - 1)]
FLOAT_MAX = 3.4028234663852886e38


# Plan type names for Spark's SQL type names that differ from them.
_PLAN_NAMES = {"tinyint": "byte", "smallint": "short", "bigint": "long"}


def type_name(dt: T.DataType) -> str:
    name = dt.simpleString()
    return _PLAN_NAMES.get(name, name)


def _kind(dt: T.DataType, lo) -> str:
    if is_integral(dt):
        return "int" if lo is not None and lo < 0 else "uint"
    if is_floating(dt):
        return "float"
    return "other"


def column_stats(df: DataFrame) -> list[dict]:
    """Per column: type, has missing (NULL or NaN), min and max of non-missing values, NaN and NULL counts."""
    aggs = []
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if is_floating(f.dataType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
        if is_integral(f.dataType) or is_floating(f.dataType):
            x = clean(df, f.name)
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs).first().asDict()
    out = []
    for i, f in enumerate(fields):
        out.append(
            {
                "column_name": f.name,
                "type": f.dataType,
                "rows": row["rows"],
                "nulls": row[f"n{i}"],
                "nans": row.get(f"nan{i}", 0) or 0,
                "min": row.get(f"lo{i}"),
                "max": row.get(f"hi{i}"),
            }
        )
    return out


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        for s in column_stats(df):
            numeric = is_integral(s["type"]) or is_floating(s["type"])
            rows.append(
                (
                    name,
                    s["column_name"],
                    _kind(s["type"], s["min"]),
                    (s["nulls"] + s["nans"]) > 0,
                    float(s["min"]) if numeric and s["min"] is not None else None,
                    float(s["max"]) if numeric and s["max"] is not None else None,
                )
            )
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, kind string, has_null boolean, min_value double, max_value double",
    )


def _narrowest(s: dict) -> tuple[str, str]:
    dt = s["type"]
    if s["nulls"] + s["nans"] > 0 or not (is_integral(dt) or is_floating(dt)):
        return type_name(dt), "keep"
    lo, hi = s["min"], s["max"]
    if lo is None:
        return type_name(dt), "keep"
    if is_integral(dt):
        for name, a, b in INT_LADDER:
            if a <= lo and hi <= b:
                return name, "cast"
        return type_name(dt), "drop"
    finite = lo not in (float("inf"), float("-inf")) and hi not in (float("inf"), float("-inf"))
    if finite and -FLOAT_MAX <= lo and hi <= FLOAT_MAX:
        return "float", "cast"
    return type_name(dt), "drop"


def downcast_plan(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        for s in column_stats(df):
            to, action = _narrowest(s)
            rows.append((name, s["column_name"], type_name(s["type"]), to, action))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, from_type string, to_type string, action string"
    )


def apply_downcast(df: DataFrame, plan_rows: list) -> DataFrame:
    """Apply one table's plan rows: cast, keep or drop each column; warn for every dropped column."""
    by_col = {r["column_name"]: r for r in plan_rows}
    cols = []
    for c in df.columns:
        r = by_col.get(c)
        if r is None or r["action"] == "keep":
            cols.append(F.col(c))
        elif r["action"] == "cast":
            cols.append(F.col(c).cast(r["to_type"]).alias(c))
        else:
            warnings.warn(f"column {c} fits no narrower type and is dropped", stacklevel=2)
    return df.select(*cols)
