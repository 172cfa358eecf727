"""Raw-table ingest: check the declared schema, quarantine rows with a NULL key, turn NaN into NULL.

Each table is written whole (overwrite, so a rerun replaces earlier output) with its declared column names
and types. The load report counts rows read and written, quarantined rows, repeated rows among those
written and NaN values replaced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import is_floating
from riskroll.sources.tables import TABLES, key_columns, read_table, schema_of


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds it with another type."""


def check_schema(name: str, df: DataFrame) -> None:
    actual = {f.name: f.dataType for f in df.schema.fields}
    for f in schema_of(name).fields:
        if f.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if actual[f.name] != f.dataType:
            raise SchemaMismatch(f"{name}: column {f.name} is {actual[f.name].simpleString()}, not {f.dataType.simpleString()}")


def ingest_table(spark: SparkSession, name: str, df: DataFrame, out_dir: str) -> tuple:
    """Validate, clean and write one table; returns its load-report row."""
    check_schema(name, df)
    declared = schema_of(name)
    keys = key_columns([f.name for f in declared.fields])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    floats = [f.name for f in declared.fields if is_floating(f.dataType)]
    typed = df.select(*[F.col(f.name) for f in declared.fields])
    cleaned = typed.select(
        *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in floats else F.col(c) for c in typed.columns]
    )
    stats = typed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(null_key).alias("null_key_rows"),
        *[F.count_if(~null_key & F.isnan(F.col(c))).alias(f"_nan_{c}") for c in floats],
    ).first()
    cleaned.where(~null_key).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    typed.where(null_key).withColumn("table_name", F.lit(name)).write.mode("overwrite").parquet(
        os.path.join(out_dir, "_quarantine", name)
    )
    written = spark.read.parquet(os.path.join(out_dir, name))
    n_written = stats["rows_read"] - stats["null_key_rows"]
    repeated = n_written - written.dropDuplicates().count()
    nans = sum(stats[f"_nan_{c}"] for c in floats)
    return (name, stats["rows_read"], n_written, stats["null_key_rows"], repeated, nans)


def ingest_raw_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    rows = [ingest_table(spark, name, df, out_dir) for name, df in tables.items()]
    return spark.createDataFrame(
        rows,
        "table_name string, rows_read long, rows_written long, null_key_rows long, repeated_rows long, nan_to_null long",
    )


def ingest_raw_tables_query(spark: SparkSession, base_dir: str) -> DataFrame:
    from riskroll.session import work_path

    tables = {n: read_table(spark, base_dir, n) for n in TABLES}
    return ingest_raw_tables(spark, tables, work_path(spark, "ingested"))
