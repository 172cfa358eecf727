"""CSV tables with a header: missing-value tokens become NULL, types come from the declared schema.

Spark's CSV reader takes one ``nullValue`` token, and a lone ``NA`` in a numeric column makes inference
fall back to string. Every column is therefore read as text first; the usual missing-value tokens are
turned into NULL; then each column is cast to its declared type. For a table without a declared schema,
one aggregate counts per column how many non-missing values cast cleanly to integer, floating and
timestamp types, and the narrowest type that takes them all is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.session import work_path
from riskroll.sources.tables import SCHEMAS, TABLES, schema_of

# Text that stands for a missing value in CSV exports.
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null"]
_CANDIDATES = [T.LongType(), T.DoubleType(), T.TimestampNTZType()]


def _missing_to_null(c: str):
    return F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text. Quoted fields may hold line breaks, so each file is read by one task."""
    options = {"header": True, "escape": '"', "multiLine": True, "lineSep": "\n", "inferSchema": False}
    return spark.read.options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, table: str | None = None) -> DataFrame:
    """Read a header CSV; columns are typed by ``table``'s declared schema, or inferred when it has none.

    A value that its declared type can't hold is an error; ``load_csv_tables`` sets such rows aside instead.
    """
    raw = read_text(spark, path)
    text = raw.select(*[_missing_to_null(c).alias(c) for c in raw.columns])
    if table in SCHEMAS:
        declared = schema_of(table)
        missing = [f.name for f in declared.fields if f.name not in text.columns]
        if missing:
            raise ValueError(f"{path}: missing columns {missing}")
        return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])
    return text.select(*[F.col(c).cast(t).alias(c) if t != T.StringType() else F.col(c) for c, t in infer_types(text).items()])


def infer_types(text: DataFrame) -> dict[str, T.DataType]:
    """Per text column, the first of long, double, timestamp that every non-missing value casts to."""
    aggs = []
    for i, c in enumerate(text.columns):
        aggs.append(F.count(F.col(c)).alias(f"n{i}"))
        for j, t in enumerate(_CANDIDATES):
            aggs.append(F.count(F.col(c).try_cast(t)).alias(f"c{i}_{j}"))
    row = text.agg(*aggs).first()
    out = {}
    for i, c in enumerate(text.columns):
        n = row[f"n{i}"]
        fits = [t for j, t in enumerate(_CANDIDATES) if n > 0 and row[f"c{i}_{j}"] == n]
        out[c] = fits[0] if fits else T.StringType()
    return out


def read_csv_tables(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """``<folder>/<name>.csv`` for each name, typed by the declared schemas."""
    return {n: read_csv(spark, f"{folder.rstrip('/')}/{n}.csv", n) for n in names}


def load_csv_tables(spark: SparkSession, folder: str, out_dir: str, names=TABLES) -> DataFrame:
    """Load ``<folder>/<name>.csv`` (a file or a folder of files) into typed tables; report rows loaded and set aside.

    Each table is written to ``<out_dir>/<name>`` with a first column ``row_position``: the row's place, from 0, among
    all records of the table, files going by name. A row with a value that its column's type can't hold is set aside
    whole: ``<out_dir>/set_aside`` holds its table's name, its position and its fields as text. It keeps its place in
    the count.
    """
    report = []
    for name in names:
        typed = _typed_rows(spark, f"{folder.rstrip('/')}/{name}.csv", name, work_path(spark, f"csv-{name}"))
        wrong = typed.where("_wrong").select(F.lit(name).alias("table_name"), "row_position", "_fields")
        typed.where("not _wrong").drop("_wrong", "_fields").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        wrong.drop("table_name").write.mode("overwrite").parquet(f"{out_dir}/set_aside/table_name={name}")
        counts = typed.agg(F.count_if(~F.col("_wrong")).alias("loaded"), F.count_if("_wrong").alias("aside")).first()
        report.append((name, counts["loaded"], counts["aside"]))
    table = spark.createDataFrame(report, "table_name string, rows_loaded long, rows_set_aside long")
    table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/load_report")
    return table


def _typed_rows(spark: SparkSession, path: str, name: str, work: str) -> DataFrame:
    """Typed records with their position; ``_wrong`` marks those with unreadable values, ``_fields`` has their text."""
    declared, raw = schema_of(name), read_text(spark, path)
    missing = [f.name for f in declared.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    tokens = ", ".join(f"'{t}'" for t in MISSING_TOKENS)
    typed, wrong = [], []
    for f in declared.fields:
        text = f"IF(`{f.name}` IN ({tokens}), NULL, `{f.name}`)"
        if isinstance(f.dataType, T.StringType):
            typed.append(f"{text} AS `{f.name}`")
        else:
            value = f"TRY_CAST({text} AS {f.dataType.simpleString()})"
            typed.append(f"{value} AS `{f.name}`")
            wrong.append(f"({text} IS NOT NULL AND {value} IS NULL)")
    is_wrong = " OR ".join(wrong) or "FALSE"
    fields = ", ".join(f"`{f.name}`" for f in declared.fields)
    # A task reads its files one after the other, so a file's records have consecutive numbers. They are written once:
    # numbers given in a second reading could differ.
    numbered = raw.selectExpr(
        "_metadata.file_path AS _file", "MONOTONICALLY_INCREASING_ID() AS _number", *typed,
        f"{is_wrong} AS _wrong", f"IF({is_wrong}, ARRAY({fields}), NULL) AS _fields",
    )
    numbered.write.parquet(work)
    rows = spark.read.parquet(work)
    files = rows.groupBy("_file").agg(F.min("_number").alias("_first"), F.count("*").alias("_held"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    shifts = files.select("_file", (F.coalesce(F.sum("_held").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    placed = rows.join(F.broadcast(shifts), "_file")
    return placed.selectExpr("_number + _shift AS row_position", *[f"`{f.name}`" for f in declared.fields], "_wrong", "_fields")
