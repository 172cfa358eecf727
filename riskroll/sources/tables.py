"""The eight credit tables: names, declared schemas, keys, and readers that keep file order.

File order matters for the category dictionaries, which number values by first appearance. Parquet scans
expose each row's file and position through the ``_metadata`` column, so the order survives any
partitioning; ``with_file_position`` turns it into one global 0-based position without moving rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPLICANT_KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
PREVIOUS_KEY = "SK_ID_PREV"
LABEL = "TARGET"

# Predictor columns shared by the training and test applications, in table order.
_APPLICATION_PREDICTORS = """
NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string,
CNT_CHILDREN int, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double,
NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string,
NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, DAYS_EMPLOYED int,
DAYS_REGISTRATION double, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, OCCUPATION_TYPE string,
CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int, WEEKDAY_APPR_PROCESS_START string,
HOUR_APPR_PROCESS_START int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double,
EXT_SOURCE_3 double, APARTMENTS_AVG double, EMERGENCYSTATE_MODE string, OBS_30_CNT_SOCIAL_CIRCLE double,
DEF_30_CNT_SOCIAL_CIRCLE double, DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_3 int,
AMT_REQ_CREDIT_BUREAU_YEAR double
"""

# Declared schema of every table, as DDL in table order.
SCHEMAS: dict[str, str] = {
    "application_train": "SK_ID_CURR long, TARGET int, " + _APPLICATION_PREDICTORS,
    "application_test": "SK_ID_CURR long, " + _APPLICATION_PREDICTORS,
    "bureau": """
        SK_ID_CURR long, SK_ID_BUREAU long, CREDIT_ACTIVE string, CREDIT_CURRENCY string, DAYS_CREDIT int,
        CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE double, DAYS_ENDDATE_FACT double,
        AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG int, AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double,
        AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int,
        AMT_ANNUITY double""",
    "bureau_balance": "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string",
    "previous_application": """
        SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, AMT_APPLICATION double,
        AMT_CREDIT double, AMT_DOWN_PAYMENT double, AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string,
        HOUR_APPR_PROCESS_START int, FLAG_LAST_APPL_PER_CONTRACT string, NFLAG_LAST_APPL_IN_DAY int,
        RATE_DOWN_PAYMENT double, NAME_CASH_LOAN_PURPOSE string, NAME_CONTRACT_STATUS string, DAYS_DECISION int,
        NAME_PAYMENT_TYPE string, CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string,
        CHANNEL_TYPE string, SELLERPLACE_AREA int, CNT_PAYMENT double, NAME_YIELD_GROUP string,
        PRODUCT_COMBINATION string, DAYS_FIRST_DUE double, DAYS_LAST_DUE double, DAYS_TERMINATION double,
        NFLAG_INSURED_ON_APPROVAL double""",
    "pos_cash_balance": """
        SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, CNT_INSTALMENT double, CNT_INSTALMENT_FUTURE double,
        NAME_CONTRACT_STATUS string, SK_DPD int, SK_DPD_DEF int""",
    "credit_card_balance": """
        SK_ID_PREV long, SK_ID_CURR long, MONTHS_BALANCE int, AMT_BALANCE double, AMT_CREDIT_LIMIT_ACTUAL int,
        AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_POS_CURRENT double,
        AMT_INST_MIN_REGULARITY double, AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double,
        AMT_RECEIVABLE_PRINCIPAL double, AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double,
        CNT_DRAWINGS_CURRENT int, CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD int,
        SK_DPD_DEF int""",
    "installments_payments": """
        SK_ID_PREV long, SK_ID_CURR long, NUM_INSTALMENT_VERSION double, NUM_INSTALMENT_NUMBER int,
        DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, AMT_INSTALMENT double, AMT_PAYMENT double,
        RECORDED_AT timestamp_ntz, LOADED_AT timestamp_ntz""",
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)
HISTORY_TABLES: tuple[str, ...] = TABLES[2:]
KEY_NAMES: tuple[str, ...] = (APPLICANT_KEY, BUREAU_KEY, PREVIOUS_KEY)

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"
POSITION = "_position"


def schema_of(name: str) -> T.StructType:
    """The declared schema of a table as a ``StructType``."""
    return T._parse_datatype_string(" ".join(SCHEMAS[name].split()))


def key_columns(columns: list[str] | tuple[str, ...]) -> list[str]:
    """The entity keys among ``columns``, in catalogue order."""
    return [k for k in KEY_NAMES if k in columns]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def table_feed(spark: SparkSession, base_dir: str, name: str) -> tuple[str, str | None]:
    """The folder and file pattern that stream a table, whether it is one file or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(table_path(base_dir, name))
    if files.getFileStatus(path).isDirectory():
        return table_path(base_dir, name), None
    return base_dir, f"{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one table; with ``with_order`` add its file path and row position in that file."""
    df = spark.read.parquet(table_path(base_dir, name))
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(FILE_PATH),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def read_tables(spark: SparkSession, base_dir: str, names=TABLES, with_order: bool = False) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n, with_order) for n in names}


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_position``: the row's 0-based position in file order (files by name, then row position).

    ``df`` must carry ``_file_path`` and ``_row_index`` (see ``read_table``). A single input file needs no
    work. Otherwise row counts per file are aggregated (one row per input file) and turned into offsets on
    the driver, so rows never move; the offset table is bounded by the number of input files.
    """
    if len(df.inputFiles()) <= 1:
        return df.withColumn(POSITION, F.col(ROW_INDEX))
    counts = df.groupBy(FILE_PATH).agg(F.count(F.lit(1)).alias("n")).orderBy(FILE_PATH).collect()
    offsets, total = [], 0
    for row in counts:
        offsets.append((row[FILE_PATH], total))
        total += row["n"]
    offset_df = df.sparkSession.createDataFrame(offsets, f"{FILE_PATH} string, _file_offset long")
    return (
        df.join(F.broadcast(offset_df), FILE_PATH)
        .withColumn(POSITION, F.col("_file_offset") + F.col(ROW_INDEX))
        .drop("_file_offset")
    )



def data_columns_of(df: DataFrame) -> list[str]:
    """The table's own columns, without the file-order helper columns."""
    return [c for c in df.columns if c not in (FILE_PATH, ROW_INDEX, POSITION)]
