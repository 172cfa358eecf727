"""The feature matrix: coded and filled applications joined to the four history rollups.

Training and test applicants share one pass: both are coded with the training dictionary, stacked, and
joined once to the rollups of the point-of-sale, card, bureau and earlier-application histories, so each
rollup is computed and shuffled once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskroll.functions.columns import string_columns
from riskroll.operators.encoding import apply_dictionary
from riskroll.operators.joins import star_join
from riskroll.plans.applications import fill_missing, fit_application_dictionary
from riskroll.operators.encoding import fit_dictionary
from riskroll.plans.bureau import bureau_features, status_dictionary
from riskroll.plans.cards import credit_card_features
from riskroll.plans.pos_cash import pos_cash_features
from riskroll.plans.previous import previous_app_features
from riskroll.sources.tables import APPLICANT_KEY as CURR
from riskroll.sources.tables import BUREAU_KEY as BUREAU
from riskroll.sources.tables import LABEL, data_columns_of, read_table, with_file_position

IS_TRAIN = "is_train"
SUFFIXES = ("_POS_CASH", "_CC", "_BUREAU", "_PREV_APP")


def fit_matrix_dictionaries(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three dictionaries the matrix needs, each fitted on its whole table (in file order)."""
    train = tables["application_train"]
    previous = tables["previous_application"]
    return {
        "application": fit_application_dictionary(train),
        "status": status_dictionary(tables["bureau_balance"]),
        "previous": fit_dictionary(previous, string_columns(previous.select(*data_columns_of(previous)))),
    }


def feature_matrix(
    tables: dict[str, DataFrame],
    dictionaries: dict[str, DataFrame] | None = None,
    applicants: DataFrame | None = None,
) -> DataFrame:
    """One row per training and test applicant: id, label (NULL for test), ``is_train`` and predictors.

    Without ``dictionaries``, ``application_train``, ``bureau_balance`` and ``previous_application`` must
    carry file positions so the dictionaries can be fitted. With ``applicants`` (a DataFrame of
    SK_ID_CURR), only those applicants' rows are built; their values equal those of a full build. One of the two
    application tables may be absent.
    """
    dictionaries = dictionaries or fit_matrix_dictionaries(tables)
    roots = {n: tables[n] for n in ("application_train", "application_test") if n in tables}
    bureau = tables["bureau"]
    balance = tables["bureau_balance"]
    histories = {n: tables[n] for n in ("pos_cash_balance", "credit_card_balance", "previous_application")}
    if applicants is not None:
        keys = applicants.select(CURR).distinct()
        roots = {n: t.join(keys, CURR, "left_semi") for n, t in roots.items()}
        bureau = bureau.join(keys, CURR, "left_semi")
        balance = balance.join(bureau.select(BUREAU).distinct(), BUREAU, "left_semi")
        histories = {n: t.join(keys, CURR, "left_semi") for n, t in histories.items()}
    apps = None
    for name, root in roots.items():
        flat = root.selectExpr(*[f"`{c}`" for c in data_columns_of(root)], f"{name == 'application_train'} AS {IS_TRAIN}")
        apps = flat if apps is None else apps.unionByName(flat, allowMissingColumns=True)
    if LABEL not in apps.columns:
        apps = apps.withColumn(LABEL, F.lit(None).cast("int"))
    apps = fill_missing(apply_dictionary(apps, dictionaries["application"]), exclude=(LABEL,))
    rollups = [
        (pos_cash_features(histories["pos_cash_balance"]), SUFFIXES[0]),
        (credit_card_features(histories["credit_card_balance"]), SUFFIXES[1]),
        (bureau_features(bureau, balance, dictionaries["status"]), SUFFIXES[2]),
        (previous_app_features(histories["previous_application"], dictionaries["previous"]), SUFFIXES[3]),
    ]
    matrix = star_join(apps, CURR, rollups)
    first = [CURR, LABEL, IS_TRAIN]
    return matrix.selectExpr(*[f"`{c}`" for c in (*first, *[c for c in matrix.columns if c not in first])])


ORDERED = ("application_train", "bureau_balance", "previous_application")  # dictionaries are fitted on these


def matrix_tables(spark: SparkSession, base_dir: str, ordered: bool = False) -> dict[str, DataFrame]:
    """The tables of the matrix, with file positions where they are needed or, with ``ordered``, everywhere."""
    out = {}
    for n in (*ORDERED, "application_test", "bureau", "pos_cash_balance", "credit_card_balance"):
        placed = ordered or n in ORDERED
        df = read_table(spark, base_dir, n, with_order=placed)
        out[n] = with_file_position(df) if placed else df
    return out


def predictor_columns(matrix: DataFrame) -> list[str]:
    return [c for c in matrix.columns if c not in (CURR, LABEL, IS_TRAIN)]


def feature_matrix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_matrix(matrix_tables(spark, base_dir))
