"""Column expressions shared by the jobs: NaN handling, sentinel fills and signed ratios.

Spark keeps NaN apart from NULL: NaN wins ``max`` and poisons ``avg``. The jobs treat a NaN measure as
missing, so every expression that reads a floating measure goes through ``clean``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING = -99

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)

POS_INF = float("inf")


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, _FLOATING)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, _INTEGRAL + _FLOATING)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a table, without the file-order helper columns."""
    return [c for c in df.columns if not c.startswith("_")]


def clean(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into NULL (a no-op for non-floating columns)."""
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


def filled(df: DataFrame, name: str, value=MISSING) -> Column:
    """The column as double with NULL and NaN replaced by ``value``."""
    return F.coalesce(clean(df, name).cast("double"), F.lit(float(value)))


def filled_sql(name: str, kind: str, value=MISSING) -> str:
    """``filled`` as SQL text, for tables of many columns: building a column object takes many calls to the JVM."""
    x = f"CAST(`{name}` AS DOUBLE)"
    present = f"NULLIF({x}, DOUBLE('NaN'))" if kind in ("float", "double") else x
    return f"COALESCE({present}, DOUBLE({value}))"


def signed_ratio(num: Column, den: Column, zero_over_zero: Column | None = None) -> Column:
    """``num / den`` where a non-zero numerator over 0 is infinity with the numerator's sign.

    0/0 gives ``zero_over_zero`` (NULL by default). Written with ``when`` so that ANSI mode never sees a
    division by zero.
    """
    inf = F.lit(POS_INF)
    zz = zero_over_zero if zero_over_zero is not None else F.lit(None).cast("double")
    return (
        F.when(den != 0, num / den)
        .when(num > 0, inf)
        .when(num < 0, -inf)
        .when(num.isNotNull() & den.isNotNull(), zz)
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the right-hand key columns are dropped."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    rest = [F.col(f"__r_{c}").alias(c) for c in right.columns if c not in keys]
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.select(*[F.col(c) for c in left.columns], *rest)
