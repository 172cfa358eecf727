"""Column-level steps: projections, boolean flags from predicates, and fills with per-column overrides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskroll.functions.columns import MISSING, clean, is_floating, is_numeric


def project_columns(df: DataFrame, drop=(), rename: dict[str, str] | None = None) -> DataFrame:
    """Drop ``drop`` and rename by ``rename`` in one projection."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in df.columns if c not in set(drop)])


def threshold_flags(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Add one boolean column per predicate; a predicate on a missing input gives false."""
    return df.withColumns({name: F.coalesce(pred, F.lit(False)) for name, pred in flags.items()})


def fill_with_overrides(df: DataFrame, default=MISSING, overrides: dict | None = None) -> DataFrame:
    """Fill NULL and NaN in numeric columns: ``overrides`` per column first, then ``default``."""
    overrides = overrides or {}
    out = []
    for f in df.schema.fields:
        if is_numeric(f.dataType):
            value = overrides.get(f.name, default)
            src = clean(df, f.name) if is_floating(f.dataType) else F.col(f.name)
            out.append(F.coalesce(src, F.lit(value).cast(f.dataType)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
