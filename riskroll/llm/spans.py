"""The column type for marked stretches of a text, and digests of such columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ``plain`` tells spans in the clear from those that a rewriting or a checksum brought up.
SPANS = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("plain", T.BooleanType())
)


def as_rows(found: list[tuple]) -> list[dict]:
    return [dict(zip(SPANS.elementType.names, span, strict=True)) for span in found]


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def plain_only(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["plain"])


def counted(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
