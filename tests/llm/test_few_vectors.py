"""Nearest neighbours in tables of a few vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.llm import nearest


@pytest.mark.parametrize("ids", [range(4), range(6), [3, 3, 3, 3, 3, 3, 0, 1, 2]])
def test_small_tables_give_all_neighbours_there_are(spark, ids):
    vectors = np.random.default_rng(5).normal(size=(len(ids), 8))
    rows = [(i, v.tolist(), n == 0) for n, (i, v) in enumerate(zip(ids, vectors, strict=True))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, asks boolean")
    got = nearest.nearest_neighbours(frame, F.col("asks")).collect()
    assert sorted(r.vec_id for r in got) == [i for i in ids if i != ids[0]]


def test_no_row_holds_more_than_one_vector(spark, monkeypatch):
    """Rows that hold whole lists of vectors outgrow a batch on large tables, where each list meets many queries."""
    vectors = np.random.default_rng(6).normal(size=(300, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(nearest, "CHUNK", 40)
    monkeypatch.setattr(nearest, "QUERIES", 7)
    found = nearest.nearest_neighbours(frame, F.col("vec_id") % 3 == 0, recall=1.0)
    assert "collect_" not in found._jdf.queryExecution().toString()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit @ unit.T - 2 * np.eye(300)
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    hits = sum(got[q, i + 1] in np.argsort(-scores[q])[:5] for q in range(0, 300, 3) for i in range(5))
    assert len(got) == 500 and hits >= 475
