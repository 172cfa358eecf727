"""The whole corpus pipeline on small texts made up for the test, with clashing column names."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    passage = prose(30)
    texts = {i: prose(40) for i in range(60)}
    texts |= {i: f"{prose(10)} vilescum grotfilth {prose(10)} vilescum" for i in range(60, 100)}  # stands for toxic text
    texts |= {100: texts[0], 101: texts[1] + " extra", 102: f"{prose(9)} {passage} {prose(9)}", 103: f"{prose(20)} jo@site.org", 104: None}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    documents = documents.withColumns({name: F.lit(1) for name in ("_id", "_hash", "toxicity")})
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 60)) for i in range(90)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = documents, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        path = str(tmp_path / name)
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
        left.append({r["doc_id"]: r["text"] for r in docs.collect()})
    kept = set(range(60))
    assert set(left[0]) == kept | {100, 101, 102, 103, 104}
    assert set(left[1]) == kept | {102, 103, 104}
    assert set(left[2]) == kept | {103, 104} == set(left[3])
    assert "jo@site.org" in left[2][103] and "jo@site.org" not in left[3][103]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left[3])
