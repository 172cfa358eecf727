"""Which rows stay when near duplicates are dropped."""

from __future__ import annotations

from collections import Counter

from riskroll.llm import near_duplicates


def test_exactly_one_row_of_each_class_stays(spark):
    # Invented texts; upper case makes a near duplicate.
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(20)) for w in ("red", "blue", "green", "grey"))
    rows = [
        (1, one, "a"), (2, one.upper(), "a"), (2, two, "a"),  # an id with a duplicate and with a text of its own
        (3, three, "a"), (3, three, "a"), (3, three.upper(), "a"),  # repeated rows of the id that stays
        (None, four, "a"), (None, four, "a"), (None, two, "a"),
        (4, None, "a"), (4, None, "a"), (None, "...", "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = Counter((r.doc_id, r.text and r.text.lower()) for r in kept.collect())
    assert got == Counter({(1, one): 1, (2, two): 1, (3, three): 1, (None, four): 1, (4, None): 2, (None, "..."): 1})
