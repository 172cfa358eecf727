"""Merkle proofs, licence notices and vector codes against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.llm import compression, license_rules, licenses, merkle, queries

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests, and each one's siblings before and after it, level by level."""
    proofs, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for proof, p in zip(proofs, at, strict=True):
            run = p - p % 8
            proof.append(("".join(digests[run:p]), "".join(digests[p + 1 : run + 8])))
        digests, at = [sha(*digests[i : i + 8]) for i in range(0, len(digests), 8)], [p // 8 for p in at]
    return digests[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    trees = []
    for group in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted(groups[group], key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees.append((own, *plain_tree([r[2] for r in own])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return [(*r, subroot, root, p + up) for (own, subroot, proofs), up in zip(trees, above, strict=True) for r, p in zip(own, proofs, strict=True)]


@pytest.mark.parametrize(
    "sizes", [{"en": 70, None: 1, "de": 9, "é": 8, "": 2, "z": 600}, {"en": 1}, {None: 65}, {f"g{i}": 1 for i in range(12)}]
)
def test_manifest_matches_a_plain_tree(spark, sizes):
    random.seed(7)
    rows = [(random.choice([None, i, i // 2]), g, sha(str(i // 2))) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "id long, lang string, leaf string").withColumn("tree", F.lit("clashing name"))
    got = merkle.manifest(table, "leaf", "lang", "id").withColumn("again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.again == r.root for r in got)
    found = [(r.id, r.lang, r.leaf, r.subroot, r.root, [tuple(link) for link in r.proof]) for r in got]
    assert sorted(found, key=str) == sorted(plain_manifest(rows), key=str)


def test_manifest_of_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "id long, lang string, leaf string"), "leaf", "lang", "id").count() == 0


def test_document_manifest_detects_altered_texts(spark, tmp_path):
    rows = [(i, t, lang, s, n) for i, (t, lang, s, n) in enumerate([("Ab é", "en", "x", 4), (None, None, None, None), ("", "en", "", 0), ("ABC", "de", "x", 3)] * 8)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)

    for i, text, lang, source, n in rows:
        fields = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)]
        assert got[i].leaf == sha(*fields)
        altered = zlib.crc32(str(i).encode()) % 3 == 0 and text not in (None, "")
        assert got[i].verified == (not altered)


def test_licences_of_notices():
    def labels(text):
        return {f[0] for f in licenses.find_licenses(" " + " ".join(WORDS.findall(text.lower())) + " ")}

    assert labels("Licensed under the Apache License, Version 2.0.") == {"apache-2.0", "apache"}  # the phrase stays
    assert labels("SPDX-License-Identifier: LGPL-2.1-only") == {"lgpl-2.1"}
    assert labels("the GPLv2 code, or CC BY-SA 4.0") == {"gpl-2.0", "cc-by-sa-4.0", "cc-by"}
    assert labels("an Apache helicopter under licence") == set()
    assert len(license_rules.rules()) > 300


def test_contained_detections_are_dropped():
    rules = license_rules.rules()
    high, low = (next(i for i, r in enumerate(rules) if r.priority == p) for p in (0, 3))
    random.seed(3)
    for _ in range(300):
        found = list({(s := random.randrange(9), s + random.randrange(1, 6), random.choice([high, low, low + 1])) for _ in range(6)})
        kept = licenses._outermost(found)

        def beats(a, b):
            holds = a[0] <= b[0] and a[1] >= b[1] and rules[a[2]].priority <= rules[b[2]].priority
            return holds and (a[:2] != b[:2] or a[2] < b[2])

        assert sorted(kept) == sorted(b for b in found if not any(beats(a, b) for a in found if a != b))


def test_licence_query_matches_brute_force(spark, tmp_path):
    random.seed(5)
    pool = ["gnu", "General", "public", "license", "license,", "MIT", "apache", "cc", "by", "CC-BY", "é", "3.0", " ", "…", "\n"]
    texts = [None, "", "...", "mit license " * 3000, *[random.choice(["", " "]).join(random.choices(pool, k=40)) for _ in range(60)]]
    texts += [" ".join(random.choices(pool, k=60)) for _ in range(100)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in queries.license_notices(spark, str(tmp_path)).collect():
        w = WORDS.findall("".join(c.lower() if c.isascii() else c for c in texts[row.doc_id] or ""))
        places = [(i, label) for phrase, label in license_rules.PHRASES.items() for i in range(len(w)) if w[i : i + phrase.count(" ") + 1] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(w), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_tree_search_finds_the_nearest_entry():
    rng = np.random.default_rng(2)
    for book, points in (
        (rng.integers(-3, 4, (256, 4)), rng.integers(-4, 5, (2000, 4))),  # many ties and equal entries
        (rng.integers(-900, 900, (256, 16)), rng.integers(-900, 900, (500, 16))),
        (rng.integers(-(2**26), 2**26, (100, 3)), rng.integers(-(2**26), 2**26, (300, 3))),
        (np.zeros((40, 2), np.int64), rng.integers(-4, 5, (30, 2))),
        (np.array([[5, 5]]), rng.integers(-4, 5, (30, 2))),
    ):
        squares = ((points[:, None] - book[None]) ** 2).sum(2)
        numbers, errors = compression.Search(book).nearest(points)
        assert (numbers == squares.argmin(1)).all() and (errors == squares.min(1)).all()


@pytest.mark.parametrize("n", [700, 20, 0])
def test_vector_codes_match_brute_force(spark, tmp_path, n):
    rng = np.random.default_rng(4)
    vectors = {int(i): rng.normal(0, 0.3, 8).astype(np.float32) for i in rng.permutation(n * 3)[:n]}
    rows = [(i, [float(x) for x in v], int(i) % 3 or None) for i, v in vectors.items()]
    odd = [(-1, None, 1), (-2, [float("nan")] * 12, 1), (-3, [None] + [0.5] * 7, 1), (-4, [float("inf")] * 8, 2)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: r for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert set(got) == set(vectors)
    if not n:
        return
    ids = sorted(vectors)
    whole = np.floor(np.stack([vectors[i] for i in ids]).astype(float) * 1024).astype(np.int64)
    entries, numbers, errors = [], [], 0
    for part in np.split(whole, 4, axis=1):
        book = part[:256].copy()
        for turn in range(5):
            squares = ((part[:, None] - book[None]) ** 2).sum(2)
            own = squares.argmin(1)
            if turn < 4:
                for k in set(own.tolist()):
                    book[k] = part[own == k].sum(0) // (own == k).sum()
        entries += book.ravel().tolist()
        numbers.append(own)
        errors = errors + squares.min(1)
    digest = sha(",".join(map(str, entries)))
    sums = {label: sum(int(e) for i, e in zip(ids, errors, strict=True) if (i % 3 or None) == label) for label in (None, 1, 2)}
    for at, i in enumerate(ids):
        code = "".join(f"{own[at]:02x}" for own in numbers)
        assert (got[i].code, got[i].error, got[i].label_error, got[i].codebooks_sha256) == (code, errors[at], sums[i % 3 or None], digest)
