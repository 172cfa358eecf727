"""Group texts that share at least four fifths of their word shingles, with a MinHash LSH forest.

Texts with the same shingles are one text from the start. Each distinct text gets a MinHash signature, cut into
trees; the signatures of a tree, sorted, are a prefix trie. Texts that agree on a prefix in any tree are
candidates. The prefix starts at the full depth and is shortened until a pair at the threshold is found with the
target probability. Every candidate pair is then compared on its exact shingles.

Large groups are never listed pair by pair: members of a trie node are dealt into blocks, and each pair of blocks
is compared as two small matrices that yield only counts of links and a spanning forest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.shingles import shingles
from riskroll.llm.storage import releasing, small_side, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 20
FULL_DEPTH = 8
RECALL = 0.995
BLOCK = 96  # texts of one trie node compared at a time

_RANDOM = np.random.default_rng(20_240_229)
_XOR = _RANDOM.integers(0, 1 << 32, (TREES * FULL_DEPTH, 1), np.uint32)
_TIMES = _RANDOM.integers(0, 1 << 32, (TREES * FULL_DEPTH, 1), np.uint32) | np.uint32(1)


def prefix_depth(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """The longest prefix on which a pair at the threshold agrees, in at least one tree, with the wanted probability."""
    depth = FULL_DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def tree_prefixes(grams: np.ndarray, depth: int) -> np.ndarray:
    """One hash per tree of the first ``depth`` minima of the text's signature."""
    low = np.full(TREES * FULL_DEPTH, np.uint32(0xFFFFFFFF))
    values = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, ((values[at : at + 1024] ^ _XOR) * _TIMES).min(axis=1), out=low)
    labels = low.reshape(TREES, FULL_DEPTH)[:, :depth].astype(np.uint64)
    prefixes = np.arange(1, TREES + 1, dtype=np.uint64)
    for i in range(depth):
        prefixes = (prefixes ^ labels[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        prefixes ^= prefixes >> np.uint64(29)
    return prefixes.view(np.int64)


def _signatures(documents: DataFrame, depth: int) -> DataFrame:
    """(doc_id, text_hash, content, prefixes); ``content`` identifies the set of shingles, null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in releasing(batches):
            contents, prefixes = [], []
            for text in batch["text"]:
                grams = shingles(text.as_py(), SHINGLE_WORDS)
                contents.append(hashlib.md5(grams.tobytes(), usedforsecurity=False).digest() if len(grams) else None)
                prefixes.append(tree_prefixes(grams, depth) if len(grams) else None)
            columns = [batch["doc_id"], batch["text_hash"], pa.array(contents, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "content", "prefixes"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(sign, f"doc_id {id_type}, text_hash long, content binary, prefixes array<long>")


def _blocks(texts: DataFrame) -> DataFrame:
    """(content, blocks) of every candidate: the pairs of blocks in which it must be compared.

    Trie nodes with the same members are compared once, in their first tree.
    """
    members = texts.select("content", F.posexplode("prefixes").alias("tree", "prefix"))
    nodes = (
        members.groupBy("tree", "prefix")
        .agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(content))").alias("who"))
        .where("n > 1")
        .groupBy("n", "who")
        .agg(F.min(F.struct("tree", "prefix")).alias("node"))
        .select("node.tree", "node.prefix", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    )
    part, other = F.col("part"), F.col("other")
    pair = F.xxhash64("tree", "prefix", F.least(part, other), F.greatest(part, other))
    return (
        members.join(nodes, ["tree", "prefix"])
        .withColumn("part", F.pmod(F.xxhash64("content"), "parts").cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .groupBy("content")
        .agg(F.collect_list(F.struct(pair.alias("block"), "tree", "part", (part == other).alias("whole"))).alias("blocks"))
    )


def _compare(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """For texts of one pair of blocks: the links of each, and the first text of its linked group.

    Pairs that also met in an earlier tree are counted there, but still connect here.
    """
    sets = [np.frombuffer(r["grams"], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    everywhere = int((times == len(sets)).sum())
    shared = (times > 1) & (times < len(sets))
    place = np.cumsum(shared) - 1
    common = np.full((len(sets), len(sets)), everywhere, np.float32)
    keep = shared[column]
    owner, column = owner[keep], place[column[keep]]
    for at in range(0, int(shared.sum()), 4096):  # the matrices stay small for long texts, too
        inside = (column >= at) & (column < at + 4096)
        matrix = np.zeros((len(sets), 4096), np.float32)
        matrix[owner[inside], column[inside] - at] = 1
        common += matrix @ matrix.T
    linked = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    whole = rows[0]["whole"]
    if not whole:
        parts = np.array([r["part"] for r in rows])
        linked &= parts[:, None] != parts[None, :]
    groups = np.arange(len(sets))
    while True:  # every text takes the first text among its own and its neighbours' groups
        near = np.where(linked, groups[None, :], len(sets)).min(axis=1, initial=len(sets))
        lower = np.minimum(groups, near)
        lower = lower[lower]
        if (lower == groups).all():
            break
        groups = lower
    tree = rows[0]["tree"]
    if tree and linked.any():
        prefixes = np.array([r["prefixes"][:tree] for r in rows])
        for t in range(tree):
            linked &= prefixes[:, None, t] != prefixes[None, :, t]
    return linked.sum(axis=1), groups


def _links(documents: DataFrame, texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """(content, n_links, first): for each block, how many links a text has there, and whom it is grouped with."""
    wanted = texts.join(candidates, "content").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "content", "prefixes", "blocks"
    )
    wanted = small_side(stored(wanted, "near-duplicate-candidates"), 200_000)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    bodies = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(wanted, same)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, BLOCK) for b in releasing(batches) for at in range(0, len(b), BLOCK)):  # shingles outweigh texts
            grams = pa.array([shingles(t.as_py(), SHINGLE_WORDS).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("content", "prefixes", "blocks")), grams], [*names, "grams"])

    names = ["content", "prefixes", "blocks"]
    types = {f.name: f.dataType.simpleString() for f in wanted.schema}
    schema = f"{', '.join(f'{c} {types[c]}' for c in names)}, grams binary"
    met = (
        bodies.select("text", *names)
        .mapInArrow(shingled, schema)
        .select("content", "prefixes", "grams", F.inline("blocks"))
        .repartition("block")
        .sortWithinPartitions("block", "content")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in releasing(batches) for at in range(0, len(batch), BLOCK) for row in batch.slice(at, BLOCK).to_pylist())
        found: list[tuple] = []
        for _, block in groupby(rows, key=lambda r: r["block"]):
            texts = list({r["content"]: r for r in block}.values())  # repeated rows count once
            if len(texts) > 1:
                links, groups = _compare(texts)
                found += [
                    (texts[i]["content"], int(links[i]), texts[g]["content"])
                    for i, g in enumerate(groups.tolist()) if links[i] or g != i or (groups == i).sum() > 1
                ]
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[], [], []]
        types = (pa.binary(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["content", "n_links", "first"])

    return met.mapInArrow(compared, "content binary, n_links long, first binary")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of the (a, b) edges is connected with.

    Nodes are moved to smaller neighbours, in turn from larger and from smaller ones, until all edges are stars.
    The edges are written after each round, and the number of rounds grows with the logarithm of a chain's length.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        moved = small.select(F.col("b").alias("a"), F.col("root").alias("b")).union(small.select("a", F.col("root").alias("b")))
        moved = stored(moved.where("a != b").distinct(), "edges")
        # Stars: every node has one edge, and no centre is a leaf of another.
        leaves, twice = moved.count(), moved.groupBy("a").count().where("count > 1").limit(1).count()
        if not leaves or not twice and not moved.join(moved.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count():
            return moved.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = moved


def _classified(documents: DataFrame, recall: float) -> DataFrame:
    """``near_duplicate_classes`` with ``content`` and ``first``: the text's shingles, and the row that leads its class.

    The leading row has the smallest doc_id, null coming last, and then the smallest text_hash.
    """
    signed = stored(_signatures(documents, prefix_depth(recall=recall)), "signatures")
    with_words = signed.where("content is not null")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "prefixes")
    texts = with_words.groupBy("content").agg(F.min(row).alias("one"), F.count("*").alias("n_copies"))
    texts = stored(texts.select("content", "one.*", "n_copies"), "distinct-texts")
    links = stored(_links(documents, texts, _blocks(texts)), "links")
    roots = connected(links.select(F.col("content").alias("a"), F.col("first").alias("b")))
    counts = links.groupBy("content").agg(F.sum("n_links").alias("n_links"))
    placed = (
        texts.select("content", F.struct("unnamed", "doc_id", "text_hash").alias("own"), "n_copies")
        .join(counts, "content", "left")
        .join(roots.withColumnRenamed("node", "content"), "content", "left")
        .withColumn("root", F.coalesce("root", "content"))
    )
    firsts = placed.groupBy("root").agg(F.min("own").alias("first"))
    classes = placed.join(firsts, "root").select("content", "first", "n_links", "n_copies")
    return signed.join(classes, "content", "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        "content",
        "first",
    )


def near_duplicate_classes(documents: DataFrame, recall: float = RECALL) -> DataFrame:
    """(doc_id, text_hash, class_id, n_links, n_copies) of every row of ``documents``.

    ``class_id`` is the smallest doc_id among the rows connected by links, ``n_links`` the number of different
    texts that share at least four fifths of this one's five-word shingles, and ``n_copies`` the number of rows
    with the very same shingles. Case, punctuation and spacing do not tell texts apart. A text of fewer than five
    words is one shingle. Null, empty and wordless texts are like no other: each keeps its own id as its class.
    Null ids are kept; a class of only null ids has a null id. Other columns are ignored.
    """
    return _classified(documents, recall).drop("content", "first")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """Exactly one row of each class, with the columns of ``documents``; rows without words all stay.

    The row kept has the smallest doc_id, null ids coming last. If that id has several texts in the class, one of
    them stays, and of rows with the same id and text any one. Texts that share an id but not a class do not
    affect each other.
    """
    leads = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    rows = _classified(documents, RECALL).where("content is not null")
    keys = rows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), leads.alias("leads")).count()
    surplus = stored(keys.where("not leads or count > 1"), "surplus-rows")
    # Columns are named through their tables, as documents may have columns of any name.
    same = documents["doc_id"].eqNullSafe(surplus["_id"]) & (F.xxhash64(documents["text"]) == surplus["_hash"])
    kept = documents.join(small_side(surplus), same, "left_anti")
    repeated = surplus.where("leads")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(documents.join(small_side(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))
