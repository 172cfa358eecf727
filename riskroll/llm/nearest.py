"""Approximate nearest neighbours by cosine, with an inverted multi-index.

The two halves of each unit vector are quantised apart, by two small codebooks, and every pair of centroids is a
cell. A query walks through the cells by the sum of its two centroid distances, from a heap, until the cells it
has passed hold a given share of all vectors, and enough of them for all its neighbours. That share is measured on
a sample: the more structure the vectors have, the fewer cells a query must pass. The vectors in those cells, and
no others, are compared exactly.

Cells are gathered into chunks of similar size, common cells being split. Each chunk's vectors reach a task one by one,
followed by the queries that pass any of its cells; a block of queries at a time, each cell is compared with those that
pass it, as one matrix product. So a task holds one chunk and one block, however large the table is.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.llm.storage import stored

CENTROIDS = 32  # of each half, at least
SAMPLE = 20_000  # vectors that the codebooks are fitted on, at most
ROUNDS = 12
RECALL = 0.96
CELL = 4096  # vectors for each cell of a large table, on average
TRIALS = 500  # sampled vectors whose neighbours in the sample show how far a query must go
CHUNK = 8192
QUERIES = 256


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centroids, fewer than ``size`` if there are fewer points."""
    centroids = points[rng.permutation(len(points))[:size]].copy()
    for _ in range(ROUNDS):
        nearest = _distances(points, centroids).argmin(1)
        for i in range(len(centroids)):
            if (own := nearest == i).any():
                centroids[i] = points[own].mean(0)
    return centroids


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in vectors])


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit[:, : unit.shape[1] // 2], unit[:, unit.shape[1] // 2 :]


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Which cells a query passes, by the sum of its distances to both centroids, until they hold ``wanted`` vectors."""
    rows, columns = np.argsort(first), np.argsort(second)
    passed, held = np.zeros(sizes.shape, bool), 0
    heap, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        passed[rows[i], columns[j]] = True
        held += sizes[rows[i], columns[j]]
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[rows[a]] + second[columns[b]], a, b))
    return passed


def share_to_visit(sample: np.ndarray, books: list[np.ndarray], k: int, recall: float) -> float:
    """The share of all vectors that queries must pass to find ``recall`` of their ``k`` nearest, as the sample has it."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    first, second = (_distances(half, book) for half, book in zip(_halves(sample), books, strict=True))
    cells = first.argmin(1) * second.shape[1] + second.argmin(1)
    needed = []
    for query in range(min(TRIALS, len(sample))):
        scores = unit @ unit[query]
        scores[query] = -np.inf
        nearest = np.argpartition(-scores, min(k, len(scores) - 1))[:k]
        sums = (first[query][:, None] + second[query]).ravel()[cells]
        needed += (sums[:, None] <= sums[nearest]).mean(0).tolist()
    return float(np.quantile(needed, recall))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each row that ``is_query`` selects.

    Ranks start at 1 and ties go to the smaller id; a query's own id is never among its neighbours. Rows take no
    part if their id is null or their vector is null, all zero, or holds null or non-finite components, nor if it is
    of another length than most that remain. Rows that share an id count once, by the best score of their vectors.
    Without any other vector, a query has no rows. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("query"))
    rows = rows.where("vec_id is not null")
    usable = rows.where(_usable(F.col("vector")))
    commonest = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, total = commonest or (0, 0)
    usable = usable.where(F.size("vector") == size)
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if size < 2:
        return empty
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) < int((1 << 40) * min(1.0, SAMPLE / total))
    sample = usable.where(chosen).select("vector").toPandas()["vector"]
    sample = _matrix(sample if len(sample) else usable.limit(1).toPandas()["vector"])
    rng = np.random.default_rng(1)
    centroids = max(CENTROIDS, round((total / CELL) ** 0.5))
    books = [_codebook(half, centroids, rng) for half in _halves(sample)]
    visited = share_to_visit(sample, books, k, recall) if len(sample) > 1 else 1.0
    shape = len(books[0]), len(books[1])

    @F.pandas_udf("int")
    def cell(values: pd.Series) -> pd.Series:
        first, second = (_distances(h, b).argmin(1) for h, b in zip(_halves(_matrix(values)), books, strict=True))
        return pd.Series(first * shape[1] + second, dtype="int32")

    indexed = stored(usable.withColumn("cell", cell("vector")), "multi-index")
    sizes = np.zeros(shape, np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes.flat[row["cell"]] = row["count"]

    # A query's own id does not count, however many vectors it has.
    copies = indexed.groupBy("vec_id").count().agg(F.max("count")).first()[0]
    wanted = max(visited * total, k + copies)

    # Cells in a row share a chunk until it is full; a cell larger than a chunk is spread over several.
    first_chunk = (np.cumsum(sizes.ravel()) - sizes.ravel()) // CHUNK
    spread = -(-sizes.ravel() // CHUNK)
    chunks = int((first_chunk + np.maximum(spread, 1)).max())
    spark = vectors.sparkSession
    places = spark.createDataFrame(
        [(i, int(c), int(n)) for i, (c, n) in enumerate(zip(first_chunk, spread, strict=True)) if n], "cell int, first int, spread int"
    )
    entries = indexed.join(F.broadcast(places), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("vec_id"), "spread")).cast("int").alias("chunk"),
        "vec_id", "vector", "cell", F.lit(None).cast("binary").alias("passed"),
    )
    queries = indexed.where("query")
    if queries.isEmpty():
        return empty
    chunk_cells = np.repeat(np.arange(sizes.size), spread)
    cell_chunks = first_chunk[chunk_cells] + np.arange(len(chunk_cells)) - np.repeat(np.cumsum(spread) - spread, spread)

    @F.pandas_udf("passed binary, chunks array<int>")
    def route(values: pd.Series) -> pd.DataFrame:
        first, second = (_distances(h, b) for h, b in zip(_halves(_matrix(values)), books, strict=True))
        passed = [cells_by_distance(a, b, sizes, wanted).ravel() for a, b in zip(first, second, strict=True)]
        met = [np.unique(cell_chunks[cells[chunk_cells]]).astype(np.int32) for cells in passed]
        return pd.DataFrame({"passed": [np.packbits(cells).tobytes() for cells in passed], "chunks": met})

    asked = queries.withColumn("route", route("vector")).select(
        F.explode("route.chunks").alias("chunk"), "vec_id", "vector", "cell", F.col("route.passed").alias("passed")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, held, asking = None, [], []
        for batch in batches:
            for row in batch.to_dict("records"):
                if row["chunk"] != chunk or len(asking) == QUERIES:
                    if asking:
                        yield _best(asking, held, k)
                    chunk, held, asking = row["chunk"], held if row["chunk"] == chunk else [], []
                (held if row["passed"] is None else asking).append(row)
        if asking:
            yield _best(asking, held, k)

    met = entries.unionByName(asked).repartitionById(chunks, "chunk").sortWithinPartitions("chunk", F.col("passed").isNotNull())
    found = met.mapInPandas(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best(asking, entries, k: int) -> pd.DataFrame:
    """The best ``k`` entries of one chunk for each query of one block, among the cells that the query passes."""
    entries = sorted(entries, key=lambda r: r["cell"])
    query_ids, ids = (np.array([r["vec_id"] for r in rows], np.int64) for rows in (asking, entries))
    queries, others = (_matrix([r["vector"] for r in rows]) for rows in (asking, entries))
    lengths, other_lengths = (np.linalg.norm(m, axis=1) for m in (queries, others))
    passed = np.stack([np.unpackbits(np.frombuffer(r["passed"], np.uint8)) for r in asking]).astype(bool)
    scores = np.full((len(queries), len(ids)), -np.inf)
    cells, starts = np.unique([r["cell"] for r in entries], return_index=True)
    for cell, start, end in zip(cells, starts, [*starts[1:], len(ids)], strict=True):
        here = np.flatnonzero(passed[:, cell])
        if len(here):
            scores[here, start:end] = queries[here] @ others[start:end].T / lengths[here, None] / other_lengths[start:end]
    scores[query_ids[:, None] == ids] = -np.inf
    k *= int(np.unique(ids, return_counts=True)[1].max())  # an id with several vectors may take several places
    # The last digits of a product depend on the size of the matrices, and equal vectors must have equal scores.
    last = max(len(ids) - k, 0)
    least = np.partition(scores, last, axis=1)[:, last, None]
    row, entry = np.nonzero(np.isfinite(scores) & (scores >= least - 1e-11))
    order = np.lexsort((ids[entry], -scores[row, entry].round(12), row))
    row, entry = row[order], entry[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, entry = row[first], entry[first]
    exact = (queries[row] * others[entry]).sum(axis=1) / lengths[row] / other_lengths[entry]
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": ids[entry], "score": exact})
