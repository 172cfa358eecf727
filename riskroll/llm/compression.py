"""Compress vectors to a few bytes: product quantisation with an exact tree search for the nearest entry.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry in that part's codebook. The
codebooks are improved over a few rounds, each entry moving to the mean of the parts assigned to it. All components
are integers, so results don't depend on the order of rows.

The nearest entry comes from a geometric near-neighbour access tree over the codebook. Each node holds some entries as
split points and deals the others to the nearest of them; for every split point and every branch, it keeps the range
of distances between the two. A query that is further outside such a range than its best distance so far can't have its
nearest entry in that branch. The bounds are rounded outwards and ties stay in, and what remains is settled in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.storage import small_side, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 2**26  # of a scaled component; beyond it, squared distances could exceed 64 bits
BRANCHES = 8


@dataclass
class Node:
    """Some codebook entries: ``splits`` and, for each of them, the branch of other entries nearest to it.

    ``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to the entries in branch j.
    """

    splits: np.ndarray
    branches: list[Node | None] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    points, entries = points.astype(np.float64), entries.astype(np.float64)
    squares = (points**2).sum(1)[:, None] - 2 * points @ entries.T + (entries**2).sum(1)
    return np.sqrt(np.maximum(squares, 0))


def build(book: np.ndarray, numbers: np.ndarray | None = None) -> Node:
    """The tree over a codebook's entries. Split points are chosen far apart, one after the other."""
    numbers = np.arange(len(book)) if numbers is None else numbers
    if len(numbers) <= 2 * BRANCHES:
        return Node(numbers)
    between = _distances(book[numbers], book[numbers])
    chosen = [0]
    while len(chosen) < BRANCHES:
        chosen.append(int(between[:, chosen].min(1).argmax()))
    chosen = list(dict.fromkeys(chosen))  # fewer, if entries are equal
    rest = np.setdiff1d(np.arange(len(numbers)), chosen)
    own = between[np.ix_(rest, chosen)].argmin(1)
    node = Node(numbers[chosen], low=np.full((len(chosen), len(chosen)), np.inf), high=np.zeros((len(chosen), len(chosen))))
    for j in range(len(chosen)):
        members = rest[own == j]
        if len(members):
            node.low[:, j] = between[np.ix_(chosen, members)].min(1)
            node.high[:, j] = between[np.ix_(chosen, members)].max(1)
        if len(members) == len(rest):  # all in one branch, as with equal entries: list them
            return Node(numbers)
        node.branches.append(build(book, numbers[members]) if len(members) else None)
    return node


class Search:
    """The nearest entry of a codebook for many points at once, ties going to the lower number."""

    def __init__(self, book: np.ndarray):
        self.book, self.root = book, build(book)
        self.reach = np.sqrt((book.astype(np.float64) ** 2).sum(1)).max()

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry number, squared distance) of each point."""
        # Errors of a distance grow with the lengths of its two vectors. This bound has room for several of them.
        lengths = np.sqrt((points.astype(np.float64) ** 2).sum(1))
        slack = 2.0**-22 * np.sqrt(points.shape[1]) * (lengths + self.reach)
        state = _State(points, np.full(len(points), np.inf), slack, [], [])
        self._visit(self.root, np.arange(len(points)), state)
        rows, entries = np.concatenate(state.rows), np.concatenate(state.entries)
        # An entry met early may have been bettered since. All that could still be nearest are compared in integers.
        gaps = points[rows] - self.book[entries]
        squares = (gaps * gaps).sum(1)
        order = np.lexsort((entries, squares, rows))
        first = order[np.r_[True, rows[order][1:] != rows[order][:-1]]]
        return entries[first], squares[first]

    def _visit(self, node: Node, rows: np.ndarray, state: _State) -> None:
        away = _distances(state.points[rows], self.book[node.splits])
        state.best[rows] = np.minimum(state.best[rows], away.min(1))
        close = away <= (state.best[rows] + state.slack[rows])[:, None]
        at, split = np.nonzero(close)  # at least the nearest so far, if it is one of these
        state.rows.append(rows[at])
        state.entries.append(node.splits[split])
        home = away.argmin(1)
        for own in (True, False):  # a point's own branch first, as it lowers the bound for the others
            for j, branch in enumerate(node.branches):
                if branch is None:
                    continue
                bound = (state.best[rows] + state.slack[rows])[:, None]
                near = ((away - bound <= node.high[:, j]) & (away + bound >= node.low[:, j])).all(1) & ((home == j) == own)
                if near.any():
                    self._visit(branch, rows[near], state)


@dataclass
class _State:
    points: np.ndarray
    best: np.ndarray
    slack: np.ndarray
    rows: list[np.ndarray]
    entries: list[np.ndarray]


def _searches(books: list[np.ndarray]) -> list[Search]:
    return [Search(book) for book in books]


def _assigned(scaled: pd.Series, searches: list[Search]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: the vectors' components in it, their entry numbers and squared distances."""
    parts = np.split(np.stack(scaled.to_list()).astype(np.int64), PARTS, axis=1)
    for points, search in zip(parts, searches, strict=True):
        yield (points, *search.nearest(points))


def _moved(scaled: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    searches, width = _searches(books), books[0].shape[1]

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((PARTS, len(books[0])), np.int64)
        sums = np.zeros((PARTS, len(books[0]), width), np.int64)
        for batch in batches:
            if len(batch):
                for part, (points, numbers, _) in enumerate(_assigned(batch["scaled"], searches)):
                    order = np.argsort(numbers, kind="stable")
                    used, starts, sizes = np.unique(numbers[order], return_index=True, return_counts=True)
                    held[part, used] += sizes
                    sums[part, used] += np.add.reduceat(points[order], starts)
        part, entry = np.nonzero(held)
        yield pd.DataFrame({"part": part, "entry": entry, "held": held[part, entry], "sums": list(sums[part, entry])})

    found = scaled.select("scaled").mapInPandas(totals, "part int, entry int, held long, sums array<long>")
    means = found.groupBy("part", "entry").agg(
        F.sum("held").alias("held"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    moved = [book.copy() for book in books]
    for row in means.collect():  # at most one row for each codebook entry
        moved[row["part"]][row["entry"]] = np.array(row["sums"], np.int64) // row["held"]
    return moved


def _scaled(vectors: DataFrame, vector: str) -> DataFrame:
    """Usable rows, with their vectors as integers in the column ``scaled``."""
    x = F.col(vector)
    sound = F.forall(x, lambda c: F.coalesce(F.abs(c.cast("double") * SCALE) < LARGEST, F.lit(False)))
    usable = vectors.where(x.isNotNull() & (F.size(x) > 0) & sound)
    common = usable.groupBy(F.size(x).alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else PARTS
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    padding = F.array_repeat(F.lit(0), -size % PARTS)
    return usable.where(F.size(x) == size).withColumn("scaled", F.concat(whole, padding))


def compress(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, list[np.ndarray]]:
    """(``vectors`` with the columns ``code`` and ``error``, the codebooks of the four parts).

    A code has two hexadecimal digits for each part. ``error`` is the squared distance between the vector and what its
    code stands for, both in steps of 1/1024. The codebooks start as the vectors with the 256 smallest ids, fewer if
    there are fewer; rows with equal ids go by their vectors, null ids last.

    Left out are rows whose vector is null, empty, of another length than most, or holds components that are null, not
    finite or 65,536 and more in size. Lengths that four doesn't divide are filled up with zeros. Repeated rows count
    each time. Without usable vectors, both results are empty. Columns named ``code``, ``error`` or ``scaled`` are
    replaced.
    """
    scaled = stored(_scaled(vectors.drop("scaled", "code", "error"), vector), "scaled-vectors")
    first = scaled.orderBy(F.col(vec_id).asc_nulls_last(), "scaled").select("scaled").limit(ENTRIES).collect()
    if not first:
        return scaled.drop("scaled").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}), []
    books = np.split(np.array([row["scaled"] for row in first], np.int64), PARTS, axis=1)
    for _ in range(ROUNDS):
        books = _moved(scaled, books)
    searches = _searches(books)

    @F.pandas_udf("code string, error long")
    def encode(values: pd.Series) -> pd.DataFrame:
        numbers, errors = zip(*[(n, e) for _, n, e in _assigned(values, searches)], strict=True)
        codes = np.stack(numbers, axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes], "error": sum(errors)})

    coded = scaled.withColumn("scaled", encode("scaled"))
    return coded.withColumns({"code": F.col("scaled.code"), "error": F.col("scaled.error")}).drop("scaled"), books


def with_group_error(coded: DataFrame, group: str, out: str) -> DataFrame:
    """``coded`` with one more column: the errors of all rows of the same group added up. Null is a group too."""
    coded = stored(coded, "vector-codes")
    sums = stored(coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(out)), "group-errors")
    return coded.drop(out).join(small_side(sums), F.col(group).eqNullSafe(F.col("_group")), "left").drop("_group")
