"""A Merkle manifest of a table: one digest for all rows, and for each row a proof that it belongs.

Rows are leaves. Within each group, and then over the groups, runs of eight consecutive digests are hashed into one
until a single root remains. A row's proof holds the digests beside it in its run, then those beside that run, and so
on. Proofs are gathered by pointer jumping: every node starts with a link to its run and the siblings there; joining
the links with themselves doubles the distance that each one spans and appends the siblings on the way, so a tree of
any height needs few joins. Rows themselves join in once, at the end.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskroll.llm.storage import small_side, stored

RUN = 8
# Paths of at most about 3 KB each, so that a broadcast stays within tens of megabytes. Where there are more, no
# ancestor is shared by more than a small part of all nodes, as a node has at most eight below it.
FEW_PATHS = 20_000
LINKS = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' text, one after the other, as lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[field(v) for v in values])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, link: digest(link["before"], node, link["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof, from the leaf's run up to the root's, as one text."""
    return F.array_join(F.transform(proof, lambda link: F.concat(link["before"], link["after"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` among the ``n`` rows of their tree.

    Rows are sorted by range over all tasks. Each task numbers its own, and the rows in earlier tasks are added;
    that sum runs over one row for each task and tree.
    """
    keys = ["tree", *order]
    # Rows that are equal in all keys are told apart by where they were read, so that many of them can be spread out.
    apart = rows.withColumn("copy", F.monotonically_increasing_id())
    placed = apart.repartitionByRange(*keys, "copy").sortWithinPartitions(*keys, "copy").drop("copy")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    placed = placed.withColumn("task", F.shiftright("place", 33))
    earlier = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("held")).select(
        "tree", "task", (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("held").over(Window.partitionBy("tree")).alias("n"),
    )
    return placed.join(starts, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """One row for each run of eight nodes: its members in order, its own digest and its place in the next level.

    The only node of a tree is not hashed again; it moves up as it is.
    """
    runs = nodes.groupBy("tree", "n", F.floor(F.col("at") / RUN).alias("up")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "node"))).alias("members")
    )
    return runs.select(
        F.concat_ws("/", F.lit(level), "up", "tree").alias("run"), "tree", F.col("up").alias("at"),
        F.ceil(F.col("n") / RUN).alias("n"), (F.col("n") > 1).alias("hashed"), "members",
        F.when(F.col("n") > 1, digest(F.array_join("members.digest", ""))).otherwise(F.col("members")[0]["digest"]).alias("digest"),
    )


def _members(runs: DataFrame, *columns: str) -> DataFrame:
    """(node, links, columns): each member of each run with its siblings, none where the member was not hashed."""
    beside = F.struct(
        F.array_join(F.slice("members.digest", 1, F.col("slot")), "").alias("before"),
        F.array_join(F.slice("members.digest", F.col("slot") + 2, RUN), "").alias("after"),
    )
    return runs.select("*", F.posexplode("members").alias("slot", "member")).select(
        F.col("member")["node"].alias("node"), F.when(F.col("hashed"), F.array(beside)).otherwise(F.array()).cast(LINKS).alias("links"), *columns
    )


def _climb(runs: DataFrame, level: int, largest: int, links: list[DataFrame]) -> tuple[DataFrame, int]:
    """Hash level after level until every tree has one node, adding each level's links to ``links``."""
    while largest > 1:
        level += 1
        runs = stored(_runs(runs.select("tree", "at", "n", "digest", F.col("run").alias("node")), level), "merkle-level")
        links.append(_members(runs, "run"))
        largest = math.ceil(largest / RUN)
    return runs, level


def manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with three more columns: ``subroot`` (of the row's group), ``root`` and ``proof``.

    ``leaf`` names the column of row digests. Rows of a group go by ``order``, null first, then by ``leaf``; groups go
    by their text's UTF-8 bytes, null first, and null is a group of its own. Repeated rows are leaves of their own. A
    group of one row has that row's leaf as its subroot, and a table of one group has its subroot as root. A proof
    lists, level by level, the digests ``before`` and ``after`` the node in its run; ``folded`` leads it back to the
    root. An empty table gives an empty manifest. Columns of the three names are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(
        key.alias("tree"), F.col(order).alias("sort"), F.col(leaf).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("node")
    )
    numbered = _numbered(stored(leaves, "merkle-rows"), ["sort", "digest"])
    bottom = stored(_runs(numbered, 0), "merkle-runs")
    links: list[DataFrame] = []
    subroots, level = _climb(bottom, 0, bottom.agg(F.max("n")).first()[0] or 0, links)

    # The groups' subroots are the leaves of one more tree.
    ends = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("sort"), "digest", F.col("run").alias("node"))
    top = stored(_runs(_numbered(ends, ["sort"]), level + 1), "merkle-level")
    links.append(_members(top, "run"))
    top, height = _climb(top, level + 1, top.agg(F.max("n")).first()[0] or 0, links)
    root = top.first()

    paths = links[0]
    for more in links[1:]:
        paths = paths.union(more)
    for _ in range(math.ceil(math.log2(height))):
        paths = stored(paths, "merkle-paths")
        reached = paths.select("run").distinct()
        further = stored(paths.toDF("run", "more", "ancestor").join(reached, "run", "left_semi"), "merkle-ancestors")
        paths = paths.join(small_side(further, FEW_PATHS), "run", "left").select(
            "node", F.concat("links", F.coalesce("more", F.array().cast(LINKS))).alias("links"), F.coalesce("ancestor", "run").alias("run")
        )

    above = paths.select(F.col("node").alias("run"), F.col("links").alias("above"))
    owned = bottom.join(above, "run").join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    return _members(owned, "above", "subroot").select(
        "node.*", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), F.concat("links", "above").alias("proof")
    )
