"""A Merkle tree over a dataset, and a proof for every row.

Rows are leaves. Every group of rows, such as a source, has a tree of its own, in which
``FANOUT`` consecutive nodes at a time are hashed into one until a single node is left. The
roots of all groups are in turn the leaves of the tree over the dataset. A row's proof is what stands
beside its path to the root, so a copy of a single row can be checked against the root alone.

Work goes by superblocks of ``BLOCK`` consecutive nodes. On the way up each superblock shrinks to
one node, a few thousand times fewer. On the way down every superblock meets the nodes
that its proofs need from outside, which takes one cogrouped pass: it rebuilds the
levels inside, joins them with the outer part and folds each row up to the root.
Small groups that stand close together are handled as one, up to the size of two superblocks. So
no task holds more than that, however many rows a group has, and a table of many small groups takes
no more calls than one of few.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

FANOUT = 16
LEVELS = 3
BLOCK = FANOUT**LEVELS
NODE = "tree long, start long, i long, n long, digest string"
OUTER = "tree long, start long, i long, n long, beside array<string>, digest string, subroot string, root string"
PROVEN = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[str | Column]) -> Column:
    """Hex SHA-256 of a row: each value as its length in bytes, a colon and itself, or a dash if null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def climb(nodes: list[str], alone: bool) -> list[list[str]]:
    """The levels above ``nodes``, themselves first: up to a single node if they are ``alone`` in
    their tree, else as many as a superblock has."""
    levels = [nodes]
    while len(levels[-1]) > 1 if alone else len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([digest("".join(last[k : k + FANOUT])) for k in range(0, len(last), FANOUT)])
    return levels


def beside(levels: list[list[str]], i: int) -> list[str]:
    """What stands left and right of the path from node ``i`` upwards, level by level."""
    found = []
    for level in levels[:-1]:
        first = i - i % FANOUT
        found += ["".join(level[first:i]), "".join(level[i + 1 : first + FANOUT])]
        i //= FANOUT
    return found


def fold(leaf: str, sides: list[str]) -> str:
    """The root that follows from a leaf and what stands beside its path."""
    for left, right in zip(sides[::2], sides[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


def _superblocks(nodes: pd.DataFrame) -> Iterator[list]:
    """The nodes of each superblock in order: of one in a large tree, or of several small trees."""
    nodes = nodes.sort_values(["tree", "i"])
    starts = np.flatnonzero(np.diff(nodes["tree"], prepend=-1)).tolist()
    rows = list(nodes.itertuples(index=False))
    for first, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows[first:end]


def _levels(block: list) -> list[list[str]]:
    return climb([x.digest for x in block], block[0].n <= BLOCK)


def _shrink(nodes: pd.DataFrame) -> pd.DataFrame:
    rows = [(b[0].tree, b[0].start, b[0].i // BLOCK, -(-b[0].n // BLOCK), _levels(b)[-1][0]) for b in _superblocks(nodes)]
    return pd.DataFrame(rows, columns=["tree", "start", "i", "n", "digest"])


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> Iterator[tuple[tuple, list[str], tuple]]:
    """Each node, what stands beside its whole path, and the outer node above it."""
    outer_nodes = {x.tree: x for x in outer.itertuples(index=False)}
    for block in _superblocks(nodes):
        levels, above = _levels(block), outer_nodes[block[0].tree]
        for k, node in enumerate(block):
            yield node, beside(levels, k) + list(above.beside), above


def _spread(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows = [(x.tree, x.start, x.i, x.n, sides, x.digest, above.subroot, above.root) for x, sides, above in _paths(nodes, outer)]
    return pd.DataFrame(rows, columns=["tree", "start", "i", "n", "beside", "digest", "subroot", "root"])


def _prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    rows = [
        (x.key, x.digest, above.subroot, above.root, digest("".join(sides)), fold(x.received, sides))
        for x, sides, above in _paths(nodes, outer)
    ]
    return pd.DataFrame(rows, columns=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add each row's place ``i`` in its group by ``order``, the group's size ``n``, its place ``tree`` among
    all groups and ``start``, which grows with the rows before it; places count from 0, nulls come first.

    Rows are sorted across partitions, of which a large group may fill many; only the
    partitions' counts are then summed up.
    """
    parts = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    parts = stored(parts.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "sorted-rows")
    of_group, before = Window.partitionBy(group), (Window.unboundedPreceding, -1)
    runs = parts.groupBy("part", group).agg(F.count("*").alias("rows"), F.min("at").alias("first")).withColumns(
        {
            "n": F.sum("rows").over(of_group),
            "earlier": F.coalesce(F.sum("rows").over(of_group.orderBy("part").rowsBetween(*before)), F.lit(0)),
            "opens": F.min("part").over(of_group),
            "start": F.min("first").over(of_group),
        }
    )
    runs = stored(runs, "runs")
    opened = runs.where("part = opens").groupBy("opens").agg(F.count("*").alias("groups"))
    opened = opened.select("opens", F.coalesce(F.sum("groups").over(Window.orderBy("opens").rowsBetween(*before)), F.lit(0)).alias("groups"))
    tree = F.col("groups") + F.dense_rank().over(Window.partitionBy("opens").orderBy(group)) - 1
    runs = runs.join(opened, "opens").select(F.col("part").alias("run_part"), F.col(group).alias("run_group"), "n", "earlier", "first", "start", tree.alias("tree"))
    placed = parts.join(stored(runs, "numbered-runs"), (F.col("part") == F.col("run_part")) & F.col(group).eqNullSafe(F.col("run_group")))
    return placed.select(*rows.columns, "tree", "start", (F.col("earlier") + F.col("at") - F.col("first")).alias("i"), "n")


def _together(large: Column, block: Column) -> list[Column]:
    """What nodes handled in one call share: the superblock of a large tree, or where small trees start."""
    return [F.when(large, F.col("tree")).otherwise(F.expr(f"start div {BLOCK}")).alias("near"), F.when(large, block).otherwise(-1).alias("block")]


def _by_superblock(nodes: DataFrame):
    return nodes.groupBy(*_together(F.col("n") > BLOCK, F.expr(f"i div {BLOCK}")))


def _upwards(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, and after each pass what their superblocks shrink to, until every tree is one node."""
    passes = [nodes]
    while not passes[-1].where("n > 1").isEmpty():
        blocks = _by_superblock(passes[-1].select("tree", "start", "i", "n", "digest"))
        passes.append(stored(blocks.applyInPandas(_shrink, NODE), "superblocks"))
    return passes


def _meet(nodes: DataFrame, outer: DataFrame, work, schema: str) -> DataFrame:
    above = outer.groupBy(*_together(F.col("n") > 1, F.col("i")))  # a tree has one outer node if it fits in a superblock
    return _by_superblock(nodes).cogroup(above).applyInPandas(work, schema)


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the tree over all rows and check a received copy of each against it.

    ``rows`` has ``key`` (the order within a group), ``group``, ``leaf`` (the row's digest) and ``received`` (the digest of the
    copy); other columns are ignored. Returns per row ``key``, ``leaf``, its group's
    ``subroot``, the ``root``, ``proof_sha256`` (digest of all that stands beside its path, from the leaf upwards and
    from left to right) and ``folded_root``, which equals the root if the copy is true.

    Null keys and a null group come first. Rows that share a key are ordered by their
    digests, so equal rows have equal results up to their order. An empty table gives no rows.
    """
    leaves = numbered(stored(rows.select("key", "group", "leaf", "received"), "leaves"), "group", ["key", "leaf", "received"])
    # pandas has no whole numbers with nulls, so keys travel as text.
    leaves = stored(leaves.withColumnRenamed("leaf", "digest").withColumn("key", F.col("key").cast("string")), "numbered-leaves")
    trees = _upwards(leaves)
    count = trees[-1].count()
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    tops = _upwards(trees[-1].select(zero.alias("tree"), zero.alias("start"), F.col("tree").alias("i"), F.lit(count).cast("long").alias("n"), "digest"))
    nothing = F.array().cast("array<string>")
    outer = tops[-1].select("tree", "start", "i", "n", nothing.alias("beside"), "digest", F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(tops[:-1]):
        outer = stored(_meet(nodes, outer, _spread, OUTER), "outer-nodes")
    outer = outer.select(F.col("i").alias("tree"), zero.alias("i"), one.alias("n"), "beside", "digest", F.col("digest").alias("subroot"), "root")
    outer = stored(outer.join(trees[-1].select("tree", "start"), "tree"), "tree-roots")
    for nodes in reversed(trees[1:-1]):
        outer = stored(_meet(nodes, outer, _spread, OUTER), "outer-nodes")
    return _meet(leaves, outer, _prove, PROVEN).withColumn("key", F.col("key").cast("long"))
