"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node links either to one smaller node, or only to larger ones."""
    end = lambda name, up: F.struct(F.col(name).alias("node"), F.lit(up).alias("up"))
    ends = links.select(F.inline(F.array(end("a", 1), end("b", 0))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return nodes.agg(F.count_if(F.expr("ups > 1 or ups = 1 and least = 0"))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``, in any direction, repeated or not. Returns
    ``node`` and ``component`` for every node with a link to another, except for
    those that are their component's smallest. Each round links nodes to the smallest
    neighbour of their neighbours, which halves paths at least, so the number of
    rounds grows with the logarithm of the longest path. No node's neighbours are
    ever gathered in one row, and each join can split those of a hub among tasks, since
    what it adds to them is stored first. Links that already lead to the smallest nodes take no round.
    """
    down = lambda df: df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(down(links), "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest-neighbours")
        larger = stored(down(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))), "larger-links")
        lowest = stored(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")
        smaller = larger.join(lowest, "a")
        links = stored(down(smaller.select("a", F.col("low").alias("b")).unionByName(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")))), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
