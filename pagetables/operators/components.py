"""Connected components of a link table, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.sources.storage import written


def _point_to_least(links: DataFrame, onward: str) -> DataFrame:
    """Every node's neighbours (those for which the condition onward holds) point to its least neighbour instead.

    The table of least neighbours is written first: then Spark knows its size, broadcasts it while
    it is small, and splits the join where one node has very many links.
    """
    least = written(links.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least")))
    moved = links.join(least, "node").filter(onward).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other"))).filter("node != other").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and root, the least node of its component, for every node of links (node, other).

    Nodes may be of any type that can be ordered. Each round points neighbours to the least node
    near them, first across all links, then only downwards; the number of rounds grows with the
    logarithm of the longest chain. Links stay a distributed table, written each round.
    """
    links = written(links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).filter("node != other").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = written(_point_to_least(written(_point_to_least(both, "other > node")), "other < node"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            roots = links.groupBy("node").agg(F.min("other").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
        state = now
