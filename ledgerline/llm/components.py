"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import materialise


def _flatten(parents: DataFrame) -> DataFrame:
    """Point every node of a forest (node, root) at the top of its tree.

    A parent is always smaller than its node, so there are no cycles, and the
    longest path halves in each round.
    """
    while True:
        upper = parents.select(F.col("node").alias("root"), F.col("root").alias("top"))
        stepped = materialise(parents.join(upper, "root", "left")
                              .select("node", F.coalesce("top", "root").alias("root"),
                                      F.col("top").isNotNull().alias("moved")), "forest")
        parents = stepped.select("node", "root")
        if stepped.filter("moved").isEmpty():
            return parents


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of each component.

    `links` has two long columns a and b.  Every node hangs below its smallest
    smaller neighbour, trees are flattened, and the links between trees form
    the next, smaller graph, until no link is left.  Only grouped minima and
    joins on node ids are used; nothing is collected.
    """
    pairs = materialise(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                        .filter("high <> low").distinct(), "links")
    roots = None
    while True:
        forest = _flatten(pairs.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root")))
        if roots is None:
            roots = forest
        else:
            above = forest.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = materialise(roots.join(above, "root", "left")
                                .select("node", F.coalesce("top", "root").alias("root")).union(forest), "roots")
        high = forest.select(F.col("node").alias("high"), F.col("root").alias("high_root"))
        low = forest.select(F.col("node").alias("low"), F.col("root").alias("low_root"))
        ends = (pairs.join(high, "high").join(low, "low", "left")
                .select("high_root", F.coalesce("low_root", "low").alias("low_root")).filter("high_root <> low_root"))
        pairs = materialise(ends.select(F.greatest("high_root", "low_root").alias("high"),
                                        F.least("high_root", "low_root").alias("low")).distinct(), "links")
        if pairs.isEmpty():
            return roots
