"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlake.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the ``a, b`` edges but the roots themselves.

    A component's root is its smallest node. Rounds of large-star and small-star
    steps hang neighbours below the smallest node they know, until nothing
    changes; each round is written, so that it isn't computed again. Loops and
    repeated edges are harmless.
    """
    tree = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    tree = written(tree.distinct(), "edges")
    before = _fingerprint(tree)
    while True:
        tree = written(_small_star(_large_star(tree)), "edges")
        after = _fingerprint(tree)
        if after == before:
            return tree
        before = after


def _fingerprint(tree: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(tree.agg(F.count("*"), digest).first())


def _large_star(tree: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is hung below the smallest node around it."""
    around = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = around.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("lowest"))
    larger = around.where("root > node").join(lowest, "node")
    return larger.select(F.col("root").alias("node"), F.col("lowest").alias("root")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    """Every smaller neighbour of a node, and the node, is hung below the smallest of them."""
    lowest = tree.groupBy("node").agg(F.min("root").alias("lowest"))
    others = tree.join(lowest, "node").where("root != lowest").select(F.col("root").alias("node"), "lowest")
    return lowest.unionByName(others).distinct().withColumnRenamed("lowest", "root")
