"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(stars: DataFrame) -> DataFrame:
    return stars.union(stars.select("least", "node")).toDF("node", "other")


def _all_tied(stars: DataFrame) -> bool:
    """Whether every node is either the smallest of its neighbours or tied to one smaller node only."""
    sides = _both_ways(stars).groupBy("node").agg(F.count("*").alias("n"), F.count_if(F.col("other") < F.col("node")).alias("smaller"))
    return sides.where("smaller > 0 AND n > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``links`` (columns ``a`` and ``b``).

    Alternating star contraction: in turn, every node's larger and smaller
    neighbours are tied to the smallest node among them, until each component is a
    star. The number of rounds grows with the logarithm of the component size; links
    that are stars already need none. Every round is checkpointed, so no plan grows and
    no round is repeated. Returns ``node`` and ``component``; links with a null end
    are ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    stars = stars.distinct().checkpoint()
    while not _all_tied(stars):
        both = _both_ways(stars)
        near = both.groupBy("node").agg(F.min("other").alias("low"))
        larger = both.where("other > node").join(near, "node").select(F.col("other").alias("node"), F.least("node", "low").alias("least"))
        near = larger.groupBy("node").agg(F.min("least").alias("low"))
        tied = larger.join(near, "node").select("low", F.explode(F.array("node", "least")).alias("node"))
        stars = tied.where("node != low").select("node", F.col("low").alias("least")).distinct().checkpoint()
    roots = stars.select(F.col("least").alias("node")).distinct()
    return stars.select("node", F.col("least").alias("component")).union(roots.select("node", F.col("node").alias("component")))
