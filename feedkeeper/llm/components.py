"""Connected components of a graph given as links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedkeeper.llm.storage import saved


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Links as distinct (high, low) pairs with high > low."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows, itself included."""
    both = links.selectExpr("high AS node", "low AS other").union(links.selectExpr("low AS node", "high AS other"))
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    near = both.where("other > node").join(smallest, "node")
    return _towards_smallest(near.select(F.col("other").alias("a"), F.least("least", "node").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    near = links.join(smallest, "high")
    return _towards_smallest(near.select(F.explode(F.array("high", "low")).alias("a"), F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for every node that has a link; ``root`` is the smallest node it reaches.

    ``links`` has two columns of node numbers; direction, order, repeats and self-links do not matter.
    Alternates two kinds of star steps until the links stop changing, which takes a number of steps that
    grows with the logarithm of the graph. Every step is a shuffled aggregate and join whose result is
    written to shared storage. No links give an empty result.
    """
    stars = saved(_towards_smallest(links.toDF("a", "b").dropna()), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if now == before or not now[0]:
            roots = stars.select("low").distinct().selectExpr("low AS node", "low AS root")
            return stars.selectExpr("high AS node", "low AS root").union(roots)
        before = now
        stars = saved(_small_star(_large_star(stars)), "links")
