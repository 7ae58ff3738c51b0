"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour, itself included. Written, so that a join can split a hub."""
    return materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "component-lows")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for edges ``a``, ``b`` of long ids.

    Each round links every node's larger neighbours to its smallest one, then every node and its smaller
    neighbours to the smallest. The edges end up as one star per component. The smallest nodes
    themselves are not listed.
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    before = None
    while True:
        around = _both_ways(edges)
        large = around.join(_lowest(around), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.where(F.col("a") != F.col("b")).distinct(), "component-edges")
        lows = _lowest(large)
        small = large.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lows.select("a", F.col("low").alias("b")))
        edges = materialize(small.where(F.col("a") != F.col("b")).distinct(), "component-edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
