"""Connected components of a table of links, by star contraction.

Each round hangs every node's larger neighbours, then its smaller ones, onto the
least node it knows. Only the least neighbour of a node is ever aggregated, never
a list of them, so a node with very many links is no burden. Paths shorten
exponentially; the rounds end when the links no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links between integers ``a`` and ``b``: ``node`` and ``component``, its least reachable node.

    Only nodes that have a link to another appear, once each, and not the least
    nodes themselves. Repeated links, links in both directions and links of a
    node to itself change nothing.
    """
    at = stored(_down(links.select("a", "b")), "components")
    before = None
    while (now := _state(at)) != before:
        before = now
        # Onto the least neighbour of either kind, for all larger neighbours.
        both = at.unionByName(at.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(_down(large), "components")
        # Onto the least of the smaller neighbours, for those and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        at = stored(_down(small.unionByName(least.select("a", F.col("least").alias("b")))), "components")
    return at.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node, each once."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
