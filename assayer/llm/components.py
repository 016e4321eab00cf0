"""Connected components of a large graph, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayer.llm.store import stored
from assayer.operators.relational import split_hot_join


def with_lowest(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest ``b`` of each ``a``; a node with very many links is spread over tasks."""
    return split_hot_join(links, links.groupBy("a").agg(F.min("b").alias("low")), "a", spread="b")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node named in ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``. Links are undirected; self-links and null ends are
    ignored; no links give no rows. Each pass re-hangs all neighbours of a node on its
    smallest neighbour, first the larger ones and then the smaller ones, until every node
    hangs directly on the smallest node of its component. The number of links never grows,
    and the passes grow with the logarithm of the longest chain.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct())
    edges = stored(edges, "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (with_lowest(both).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        smaller = (with_lowest(stored(larger.distinct(), "components"))
                   .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                   .select("e.a", "e.b").where("a <> b").distinct())
        edges = stored(smaller, "components")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
