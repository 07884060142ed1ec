"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.storage import written


def _to_smallest(pairs: DataFrame, keep) -> DataFrame:
    """Link the neighbours ``b`` of every ``a`` that ``keep`` selects, to the smallest of them all."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(smallest, "a").where(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` holds pairs (a, b) of comparable values.  Returns (node, root) for every node
    but the roots themselves.  Alternates two steps until nothing changes: link each node's
    larger neighbours, then its smaller ones, to the smallest neighbour.  Each step is an
    aggregation and a join, so a node with very many links is never held in one task, and
    the number of steps grows with the logarithm of the longest chain.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), name
    )
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == before or mark[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = edges.union(edges.select("b", "a"))
        larger = _to_smallest(both, F.col("b") > F.col("a")).where("a != b").distinct()
        lows = larger.groupBy("a").agg(F.min("b").alias("low"))
        others = larger.join(lows, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = written(lows.select("a", F.col("low").alias("b")).union(others).distinct(), name)
