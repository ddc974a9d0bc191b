"""Connected components of a large edge table, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchline.llm.common import RunTables


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))


def connected_components(tables: RunTables, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``u``, ``v``).

    Alternates two steps until nothing changes: every node first links its
    larger neighbours to its smallest neighbour, then its smaller ones.  Edges
    only ever move closer to the smallest member, their number does not grow,
    and the rounds grow with the logarithm of a component's diameter.  All
    nodes that share a hot neighbour are joined to one stored row, never gathered.
    """
    edges = tables.save(edges.filter("u != v").select("u", "v").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = tables.save(_smallest_neighbour(both), "least-of-all")
        larger = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        larger = tables.save(larger.distinct(), "larger")
        # Here u > v on every edge, so each row's u is the larger end.
        least = tables.save(_smallest_neighbour(larger), "least-of-larger")
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = tables.save(smaller.unionByName(least.select("u", F.col("least").alias("v"))).filter("u != v").distinct(), "smaller")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
