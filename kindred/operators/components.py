"""Connected components of an edge list, by alternating star contractions.

Every vertex points at a smaller vertex of its component, and two steps repeat until nothing moves:

1. *Large star*: the larger neighbours of a vertex are re-attached to its smallest neighbour.
2. *Small star*: a vertex and its smaller neighbours are re-attached to the smallest of them.

Each step keeps the components and never adds edges, and chains shrink by a constant factor, so the
number of rounds grows with the logarithm of the longest chain.  At the end every component is a star
around its smallest id.  Both steps are a minimum per vertex, which is combined before the shuffle, and
a join back to it, in which adaptive execution splits a hub vertex.  Lineage is cut with
``checkpoint()`` in the session's shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kindred.config import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges come and go with ``a`` larger than ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``id, component`` for every vertex that appears in ``edges``; ``component`` is the smallest id
    in the vertex's connected component.  Edges are undirected; those with a null end are left out, and
    a vertex that only has an edge to itself is its own component."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint()
    stars = e.where("a > b")
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        # The rows and the sum over them change whenever an edge moves to a smaller vertex.
        now = stars.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    inner = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    every = e.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    return every.join(inner, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
