"""Connected components of an edge table, by alternating star contraction.

Each step links every vertex's neighbours to the smallest vertex among them,
so the edges shrink to one star per component in a number of steps that grows
with the logarithm of the longest chain.  Edges are only joined and
aggregated, and each step's edges are saved in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayload.llm.work import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or else the not larger) neighbours of each vertex to its smallest one."""
    if large:
        arcs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        arcs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = arcs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    both = arcs.join(lowest, "a")
    if large:
        out = both.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = both.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.select("a", F.col("low").alias("b")))
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of the edges ``(a, b)``.

    ``component`` is the smallest vertex that can be reached.  Edges with a
    null end and edges from a vertex to itself link nothing.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = saved(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            break
        before = state
        edges = saved(_star(_star(edges, True), False), "edges")
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    )
