"""Connected components of an edge list, labelled by the smallest vertex id.

Every round points each vertex at its smallest neighbour and doubles those pointers
until each leads to the root of its tree, then replaces both ends of every edge by
their roots. Each root has a neighbour that is none, so at least half of the vertices
disappear per round, and doubling takes the logarithm of the longest chain. The loop
ends when no edge is left; it has no cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import written

def _proper(edges: DataFrame) -> DataFrame:
    """Edges once each, without loops, as (a, b) with a > b."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _roots(edges: DataFrame) -> DataFrame:
    """(v, p): each vertex with an edge and the root that smallest neighbours lead to."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
    pointers = written(smallest.select("v", F.least("v", "m").alias("p")), "components")
    while True:
        onward = pointers.select(F.col("v").alias("p"), F.col("p").alias("q"))
        doubled = pointers.join(onward, "p").select("v", F.col("q").alias("p"), (F.col("q") < F.col("p")).alias("moved"))
        doubled = written(doubled, "components")
        pointers = doubled.drop("moved")
        if doubled.where("moved").isEmpty():
            return pointers


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, component) for every vertex of ``edges``; component = smallest id in it.

    Loops and repeated edges are harmless; edges with a null end are left out, and an
    empty edge list gives an empty result.
    """
    given = written(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna(), "components")
    labels = given.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("component"))
    labels, left = written(labels, "components"), written(_proper(given), "components")
    while not left.isEmpty():
        pointers = _roots(left)
        of = {end: pointers.select(F.col("v").alias(end), F.col("p").alias(f"{end}_to")) for end in ("a", "b")}
        moved = left.join(of["a"], "a").join(of["b"], "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        onward = labels.join(pointers.withColumnRenamed("v", "component"), "component", "left")
        labels = written(onward.select("id", F.coalesce("p", "component").alias("component")), "components")
        left = written(_proper(moved), "components")
    return labels
