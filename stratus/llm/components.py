"""Connected components of an undirected graph, by alternating star steps.

A large-star step links every node's larger neighbours to its smallest neighbour, a small-star step
its smaller ones. Both only rewrite edges, so no component is ever gathered in one place, and the
number of rounds grows with the logarithm of a component's size. The graph ends as stars around the smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import staged


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``edges`` holds (a, b) with a > b. Link neighbours to the smallest node around."""
    sides = edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if large:
        sides = sides.unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = sides.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    around = sides.join(least, "node")
    if large:
        linked = around.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        linked = around.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("node").alias("a"), F.col("least").alias("b"))
        )
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (two columns of longs): ``node, root``, the smallest node of its component.

    Loops and repeated edges do no harm. Nodes without an edge are not listed.
    """
    x, y = edges.columns
    stars = staged(
        edges.where(F.col(x) != F.col(y)).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "components"
    )
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        stars = staged(_star(_star(stars, True), False), "components")
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
