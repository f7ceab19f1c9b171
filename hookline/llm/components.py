"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hookline.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest one: the larger neighbours, or the smaller ones and the node itself."""
    if large:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    else:
        around = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    linked = around.join(least, "node")
    if large:
        return linked.where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b")).distinct()
    own = least.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return linked.where("other <> root").select(F.col("other").alias("a"), F.col("root").alias("b")).unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``, named by its smallest node.

    Edges always point from the larger to the smaller node. The two star steps
    never lose connectivity and end when each node points at its root, after a
    number of rounds that grows with the logarithm of the longest path. Loops,
    repeated edges and edges with a null end change nothing.
    """
    rows = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    rows, before = stored(rows), None
    while True:
        state = rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        rows = stored(_star(_star(rows, True), False))
    return rows.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(rows.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
