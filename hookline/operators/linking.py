"""Groups of things that belong together through any chain of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_groups(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``: linked nodes share the smallest one as root.

    Each round hangs every tree below its smallest neighbour and then halves the
    way to the root, so long chains take few rounds. ``store`` writes a round's
    table and reads it back, which keeps plans short and survives lost executors.
    A node's smallest neighbour is found by partial aggregation, however many links
    it has. Links with a null end are left out; a node linked with itself is a group.
    """
    pairs = links.where("a is not null and b is not null").select("a", "b")
    parents = store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")))
    open_links = store(pairs.where("a <> b").distinct())
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # A root moves below its smallest neighbour if that is smaller; such steps can't form a circle.
        moves = store(both.groupBy("a").agg(F.min("b").alias("b")).where("b < a"))
        while True:
            further = moves.select(F.col("a").alias("b"), F.col("b").alias("next"))
            jumped = store(moves.join(further, "b", "left").select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved")))
            moves = jumped.select("a", "b")
            if jumped.where("moved").isEmpty():
                break
        parents = store(_follow(parents, "root", moves))
        open_links = store(_follow(_follow(open_links, "a", moves), "b", moves).where("a <> b").distinct())
    return parents


def _follow(rows: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by where they moved."""
    to = moves.select(F.col("a").alias(column), F.col("b").alias("__to"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("__to", column)).select(*rows.columns)
