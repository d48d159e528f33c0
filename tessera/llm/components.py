"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import durable


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b), where ``root`` is the
    smallest node of its component.

    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest node it knows, which shortens chains geometrically. Minima are
    pre-aggregated per task and links are joined back, so a node with very many
    neighbours is never gathered in one place. Each half of a round is written
    before the next reads it, and joins merge sorted rows, so the driver holds
    neither tables of nodes nor long plans.
    """
    tree = durable(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return tree.union(tree.select("root", "root")).distinct()
        before = state
        tree = durable(_smaller(durable(_larger(tree))))


def _larger(tree: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node it knows."""
    both = tree.select("node", "root").union(tree.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select(F.col("node").alias("at"), F.least("node", "least").alias("least")).hint("merge")
    hung = both.filter("other > node").join(least, F.col("node") == F.col("at"))
    return hung.select(F.col("other").alias("node"), F.col("least").alias("root")).distinct()


def _smaller(tree: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = tree.groupBy("node").agg(F.min("root").alias("least"))
    hung = tree.join(least.select(F.col("node").alias("at"), "least").hint("merge"), F.col("node") == F.col("at")).filter("root != least")
    moved = hung.select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()
