"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.session import durable


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; a component is its smallest node.

    Each round a node takes the smallest component among its neighbours, then
    the component of that component, which halves long chains.  Rounds go on
    until nothing changes, and each is written to the checkpoint folder.
    Counts and minima combine before they are shuffled, so a node with very
    many neighbours costs no more than its edges.
    """
    both = durable(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    state = durable(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
    while True:
        near = both.join(state.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node"))
        best = state.join(near.agg(F.min("component").alias("other")), "node").select(
            "node", F.col("component").alias("old"), F.least("component", "other").alias("via")
        )
        nxt = durable(
            best.join(state.select(F.col("node").alias("via"), F.col("component").alias("far")), "via", "left").select(
                "node", "old", F.least("via", F.coalesce("far", "via")).alias("component")
            )
        )
        state = nxt.select("node", "component")
        if nxt.where("old <> component").isEmpty():
            return state
