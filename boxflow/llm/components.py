"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxflow.llm.frames import durable


def _rank(seed: int, column: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(column))


def component_roots(edges: DataFrame) -> DataFrame:
    """One representative per connected component.

    ``edges``: columns ``a``, ``b`` (long). Returns ``node``, ``root`` for every node
    of a link between two different nodes; no links give no rows.

    In each round every node hooks to the neighbour that ranks least in a random
    order drawn for the round, or to itself, and links are carried over to the nodes
    hooked to. The order being random, the graph shrinks by a constant factor
    whatever its shape, so long chains take few rounds. A node with very many links is
    reduced by partial aggregation before anything is shuffled.
    """
    nodes = None
    seed = 0
    while True:
        forward = edges.where("a <> b")
        links = durable(forward.union(forward.select("b", "a")).distinct())
        if links.isEmpty():
            break
        rank = partial(_rank, seed)
        hooks = durable(
            links.groupBy("a")
            .agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("least"))
            .select("a", F.when(F.col("least.rank") < rank("a"), F.col("least.b")).otherwise(F.col("a")).alias("up"))
        )
        of_a, of_b = (hooks.select(F.col("a").alias(c), F.col("up").alias(f"up_{c}")) for c in "ab")
        edges = links.where("a < b").join(of_a, "a").join(of_b, "b").select(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
        if nodes is None:
            nodes = hooks.select(F.col("a").alias("node"), F.col("up").alias("root"))
        else:
            moved = hooks.select(F.col("a").alias("root"), "up")
            nodes = nodes.join(moved, "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        seed += 1
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes
