"""Connected components of a large graph, by rounds of star building."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curelens.session import fresh_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back: later steps neither
    recompute it nor depend on the executors that made it."""
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the lowest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_lowest(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the lowest of these."""
    links = edges.join(_lowest(edges), "a")
    moved = links.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(links.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``edges`` has two columns of node numbers; direction, repeats and self-links do not
    matter.  Returns ``node`` and ``root``, the lowest node of its component, one row per
    node that has a link to another one.  Each round halves the distance to the root at
    least, and a node's edges are reduced by partial aggregation, so a hub with many
    links is never gathered in one task.  No edges give no rows.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, edges = state, stored(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
