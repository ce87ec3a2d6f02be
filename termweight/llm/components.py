"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweight.session import cut_lineage


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Link a node's neighbours to the smallest node around it.

    ``larger`` moves the neighbours above a node, otherwise those below it and
    the node itself. A node with very many neighbours is one row per task
    before the shuffle of the minimum; the join that follows can be split.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = edges.join(least, "a")
    if larger:
        moved = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for each node of ``edges(a, b)``: ``node, component``.

    Nodes can have any type with an order. Rounds of linking neighbours to
    smaller nodes turn every component into a star around its smallest node;
    their number grows with the logarithm of the longest path. Each round is
    stored in the shared folder. Null ends and self-links are ignored, so a
    node without another neighbour is absent.
    """
    links = cut_lineage(edges.where("a is not null and b is not null and a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if now == mark or not now["n"]:
            break
        mark = now
        links = cut_lineage(_hook(_hook(links, larger=True), larger=False))
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
