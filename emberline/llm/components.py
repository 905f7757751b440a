"""Connected components of a link table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.tables import stored


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours ``b`` (those above the node, or all) to its smallest one."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = links.join(smallest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionAll(smallest.select("a", F.col("root").alias("b"))).where("a <> b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links``.

    ``links`` holds pairs ``(a, b)`` in any order; pairs with a NULL and links of
    a node to itself count for nothing. Each round ties the neighbours of every
    node to the smallest among them, first those above the node, then those
    below, until each component is one star around its smallest node.
    """
    down = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = None
    while True:
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .unionAll(down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        both = down.unionAll(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        above = stored(_to_smallest(both, larger_only=True).distinct())
        down = stored(_to_smallest(above, larger_only=False).distinct())
