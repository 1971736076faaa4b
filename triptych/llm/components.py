"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triptych.llm.stored import stored


def _toward_smallest(links: DataFrame, among: str) -> DataFrame:
    """Link neighbours of each node to the smallest of them, the node itself included.

    ``among='larger'`` moves the larger neighbours only, ``'smaller'`` the smaller ones
    and the node. Both keep every component connected.
    """
    if among == "larger":
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = links.join(least, "a")
    if among == "larger":
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Links are rewritten in alternating steps until each component is a star around its
    smallest node. The number of steps grows with the logarithm of the number of nodes,
    and only a count and a checksum of the links reach the driver. An empty table gives
    an empty table.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = stored(links, "links")  # each step reads them several times
    seen = None
    while True:
        links = stored(_toward_smallest(_toward_smallest(links, "larger"), "smaller"), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
