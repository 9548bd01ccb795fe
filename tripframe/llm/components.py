"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (``node``, ``component``) for every linked node.

    The component is the smallest node reachable. Each round first hangs every
    node's larger neighbours, then its smaller ones, on its smallest neighbour,
    until all links point at their component's smallest node. Rounds grow with
    the logarithm of the longest path, and a node with many links costs one
    row per link.
    """
    links = cut(links.where(F.col(left) != F.col(right))
                .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        nearest = both.groupBy("high").agg(F.min("low").alias("near"))
        nearest = nearest.select(F.col("high").alias("node"), F.least("high", "near").alias("near"))
        hung = (both.where("low > high").join(nearest, F.col("high") == F.col("node"))
                .select(F.col("low").alias("high"), F.col("near").alias("low")).distinct())
        least = hung.groupBy("high").agg(F.min("low").alias("near")).withColumnRenamed("high", "node")
        moved = hung.join(least, F.col("high") == F.col("node"))
        links = cut(moved.select(F.explode(F.array(
            F.struct(F.col("low").alias("high"), F.col("near").alias("low")),
            F.struct(F.col("high"), F.col("near").alias("low")))).alias("link"))
            .select("link.*").where("high != low").distinct())
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
