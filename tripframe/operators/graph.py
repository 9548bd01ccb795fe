"""Trip-flow graph analytics: location rank and hop distance.

Locations are nodes and trips are directed links from pickup to dropoff.
Both algorithms iterate DataFrame joins and aggregations over the link
table, which is aggregated first (one row per location pair), and cut the
growing lineage with reliable checkpoints to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.session import ensure_checkpoint_dir


def trip_links(fact: DataFrame) -> DataFrame:
    """``src, dst, weight``: trips per (pickup, dropoff) pair, both ids non-null."""
    return (fact.where(F.col("pickup_location_id").isNotNull()
                       & F.col("dropoff_location_id").isNotNull())
            .groupBy(F.col("pickup_location_id").alias("src"),
                     F.col("dropoff_location_id").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def zone_flow_rank(fact: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                   max_iterations: int = 300) -> DataFrame:
    """Weighted PageRank of locations: ``location_id, rank``.

    r(b) = (1-d)/N + d * (sum over a of r(a) w(a,b) / out(a) + D/N), where D is
    the rank held by nodes without out-links; ranks add up to 1. Iterates
    until the total change is below ``tolerance``, and raises an error if
    ``max_iterations`` rounds do not get there.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    links = trip_links(fact).checkpoint()
    out = links.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    shares = (links.join(out, "src").select("src", "dst",
                                            (F.col("weight") / F.col("out_weight")).alias("p"))
              .checkpoint())
    nodes = (links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id")))
             .distinct().join(out.select(F.col("src").alias("id"), F.lit(True).alias("has_out")),
                              "id", "left")
             .checkpoint())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id long, rank double")
    ranks = nodes.select("id", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_rank = F.sum(F.when(F.col("has_out").isNull(), F.col("rank")).otherwise(F.lit(0.0)))
    dangling = ranks.agg(dangling_rank).first()[0] or 0.0
    for _ in range(max_iterations):
        flow = (shares.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (ranks.join(flow, "id", "left")
                   .select("id", "has_out",
                           (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                           F.col("rank").alias("previous"))
                   .checkpoint())
        # One pass gives both the total change and the next round's dangling rank.
        stats = updated.agg(F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("change"),
                            dangling_rank.alias("dangling")).first()
        ranks = updated.drop("previous")
        dangling = stats.dangling or 0.0
        if stats.change < tolerance:
            return ranks.select(F.col("id").alias("location_id"), "rank")
    raise RuntimeError(f"ranks have not settled to {tolerance} after {max_iterations} rounds")


def zone_hop_distance(fact: DataFrame, start: int = 142, max_hops: int | None = None) -> DataFrame:
    """Fewest trips from ``start`` to each reachable location: ``location_id, hops``.

    Breadth-first search: each round joins the frontier to the distinct links
    and keeps locations not reached before.
    """
    spark = fact.sparkSession
    ensure_checkpoint_dir(spark)
    links = trip_links(fact).select("src", "dst").checkpoint()
    reached = spark.createDataFrame([(int(start), 0)], "location_id long, hops long")
    frontier = reached
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = (frontier.join(links, frontier.location_id == links.src)
               .select(F.col("dst").alias("location_id")).distinct()
               .join(reached, "location_id", "left_anti")
               .withColumn("hops", F.lit(hops).cast("long"))
               .checkpoint())
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt).checkpoint()
        frontier = nxt
    return reached
