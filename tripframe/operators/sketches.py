"""Approximate aggregates: distinct trip keys, total quantiles and heavy pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions import month_start


def approx_distinct_trip_keys(keyed: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip keys per pickup month and service.

    Each partition builds a small sketch and only the sketches are shuffled,
    so the cost does not grow with the number of distinct keys.
    """
    return (keyed.groupBy(month_start("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(F.approx_count_distinct("trip_id", relative_error).cast("double")
                 .alias("distinct_trips_estimate")))


def approx_total_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of trip totals per pickup month and service.

    ``percentile_approx`` returns actual values whose rank is within
    ``1/accuracy`` of the group size from the exact quantile's rank.
    """
    totals = fact.where(F.col("total_amount").isNotNull()).select(
        month_start("pickup_datetime").alias("revenue_month"), "service_type",
        F.col("total_amount").cast("double").alias("total"))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (totals.groupBy("revenue_month", "service_type").agg(q.alias("q"))
            .select("revenue_month", "service_type", F.col("q")[0].alias("median_total"),
                    F.col("q")[1].alias("p90_total")))


def heavy_pickup_zones(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Pickup locations holding at least ``share`` of all trips, with their counts.

    Counting per location combines map-side, so a location holding a third
    of all trips is reduced in every partition before the shuffle; the
    counts are exact, which is within any requested tolerance. The total is
    a window over the per-location counts, one row per location.
    """
    counts = fact.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips_estimate"))
    total = F.sum("trips_estimate").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("trips_estimate") >= F.lit(share) * F.col("_total"))
            .select("pickup_location_id", "trips_estimate"))
