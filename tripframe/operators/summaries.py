"""Sums of trips that can be added up across files.

A summary has one row per service, vendor, pickup location and month, so it
stays small however many trips it covers. Reports for any set of files come
from the summaries of those files, without reading their trips again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.functions import month_start, vendor_name
from tripframe.operators.joins import bounded_broadcast

GRAIN = ("service_type", "vendor_id", "pickup_location_id", "revenue_month")
# Money measure -> its column in the monthly revenue mart.
REVENUE_COLUMNS = {
    "fare_amount": "revenue_monthly_fare", "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax", "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount", "ehail_fee": "revenue_monthly_ehail_fee",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge", "total_amount": "revenue_monthly_total_amount",
}
AVERAGED = ("passenger_count", "trip_distance")


def summarize_trips(trips: DataFrame, keep: tuple[str, ...] = (), counters: dict[str, Column] | None = None) -> DataFrame:
    """Count and add up fact rows per grain and per value of the columns in ``keep``.

    ``counters`` gives conditions whose rows are counted too. Sums are exact decimals.
    """
    keyed = trips.withColumn("revenue_month", month_start("pickup_datetime"))
    return keyed.groupBy(*keep, *GRAIN).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(name).alias(name) for name in (*REVENUE_COLUMNS, *AVERAGED)],
        *[F.count(name).alias(f"{name}_known") for name in AVERAGED],
        *[F.count_if(condition).alias(name) for name, condition in (counters or {}).items()])


def zone_revenue(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly revenue and trip volume by pickup zone name and service, as
    ``models.monthly_zone_revenue`` gives it for the summarized trips."""
    names = bounded_broadcast(zones).select(F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    named = summary.join(names, "pickup_location_id", "left").withColumn("pickup_zone", F.coalesce("pickup_zone", F.lit("Unknown Zone")))
    return named.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        *[F.sum(measure).cast("decimal(38,9)").alias(name) for measure, name in REVENUE_COLUMNS.items()],
        F.sum("trips").alias("total_monthly_trips"),
        *[F.try_divide(F.sum(name).cast("double"), F.sum(f"{name}_known").cast("double")).alias(f"avg_monthly_{name}") for name in AVERAGED])


def vendors_seen(summary: DataFrame) -> DataFrame:
    """Vendors of the summarized trips, with their names."""
    return summary.where("vendor_id is not null").select("vendor_id").distinct().select("vendor_id", vendor_name("vendor_id").alias("vendor_name"))
