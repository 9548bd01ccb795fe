"""Reports that tell what was known when: zone descriptions over time and restated revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions import month_start, pickup_date, to_money
from tripframe.operators.joins import bounded_broadcast

ZONE_TEXT = ("borough", "zone", "service_zone")


def first_zone_history(zones: DataFrame, day: dt.date) -> DataFrame:
    """The history after the first delivery of the zone dimension: every row holds from ``day`` on."""
    return zones.select("location_id", *ZONE_TEXT, F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")).distinct()


def next_zone_history(history: DataFrame, zones: DataFrame, day: dt.date) -> DataFrame:
    """The history after one more delivery, which holds from ``day`` on.

    A description that the delivery no longer has ends on that day, and a new one starts. A
    zone that comes back after an absence gets a new row. Texts compare exactly, null equals null.
    """
    ended, current = history.where("valid_to is not null"), history.where("valid_to is null")
    same = current["location_id"].eqNullSafe(zones["location_id"])
    for name in ZONE_TEXT:
        same = same & current[name].eqNullSafe(zones[name])
    kept = current.join(zones, same, "left_semi")
    gone = current.join(zones, same, "left_anti").withColumn("valid_to", F.lit(day))
    new = first_zone_history(zones.join(current, same, "left_anti"), day)
    return ended.unionByName(kept).unionByName(gone).unionByName(new)


def credit_trips(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Count each trip for the description of its pickup zone that was valid on its pickup date.

    Trips are added up per location and date first, so a busy zone is a few hundred rows in the join.
    """
    daily = (fact.groupBy(F.col("pickup_location_id").alias("at"), pickup_date("pickup_datetime").alias("day"))
             .agg(F.count(F.lit(1)).alias("day_trips"), F.sum("total_amount").alias("day_revenue")))
    valid = (F.col("location_id") == F.col("at")) & (F.col("day") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    columns = ["location_id", *ZONE_TEXT, "valid_from", "valid_to"]
    return history.join(daily, valid, "left").groupBy(*columns).agg(
        F.coalesce(F.sum("day_trips"), F.lit(0)).alias("trips"), F.sum("day_revenue").cast("decimal(38,9)").alias("revenue"))


def revenue_restatements(trips: DataFrame, landings: DataFrame) -> DataFrame:
    """How the trips and revenue of each service and pickup month grew as files landed.

    ``trips`` has ``service_type``, ``pickup_datetime``, ``total_amount`` and ``source_file``;
    ``landings`` one row per ``filename`` with ``landed_at``. One row per service, month and time
    at which trips became known; ``_added`` covers those, ``_known`` all so far.
    """
    group = ["service_type", "revenue_month"]
    per_file = (trips.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"), "source_file")
                .agg(F.count(F.lit(1)).alias("trips"), F.sum(to_money("total_amount")).alias("revenue")))
    landed = bounded_broadcast(landings.select(F.col("filename").alias("source_file"), "landed_at"))
    steps = (per_file.join(landed, "source_file").groupBy(*group, "landed_at")
             .agg(F.sum("trips").alias("trips_added"), F.sum("revenue").cast("decimal(38,9)").alias("revenue_added")))
    so_far = Window.partitionBy(*group).orderBy("landed_at")
    return steps.select(*group, "landed_at", "trips_added", "revenue_added", F.sum("trips_added").over(so_far).alias("trips_known"),
                        F.sum("revenue_added").over(so_far).cast("decimal(38,9)").alias("revenue_known"))
