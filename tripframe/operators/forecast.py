"""Next-month trip forecast per pickup location and service.

The forecast is a weighted mean of all months whose file landed; each month
counts a fifth as much as the one after it. A location without trips in a landed
month had none, while a month without a file says nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions import month_start


def monthly_counts(fact: DataFrame) -> DataFrame:
    """Trips per pickup location, service and pickup month."""
    return (fact.where(F.col("pickup_datetime").isNotNull())
            .groupBy("pickup_location_id", "service_type",
                     month_start("pickup_datetime").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips")))


def forecast_next_month(counts: DataFrame, landed: DataFrame, last_month: str, newest: float = 0.8) -> DataFrame:
    """Forecast for the month after ``last_month``.

    ``landed`` has one row (``service_type``, ``month``) per monthly file that
    holds trips; trips outside these months are clock faults and do not count.
    ``newest`` is the weight of the latest month against all before it.
    Returns ``pickup_location_id, service_type, forecast_month, history_trips,
    last_month_trips, forecast_trips``.
    """
    last = F.lit(last_month).cast("date")
    newest_first = Window.partitionBy("service_type").orderBy(F.desc("month"))
    ages = (landed.where(F.col("month") <= last).withColumn("age", F.row_number().over(newest_first) - 1)
            .withColumn("weight", F.pow(F.lit(1 - newest), F.col("age"))))
    shares = ages.withColumn("weight", F.col("weight") / F.sum("weight").over(Window.partitionBy("service_type")))
    return (counts.join(shares, ["service_type", "month"]).groupBy("pickup_location_id", "service_type")
            .agg(F.add_months(last, 1).alias("forecast_month"), F.sum("trips").alias("history_trips"),
                 F.sum(F.when(F.col("age") == 0, F.col("trips")).otherwise(0)).alias("last_month_trips"),
                 F.sum(F.col("weight") * F.col("trips")).alias("forecast_trips")))
