"""Streaming aggregates: the monthly zone revenue mart and hourly zone counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import session
from tripframe.operators import models, staging
from tripframe.schemas import RAW_SCHEMA
from tripframe.streaming.common import (
    compact_update_log, file_stream, latest_values, run_available, use_rocksdb_state, write_update_log,
)

REVENUE_KEYS = ["pickup_zone", "revenue_month", "service_type"]


def zone_revenue_stream(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """The monthly zone revenue mart over streaming raw trips.

    The same model functions as the batch build: staging, union, keys and
    fact, a stream-static broadcast join to the zone names, then a running
    aggregation whose state holds one row per zone name, month and service.
    No watermark is set, because a late trip must still count.
    """
    unioned = staging.union_trips(staging.stage_trips(green, "green"),
                                  staging.stage_trips(yellow, "yellow"))
    fact = models.fact_trips(models.key_trips(unioned))
    return models.monthly_zone_revenue(models.pickup_zone_trips(fact, models.dim_zone(zones)))


def update_zone_revenue(spark: SparkSession, green_landing: str, yellow_landing: str,
                        zones: DataFrame, log_path: str, checkpoint: str,
                        fmt: str = "parquet") -> DataFrame:
    """Process newly landed files of both services and return the current mart.

    The update log lives at ``log_path`` and its compacted snapshots at
    ``log_path`` + ``_snapshots``.
    """
    session.prepare(spark)
    use_rocksdb_state(spark)
    green = file_stream(spark, green_landing, RAW_SCHEMA["green"], fmt)
    yellow = file_stream(spark, yellow_landing, RAW_SCHEMA["yellow"], fmt)
    mart = zone_revenue_stream(green, yellow, zones)
    writer = (mart.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_update_log(batch, batch_id, log_path)))
    run_available(writer, checkpoint)
    return compact_update_log(spark, log_path, f"{log_path}_snapshots", partial(latest_values, keys=REVENUE_KEYS))


HOURLY_KEYS = ["PULocationID", "window_start"]


def hourly_zone_count_stream(trips: DataFrame, pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Pickups per location in one-hour tumbling windows; null pickups are left out."""
    windows = (trips.where(F.col(pickup_column).isNotNull())
               .groupBy("PULocationID", F.window(pickup_column, "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("trips")))
    return windows.select("PULocationID", F.col("w.start").alias("window_start"),
                          F.col("w.end").alias("window_end"), "trips")


def update_hourly_zone_counts(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                              fmt: str = "parquet") -> DataFrame:
    """Process newly landed yellow files and return the current hourly counts."""
    session.prepare(spark)
    use_rocksdb_state(spark)
    counts = hourly_zone_count_stream(file_stream(spark, landing, RAW_SCHEMA["yellow"], fmt))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_update_log(batch, batch_id, log_path)))
    run_available(writer, checkpoint)
    return compact_update_log(spark, log_path, f"{log_path}_snapshots", partial(latest_values, keys=HOURLY_KEYS))
