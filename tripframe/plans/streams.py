"""Streaming jobs over a table folder.

A table folder holds all months at once, while a stream needs files that arrive
over time. So each job lands the trips as one file per month, first the
earlier half of the months; it runs the stream, stops it, lands the rest and
starts it again from its checkpoint. This backfills a streamed table
from history and shows that a restart neither loses nor repeats a trip.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import session
from tripframe.sources.tables import read_trips, read_zones
from tripframe.streaming.aggregates import update_hourly_zone_counts, update_zone_revenue
from tripframe.streaming.ingest import ingest_landed_trips
from tripframe.streaming.spells import update_busy_spells


def land_files(trips: DataFrame, folder: str, names: list[str]) -> None:
    """Write the trips of the named source files in one job, one Parquet file each."""
    (trips.where(F.col("source_file").isin(names)).withColumn("landed", F.col("source_file")).repartition("landed")
     .write.mode("append").partitionBy("landed").parquet(folder))


def replay(spark: SparkSession, tables_dir: str, label: str, services: tuple[str, ...],
           update: Callable[[str], DataFrame]) -> DataFrame:
    """Land the services' files in two waves below a new folder and call ``update`` with it after each."""
    root = session.run_dir(spark, label)
    files = {}
    for service in services:
        trips = read_trips(spark, tables_dir, service)
        files[service] = trips, sorted(row.source_file for row in trips.select("source_file").distinct().collect())
    for first_wave in (True, False):
        for service, (trips, names) in files.items():
            half = len(names) // 2
            land_files(trips, f"{root}/landing/{service}", names[:half] if first_wave else names[half:])
        result = update(root)
    return result


def streaming_trip_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips ingested file by file into a table by pickup date."""
    return replay(spark, tables_dir, "stream-ingest", ("yellow",), lambda root: ingest_landed_trips(
        spark, f"{root}/landing/yellow/*", f"{root}/table", f"{root}/checkpoint"))


def streaming_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per zone and service, kept current while trips of both services arrive."""
    zones = read_zones(spark, tables_dir)
    return replay(spark, tables_dir, "stream-revenue", ("green", "yellow"), lambda root: update_zone_revenue(
        spark, f"{root}/landing/green/*", f"{root}/landing/yellow/*", zones, f"{root}/log", f"{root}/checkpoint"))


def streaming_hourly_zone_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per location and hour, kept current while yellow trips arrive."""
    return replay(spark, tables_dir, "stream-hourly", ("yellow",), lambda root: update_hourly_zone_counts(
        spark, f"{root}/landing/yellow/*", f"{root}/log", f"{root}/checkpoint"))


def streaming_busy_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a pickup location is busy without a break, kept current while yellow trips arrive."""
    return replay(spark, tables_dir, "stream-spells", ("yellow",), lambda root: update_busy_spells(
        spark, f"{root}/landing/yellow/*", f"{root}/log", f"{root}/checkpoint"))
