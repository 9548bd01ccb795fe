"""The warehouse models, from raw trips and lookups to the reporting marts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripframe import session
from tripframe.operators import models, staging
from tripframe.sources.tables import read_payments, read_trips, read_zones


@dataclass
class TripModels:
    """Lazily built models over one table folder.

    Each property is a lazy DataFrame; nothing runs until an action. The
    development window applies to staging when ``target`` is ``dev``. With
    ``deduplicate`` the keyed trips keep one row per vendor, pickup time,
    pickup zone and service (the earliest dropoff); it is off by default
    because that key is coarser than the trip key and drops distinct trips.
    With ``enforce_contracts`` off, the fact and enriched marts are returned
    as built so their differences from the contracts can be reported.
    """

    spark: SparkSession
    tables_dir: str
    target: str = "prod"
    limit_dev_data: bool = True
    dev_start_date: str = "2019-01-01"
    dev_end_date: str = "2019-02-01"
    deduplicate: bool = False
    enforce_contracts: bool = True

    def _staged(self, service: str) -> DataFrame:
        staged = staging.stage_trips(read_trips(self.spark, self.tables_dir, service), service)
        return staging.dev_window(staged, self.target, self.limit_dev_data,
                                  self.dev_start_date, self.dev_end_date)

    @cached_property
    def stg_green_tripdata(self) -> DataFrame:
        return self._staged("green")

    @cached_property
    def stg_yellow_tripdata(self) -> DataFrame:
        return self._staged("yellow")

    @cached_property
    def int_trips_unioned(self) -> DataFrame:
        return staging.union_trips(self.stg_green_tripdata, self.stg_yellow_tripdata)

    @cached_property
    def int_trips_cleaned(self) -> DataFrame:
        keyed = models.key_trips(self.int_trips_unioned)
        if self.deduplicate:
            from tripframe.operators.reports import dedup_earliest_dropoff
            keyed = dedup_earliest_dropoff(keyed)
        return keyed

    @cached_property
    def fact_trip(self) -> DataFrame:
        return models.fact_trips(self.int_trips_cleaned, enforce=self.enforce_contracts)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return models.dim_zone(read_zones(self.spark, self.tables_dir))

    @cached_property
    def dim_payment_type(self) -> DataFrame:
        return models.dim_payment_type(read_payments(self.spark, self.tables_dir))

    @cached_property
    def dim_vendor(self) -> DataFrame:
        return models.dim_vendor(self.int_trips_cleaned)

    @cached_property
    def mart_trip_enriched(self) -> DataFrame:
        return models.enrich_trips(self.fact_trip, self.dim_zone, self.dim_payment_type,
                                   enforce=self.enforce_contracts)

    @cached_property
    def mart_monthly_zone_revenue(self) -> DataFrame:
        return models.monthly_zone_revenue(
            models.pickup_zone_trips(self.fact_trip, self.dim_zone))


def trip_models(spark: SparkSession, tables_dir: str, **options) -> TripModels:
    session.prepare(spark)
    return TripModels(spark, tables_dir, **options)


def stg_yellow_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow trips renamed and typed into the staged schema."""
    return trip_models(spark, tables_dir).stg_yellow_tripdata


def stg_green_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw green trips renamed and typed into the staged schema."""
    return trip_models(spark, tables_dir).stg_green_tripdata


def dev_window_staging_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips of a development build (January 2019 by default)."""
    return trip_models(spark, tables_dir, target="dev").stg_yellow_tripdata


def trips_unioned_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both services' staged trips with known vendors in one schema."""
    return trip_models(spark, tables_dir).int_trips_unioned


def trips_keyed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unioned trips with a repeatable key and a defaulted payment type."""
    return trip_models(spark, tables_dir).int_trips_cleaned


def fact_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract-checked trip fact with trip durations."""
    return trip_models(spark, tables_dir).fact_trip


def dim_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone dimension from the zone lookup, text unchanged."""
    return trip_models(spark, tables_dir).dim_zone


def dim_payment_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment type dimension from the payment lookup."""
    return trip_models(spark, tables_dir).dim_payment_type


def dim_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors seen in the keyed trips, with their names."""
    return trip_models(spark, tables_dir).dim_vendor


def trip_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact trip widened with vendor, zone and payment attributes."""
    return trip_models(spark, tables_dir).mart_trip_enriched


def monthly_zone_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and trip volume by pickup zone name and service."""
    return trip_models(spark, tables_dir).mart_monthly_zone_revenue


def monthly_location_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and trip volume by pickup location id and service."""
    m = trip_models(spark, tables_dir)
    return models.monthly_location_revenue(m.fact_trip, m.dim_zone)
