"""Report jobs: dashboard queries, revenue breakdowns, range questions and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import session
from tripframe.operators import history, reports, travel
from tripframe.operators.models import dim_zone
from tripframe.plans.star import trip_models
from tripframe.schemas import PICKUP_COLUMN
from tripframe.sinks.releases import Releases
from tripframe.sources.landing import landing_manifest, latest_landings
from tripframe.sources.tables import read_landing, read_table, read_trips, read_zones


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_models(spark, tables_dir).mart_trip_enriched


def _yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_trips(spark, tables_dir, "yellow")


def total_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trip volume for the dashboard."""
    return reports.total_trips(_enriched(spark, tables_dir))


def daily_trips_by_service_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trip counts per service for the dashboard trend."""
    return reports.daily_trips_by_service(_enriched(spark, tables_dir))


def service_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips per service."""
    return reports.service_split(_enriched(spark, tables_dir))


def top_pickup_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest pickup zones."""
    return reports.top_pickup_zones(_enriched(spark, tables_dir))


def filtered_daily_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trend for vendors 1 and 2 from March to May 2019."""
    return reports.filtered_daily_trend(_enriched(spark, tables_dir))


def monthly_vendor_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and revenue per vendor and service."""
    return reports.monthly_vendor_revenue(_enriched(spark, tables_dir))


def borough_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and revenue per pickup borough and service."""
    return reports.borough_monthly_revenue(_enriched(spark, tables_dir))


def zone_pair_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue between every pickup and dropoff location."""
    return reports.zone_pair_flows(_enriched(spark, tables_dir))


def hourly_pickups_by_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup location, hour of day and service."""
    return reports.hourly_pickups_by_zone(_enriched(spark, tables_dir))


def payment_mix_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips per payment type within each month and service."""
    return reports.payment_mix_by_month(_enriched(spark, tables_dir))


def distinct_vendors_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendors active in June 2019 among raw yellow trips."""
    return reports.distinct_vendors_in_range(_yellow(spark, tables_dir))


def vendor_trip_count_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor 1's raw yellow trips from June 2019 to December 2020."""
    return reports.vendor_trip_count_in_range(_yellow(spark, tables_dir))


def vendor_revenue_in_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor 2's trips and revenue in June 2019."""
    return reports.vendor_revenue_in_range(_yellow(spark, tables_dir))


def preview_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten raw yellow trips."""
    return reports.preview_rows(_yellow(spark, tables_dir))


def inferred_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column types, non-null counts and row count of the raw yellow table."""
    return reports.inferred_profile(_yellow(spark, tables_dir))


def staging_vendor_null_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per service and file, and those dropped for a null vendor."""
    session.prepare(spark)
    return reports.staging_vendor_null_audit(read_trips(spark, tables_dir, "green"), "green") \
        .unionByName(reports.staging_vendor_null_audit(read_trips(spark, tables_dir, "yellow"),
                                                       "yellow"))


def file_month_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, pickups before, inside and after the file's month."""
    session.prepare(spark)
    parts = [reports.file_month_drift(read_trips(spark, tables_dir, s), s, PICKUP_COLUMN[s])
             for s in ("green", "yellow")]
    return parts[0].unionByName(parts[1])


def shared_zone_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names held by more than one zone id."""
    session.prepare(spark)
    return reports.shared_zone_names(read_zones(spark, tables_dir))


def duplicate_trip_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys that occur more than once among keyed trips."""
    return reports.duplicate_trip_keys(trip_models(spark, tables_dir).int_trips_cleaned)


def dedup_earliest_dropoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed trips reduced to one per vendor, pickup time, zone and service."""
    return reports.dedup_earliest_dropoff(trip_models(spark, tables_dir).int_trips_cleaned)


def trip_time_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and pickup month, trips with negative, zero or day-long durations."""
    return reports.trip_time_anomalies(trip_models(spark, tables_dir).fact_trip)


def route_travel_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical and slow travel times between every two locations."""
    return travel.route_travel_times(trip_models(spark, tables_dir).fact_trip)


def peak_trips_under_way_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and date, the most trips under way at once."""
    return travel.peak_trips_under_way(trip_models(spark, tables_dir).fact_trip)


def zone_year_change_job(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """Each pickup location's months of a year compared with the year before."""
    session.prepare(spark)
    columns = ["PULocationID", "total_amount", "source_file"]
    trips = read_trips(spark, tables_dir, "green").select(columns).unionByName(
        read_trips(spark, tables_dir, "yellow").select(columns))
    files = landing_manifest(spark, read_landing(spark, tables_dir), years=(year - 1, year))
    return reports.zone_year_change(trips, files, year)


def revenue_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's trips and revenue changed after they were first reported, as late trips landed."""
    session.prepare(spark)
    parts = [read_trips(spark, tables_dir, service).select(
        F.lit(service).alias("service_type"), F.col(PICKUP_COLUMN[service]).alias("pickup_datetime"), "total_amount", "source_file")
        for service in ("green", "yellow")]
    return history.revenue_restatements(parts[0].unionByName(parts[1]), latest_landings(read_landing(spark, tables_dir)))


def zone_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of the zone lookup over its deliveries, with the trips of each description's time.

    Every delivery publishes the next version of the history table.
    """
    models = trip_models(spark, tables_dir)
    deliveries = read_table(spark, tables_dir, "zone_deliveries")
    table = Releases(spark, session.run_dir(spark, "zone-history"))
    for row in deliveries.select("delivered_on").distinct().orderBy("delivered_on").collect():
        zones = dim_zone(deliveries.where(F.col("delivered_on") == row.delivered_on))
        table.publish(history.next_zone_history(table.read(), zones, row.delivered_on) if table.versions()
                      else history.first_zone_history(zones, row.delivered_on))
    return history.credit_trips(table.read(), models.fact_trip)
