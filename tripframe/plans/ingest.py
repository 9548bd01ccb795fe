"""Ingestion jobs: landing checks, month-range reads, lineage tags, cleaning and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe import session
from tripframe.operators import cleaning
from tripframe.schemas import PICKUP_COLUMN
from tripframe.sources import csv_lines
from tripframe.sources import landing as landing_source
from tripframe.sources.tables import read_landing, read_payments, read_table, read_trips, read_zones


def landing_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing state of every expected 2019-2020 file of both services."""
    session.prepare(spark)
    return landing_source.landing_manifest(spark, read_landing(spark, tables_dir))


def month_range_scan_job(spark: SparkSession, tables_dir: str, service: str = "yellow",
                         first_month: str = "2019-11", last_month: str = "2020-02") -> DataFrame:
    """Raw rows of a service's files between two months (``YYYY-MM``), both included."""
    session.prepare(spark)
    first, last = (tuple(map(int, month.split("-"))) for month in (first_month, last_month))
    return landing_source.month_range_scan(
        spark, read_landing(spark, tables_dir), read_trips(spark, tables_dir, service), service, first, last)


def lineage_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow rows tagged with their file's year and month."""
    session.prepare(spark)
    return cleaning.lineage_columns(read_trips(spark, tables_dir, "yellow"))


def january_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips of January 2019 with a positive passenger count."""
    session.prepare(spark)
    return cleaning.clean_month(read_trips(spark, tables_dir, "yellow"))


def year_clean_job(spark: SparkSession, tables_dir: str, service: str = "yellow", year: int = 2019) -> DataFrame:
    """A service's trips of one year with a positive passenger count."""
    session.prepare(spark)
    return cleaning.clean_year(read_trips(spark, tables_dir, service), year, PICKUP_COLUMN[service])


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after the 2019 clean for each landed yellow file."""
    session.prepare(spark)
    return cleaning.cleaning_audit(read_landing(spark, tables_dir),
                                   read_trips(spark, tables_dir, "yellow"), "yellow", 2019)


def required_columns_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose header lacks a column the cleaning needs."""
    session.prepare(spark)
    return cleaning.required_columns_check(read_landing(spark, tables_dir))


def output_assertions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks of the 2019 yellow clean: not empty, every row meets the rule."""
    session.prepare(spark)
    cleaned = cleaning.clean_year(read_trips(spark, tables_dir, "yellow"), 2019)
    return cleaning.output_assertions(cleaned, 2019)


def batch_completeness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of 2020: does green have a good file that keeps rows."""
    session.prepare(spark)
    return cleaning.batch_completeness(spark, read_landing(spark, tables_dir),
                                       read_trips(spark, tables_dir, "green"), "green", 2020)


def seed_lookup_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone and payment lookups as one tagged set."""
    session.prepare(spark)
    return cleaning.seed_lookup_scan(read_zones(spark, tables_dir), read_payments(spark, tables_dir))


def raw_csv_load_job(spark: SparkSession, tables_dir: str, first_month: str | None = None,
                     last_month: str | None = None) -> DataFrame:
    """Typed trips of all sound raw files; months are ``YYYY-MM`` and included."""
    session.prepare(spark)
    return csv_lines.read_trip_lines(read_table(spark, tables_dir, "trip_file_lines"), "yellow", first_month, last_month)


def refused_trip_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files that cannot be loaded, each with the reason."""
    session.prepare(spark)
    return csv_lines.refused_files(read_table(spark, tables_dir, "trip_file_lines"))
