"""Cleaning rules, row audits and batch checks for raw monthly trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.operators.reports import file_name_month, file_name_year
from tripframe.schemas import DROPOFF_COLUMN, PICKUP_COLUMN
from tripframe.sources.landing import landing_manifest, latest_landings


def lineage_columns(raw: DataFrame) -> DataFrame:
    """Tag rows with the year and month of their source file (not of the pickup)."""
    return raw.withColumns({"source_year": file_name_year(), "source_month": file_name_month()})


def keep_rule(pickup_column: str, lo: str, hi: str):
    """Positive passenger count and a pickup in ``[lo, hi)``; null fails."""
    ts = F.col(pickup_column)
    pc = F.col("passenger_count")
    return (pc.isNotNull() & (pc > 0) & ts.isNotNull()
            & (ts >= F.lit(lo).cast("timestamp")) & (ts < F.lit(hi).cast("timestamp")))


def year_bounds(year: int) -> tuple[str, str]:
    return f"{year:04d}-01-01 00:00:00", f"{year + 1:04d}-01-01 00:00:00"


def clean_month(raw: DataFrame, lo: str = "2019-01-01", hi: str = "2019-02-01",
                pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips with a positive passenger count and a pickup in ``[lo, hi)``."""
    return raw.where(keep_rule(pickup_column, lo, hi))


def clean_year(raw: DataFrame, year: int = 2019,
               pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips with a positive passenger count and a pickup inside ``year``.

    Rows of a file with a pickup in another month of the same year stay.
    """
    lo, hi = year_bounds(year)
    return raw.where(keep_rule(pickup_column, lo, hi))


def service_files(landing: DataFrame, service: str, year: int) -> DataFrame:
    """Distinct landed filenames of one service and year."""
    return (landing.where((F.col("service") == service) & (F.col("file_year") == year))
            .select("filename", "file_month").distinct())


def file_row_counts(raw: DataFrame, year: int, pickup_column: str) -> DataFrame:
    """rows_before and rows_after of the year clean per source file, in one pass."""
    lo, hi = year_bounds(year)
    return raw.groupBy(F.col("source_file").alias("filename")).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(keep_rule(pickup_column, lo, hi)).alias("rows_after"))


def cleaning_audit(landing: DataFrame, raw: DataFrame, service: str = "yellow",
                   year: int = 2019) -> DataFrame:
    """Rows before and after the year clean for every landed file of a service and year.

    The per-file counts are one aggregation over the trips of those files
    only (the file filter reaches the scan); files without rows (empty ones)
    show zeros.
    """
    files = service_files(landing, service, year).select("filename")
    names = sorted({r.filename for r in files.collect()})
    counts = file_row_counts(raw.where(F.col("source_file").isin(names)), year,
                             PICKUP_COLUMN[service])
    audit = files.join(counts, "filename", "left").select(
        "filename",
        F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))
    return audit.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def required_columns(service: str) -> list[str]:
    return sorted(["passenger_count", PICKUP_COLUMN[service], DROPOFF_COLUMN[service]])


def header_columns(header_line: str = "header_line"):
    """Header names split on commas, trimmed and lower-cased."""
    return F.transform(F.split(F.col(header_line), ","), lambda c: F.lower(F.trim(c)))


def required_columns_check(landing: DataFrame) -> DataFrame:
    """Landed files whose header lacks a column the cleaning needs.

    One row per such filename with the missing columns sorted; files with an
    unreadable (null) header are not checked. No rows means every file passes.
    """
    latest = latest_landings(landing).where(F.col("header_line").isNotNull())
    required = (F.when(F.col("service") == "green",
                       F.array(*[F.lit(c) for c in required_columns("green")]))
                .otherwise(F.array(*[F.lit(c) for c in required_columns("yellow")])))
    missing = F.array_sort(F.array_except(required, header_columns()))
    return (latest.select("filename", missing.alias("missing_columns"))
            .where(F.size("missing_columns") > 0))


def output_assertions(cleaned: DataFrame, year: int = 2019,
                      pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """One row: row count, rows breaking the cleaning rule, and whether both checks pass."""
    lo, hi = year_bounds(year)
    violation = ~F.coalesce(keep_rule(pickup_column, lo, hi), F.lit(False))
    counts = cleaned.agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_if(violation).alias("violating_rows"))
    return counts.withColumn("passed", (F.col("row_count") > 0) & (F.col("violating_rows") == 0))


def batch_completeness(spark: SparkSession, landing: DataFrame, raw: DataFrame,
                       service: str = "green", year: int = 2020) -> DataFrame:
    """Per month of a year: the file's landing state, its rows kept by the
    year clean, and whether the month is complete (state ok and rows kept)."""
    manifest = landing_manifest(spark, landing, (service,), (year,))
    names = sorted(r.filename for r in manifest.select("filename").collect())
    counts = file_row_counts(raw.where(F.col("source_file").isin(names)), year,
                             PICKUP_COLUMN[service]).select("filename", "rows_after")
    joined = manifest.join(counts, "filename", "left").select(
        "file_month", F.col("state").alias("file_state"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"))
    return joined.withColumn("complete",
                             (F.col("file_state") == "ok") & (F.col("rows_after") > 0))


def seed_lookup_scan(zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Both lookups as one tagged set: code, name, group and service zone."""
    z = zones.select(F.lit("zones").alias("lookup"), F.col("LocationID").cast("long").alias("code"),
                     F.col("Zone").alias("name"), F.col("Borough").alias("group_name"),
                     F.col("service_zone"))
    p = payments.select(F.lit("payments").alias("lookup"),
                        F.col("payment_type").cast("long").alias("code"),
                        F.col("description").alias("name"),
                        F.lit(None).cast("string").alias("group_name"),
                        F.lit(None).cast("string").alias("service_zone"))
    return z.unionByName(p)
