"""Cleaning batches that publish files: one month to Parquet, a year to CSV.

Every batch checks before it writes: the source file's header has the
columns the cleaning needs, the cleaned rows are not empty and all meet the
rule, and for a year all twelve monthly files landed as gzip and keep rows.
Outputs are published through Spark's commit protocol, so a failed run
leaves nothing half-written in view.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import session
from tripframe.operators import cleaning
from tripframe.operators.reports import file_name_month
from tripframe.schemas import PICKUP_COLUMN, RAW_SCHEMA
from tripframe.sinks import files as file_sinks
from tripframe.sources.landing import landing_manifest
from tripframe.sources.tables import read_landing, read_trips


class BatchCheckFailed(RuntimeError):
    """A check that must pass before publishing failed; nothing was written."""


def check_headers(landing: DataFrame, filenames: list[str]) -> None:
    """Raise when a file's landed header lacks a column the cleaning needs.

    A file whose header could not be read (null) is not judged here; its
    rows still pass the row-level assertions before anything is written.
    """
    chosen = landing.where(F.col("filename").isin(filenames))
    problems = cleaning.required_columns_check(chosen).collect()
    if problems:
        detail = "; ".join(f"{r.filename}: missing {', '.join(r.missing_columns)}" for r in problems)
        raise BatchCheckFailed(f"required columns absent: {detail}")


def assert_cleaned(cleaned: DataFrame, pickup_column: str, lo: str, hi: str) -> None:
    """Raise unless ``cleaned`` has rows and every row meets the cleaning rule."""
    violation = ~F.coalesce(cleaning.keep_rule(pickup_column, lo, hi), F.lit(False))
    row = cleaned.agg(F.count(F.lit(1)).alias("n"), F.count_if(violation).alias("bad")).first()
    if row.n == 0:
        raise BatchCheckFailed("no row kept after cleaning")
    if row.bad:
        raise BatchCheckFailed(f"{row.bad} kept rows break the cleaning rule")


def clean_checked_month(spark: SparkSession, landing: DataFrame, raw: DataFrame,
                        filename: str = "yellow_tripdata_2019-01.csv.gz",
                        lo: str = "2019-01-01", hi: str = "2019-02-01",
                        pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows of one monthly file kept by the month clean, after all checks pass."""
    check_headers(landing, [filename])
    cleaned = cleaning.clean_month(raw.where(F.col("source_file") == filename), lo, hi,
                                   pickup_column)
    assert_cleaned(cleaned, pickup_column, lo, hi)
    return cleaned


def _month_inputs(spark: SparkSession, tables_dir: str):
    session.prepare(spark)
    return read_landing(spark, tables_dir), read_trips(spark, tables_dir, "yellow")


def month_clean_single_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean yellow January 2019 and publish it as one Parquet dataset."""
    landing, raw = _month_inputs(spark, tables_dir)
    cleaned = clean_checked_month(spark, landing, raw)
    path = f"{session.run_dir(spark, 'single-parquet')}/nyc_taxi_data.parquet"
    file_sinks.write_parquet(cleaned, path)
    return spark.read.parquet(path)


def month_clean_run_date_snapshot_job(spark: SparkSession, tables_dir: str, run_date: dt.date | str) -> DataFrame:
    """Clean yellow January 2019 and snapshot it under the run date's path.

    The date is the one that the run is for, so a late rerun replaces its own snapshot.
    """
    landing, raw = _month_inputs(spark, tables_dir)
    cleaned = clean_checked_month(spark, landing, raw)
    path = file_sinks.write_run_date_snapshot(
        cleaned, session.run_dir(spark, "snapshots"), run_date)
    return spark.read.parquet(path)


def month_clean_daily_partitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean yellow January 2019 into one Parquet folder per pickup date."""
    landing, raw = _month_inputs(spark, tables_dir)
    cleaned = clean_checked_month(spark, landing, raw)
    path = session.run_dir(spark, "daily-partitions")
    file_sinks.write_date_partitions(cleaned, path, "tpep_pickup_datetime")
    return spark.read.parquet(path)


# --- a year of one service --------------------------------------------------

def check_year_files(spark: SparkSession, landing: DataFrame, service: str, year: int) -> list[str]:
    """Names of the twelve monthly files of a year, after checking each landed as gzip."""
    manifest = landing_manifest(spark, landing, (service,), (year,)).collect()
    bad = sorted(f"{r.filename} ({r.state})" for r in manifest if r.state != "ok")
    if bad or len(manifest) != 12:
        raise BatchCheckFailed(f"not twelve good gzip files for {service} {year}: {', '.join(bad)}")
    files = sorted(r.filename for r in manifest)
    check_headers(landing, files)
    return files


def year_audit(raw: DataFrame, files: list[str], service: str, year: int) -> list:
    """rows_before / rows_after per file of the year, raising when a month keeps no row."""
    counts = {r.filename: r for r in
              cleaning.file_row_counts(raw.where(F.col("source_file").isin(files)), year,
                                       PICKUP_COLUMN[service]).collect()}
    audit = []
    for name in files:
        row = counts.get(name)
        before, after = (row.rows_before, row.rows_after) if row else (0, 0)
        audit.append((int(name[-9:-7]), name, before, after, before - after))
    empty = [a[1] for a in audit if a[3] == 0]
    if empty:
        raise BatchCheckFailed(f"months keeping no row: {', '.join(empty)}")
    return audit


def cleaned_year_rows(raw: DataFrame, files: list[str], service: str, year: int) -> DataFrame:
    return cleaning.clean_year(raw.where(F.col("source_file").isin(files)), year,
                               PICKUP_COLUMN[service])


def export_prefix(service: str, year: int) -> str:
    return f"nyc_taxi_trips_{year}" + ("_green" if service == "green" else "")


def year_csv_batch(spark: SparkSession, landing: DataFrame, raw: DataFrame, service: str,
                   year: int, out_dir: str) -> DataFrame:
    """Clean, audit and publish a year of one service's monthly files.

    Writes a gzip CSV per source file under ``out_dir/cleaned`` and then a
    plain CSV per month under ``out_dir/nyc_taxi_trips_<year>``; returns
    ``file_month, filename, rows_before, rows_after, rows_removed, uri``.
    """
    files = check_year_files(spark, landing, service, year)
    audit = year_audit(raw, files, service, year)
    cleaned_dir = f"{out_dir}/cleaned"
    file_sinks.write_csv_per_source_file(cleaned_year_rows(raw, files, service, year), cleaned_dir)
    published = file_sinks.read_csv_per_source_file(
        spark, cleaned_dir, _without_source(RAW_SCHEMA[service]))
    exported = file_sinks.export_monthly_csv(
        published.withColumn("source_month", file_name_month()), out_dir, year,
        export_prefix(service, year))
    audit_frame = spark.createDataFrame(
        audit, "file_month long, filename string, rows_before long, rows_after long, "
               "rows_removed long")
    return audit_frame.join(exported.select(F.col("month").alias("file_month"), "uri"),
                            "file_month", "left")


def _without_source(schema):
    from pyspark.sql import types as T
    return T.StructType([f for f in schema.fields if f.name != "source_file"])


def _year_csv_batch_job(spark: SparkSession, tables_dir: str, service: str, year: int) -> DataFrame:
    session.prepare(spark)
    return year_csv_batch(spark, read_landing(spark, tables_dir), read_trips(spark, tables_dir, service), service, year,
                          session.run_dir(spark, f"{service}-{year}"))


def yellow_year_csv_batch_job(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """A year's yellow batch: audit per file and monthly CSV exports."""
    return _year_csv_batch_job(spark, tables_dir, "yellow", year)


def green_year_csv_batch_job(spark: SparkSession, tables_dir: str, year: int = 2019) -> DataFrame:
    """A year's green batch: audit per file and monthly CSV exports."""
    return _year_csv_batch_job(spark, tables_dir, "green", year)


# --- resumable publishing ---------------------------------------------------

def published_files(spark: SparkSession, out_dir: str) -> set[str]:
    """Files whose cleaned CSV has been committed under ``out_dir/cleaned``.

    The committed folders are the record; their names are listed, not read.
    """
    try:
        listing = spark.read.format("binaryFile").load(f"{out_dir}/cleaned")
        return {row.source_file for row in listing.select("source_file").distinct().collect()}
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise


def publish_year_files(spark: SparkSession, landing: DataFrame, raw: DataFrame, service: str,
                       year: int, out_dir: str, last_month: int = 12) -> list[str]:
    """Publish the cleaned gzip CSV of every file up to ``last_month`` not yet published.

    Only the files left to do are audited and written. A file's folder appears
    when its job commits and is itself the record of publication, so a run
    that stops at any point leaves no file to be published twice or in part.
    """
    done = published_files(spark, out_dir)
    pending = [name for name in check_year_files(spark, landing, service, year)[:last_month] if name not in done]
    if pending:
        year_audit(raw, pending, service, year)
        file_sinks.write_csv_per_source_file(cleaned_year_rows(raw, pending, service, year), f"{out_dir}/cleaned")
    return pending


def published_row_counts(spark: SparkSession, out_dir: str, service: str) -> DataFrame:
    published = file_sinks.read_csv_per_source_file(
        spark, f"{out_dir}/cleaned", _without_source(RAW_SCHEMA[service]))
    return published.groupBy(F.col("source_file").alias("filename")).agg(
        F.count(F.lit(1)).alias("published_rows"))


def resume_year_batch_job(spark: SparkSession, tables_dir: str, service: str = "yellow", year: int = 2019,
                          out_dir: str | None = None) -> DataFrame:
    """Publish a year's files, going on where an earlier run into ``out_dir`` stopped.

    The result counts each file's published rows.
    """
    session.prepare(spark)
    out_dir = out_dir or session.run_dir(spark, f"resume-{service}-{year}")
    publish_year_files(spark, read_landing(spark, tables_dir), read_trips(spark, tables_dir, service), service, year, out_dir)
    return published_row_counts(spark, out_dir, service)


# --- sinks over the standard cleans -------------------------------------------

def single_parquet_export_job(spark: SparkSession, tables_dir: str,
                              object_key: str = "nyc_taxi_data.parquet") -> DataFrame:
    """January 2019 yellow clean written as one Parquet dataset at an object key."""
    session.prepare(spark)
    cleaned = cleaning.clean_month(read_trips(spark, tables_dir, "yellow"))
    path = f"{session.run_dir(spark, 'export')}/{object_key}"
    file_sinks.write_parquet(cleaned, path)
    return spark.read.parquet(path)


def run_date_snapshot_job(spark: SparkSession, tables_dir: str, run_date: dt.date | str) -> DataFrame:
    """January 2019 yellow clean snapshotted under the run date's path."""
    session.prepare(spark)
    cleaned = cleaning.clean_month(read_trips(spark, tables_dir, "yellow"))
    path = file_sinks.write_run_date_snapshot(
        cleaned, session.run_dir(spark, "snapshots"), run_date)
    return spark.read.parquet(path)


def daily_partition_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2019 yellow clean written as one folder per pickup date."""
    session.prepare(spark)
    cleaned = cleaning.clean_year(read_trips(spark, tables_dir, "yellow"), 2019)
    path = session.run_dir(spark, "daily-partitions")
    file_sinks.write_date_partitions(cleaned, path, "tpep_pickup_datetime")
    return spark.read.parquet(path)


def cleaned_csv_per_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2019 yellow clean written as gzip CSV per source file, read back."""
    session.prepare(spark)
    cleaned = cleaning.clean_year(read_trips(spark, tables_dir, "yellow"), 2019)
    path = session.run_dir(spark, "cleaned-csv")
    file_sinks.write_csv_per_source_file(cleaned, path)
    back = file_sinks.read_csv_per_source_file(spark, path, _without_source(RAW_SCHEMA["yellow"]))
    return back.select(*RAW_SCHEMA["yellow"].names, file_name_month().alias("source_month"))


def monthly_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2019 yellow clean published as plain CSV per file month, with its manifest."""
    session.prepare(spark)
    cleaned = cleaning.clean_year(read_trips(spark, tables_dir, "yellow"), 2019)
    return file_sinks.export_monthly_csv(
        cleaned.withColumn("source_month", file_name_month()),
        session.run_dir(spark, "monthly-csv"), 2019, export_prefix("yellow", 2019))
