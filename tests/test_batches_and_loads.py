import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripframe import session
from tripframe.plans import batches, loads_sql
from tripframe.sinks import files as file_sinks
from tripframe.sources.tables import read_landing, read_trips
from tests.compare import assert_same_bag, duck


@pytest.mark.parametrize("job", [batches.run_date_snapshot_job, batches.month_clean_run_date_snapshot_job])
def test_snapshots_need_a_run_date(spark, tables, job):
    with pytest.raises(TypeError, match="run_date"):
        job(spark, tables)
    with pytest.raises(ValueError, match="run date"):
        job(spark, tables, None)


@pytest.mark.parametrize("service", ["yellow", "green"])
def test_year_batch_publishes_audit_and_monthly_csv(spark, tables, service):
    job = batches.yellow_year_csv_batch_job if service == "yellow" else batches.green_year_csv_batch_job
    result = job(spark, tables)
    sql = (loads_sql.YELLOW_YEAR_CSV_BATCH_AUDIT_SQL if service == "yellow"
           else loads_sql.GREEN_YEAR_CSV_BATCH_AUDIT_SQL)
    assert_same_bag(result.drop("uri"), duck(tables), sql)
    rows = result.collect()
    assert len(rows) == 12 and all(r.uri.endswith(".csv") for r in rows)
    prefix = "nyc_taxi_trips_2019" + ("_green" if service == "green" else "")
    assert all(f"/{prefix}/" in r.uri for r in rows)


def test_monthly_csv_export_counts_and_uris(spark, tables):
    manifest = batches.monthly_csv_export_job(spark, tables)
    assert_same_bag(manifest.drop("uri"), duck(tables), loads_sql.MONTHLY_CSV_EXPORT_COUNTS_SQL)
    first = manifest.orderBy("month").first()
    assert spark.read.option("header", True).csv(first.uri).count() == first.rows


def test_year_batch_refuses_incomplete_year(spark, tables):
    landing, raw = read_landing(spark, tables), read_trips(spark, tables, "green")
    with pytest.raises(batches.BatchCheckFailed):
        batches.year_csv_batch(spark, landing, raw, "green", 2020, session.run_dir(spark, "bad"))


def test_month_clean_refuses_file_without_passenger_count(spark, tables):
    landing, raw = read_landing(spark, tables), read_trips(spark, tables, "yellow")
    with pytest.raises(batches.BatchCheckFailed, match="passenger_count"):
        batches.clean_checked_month(spark, landing, raw, "yellow_tripdata_2020-05.csv.gz",
                                    "2020-05-01", "2020-06-01")


def test_daily_partitions_rerun_replaces_only_written_dates(spark, tables):
    raw = read_trips(spark, tables, "yellow").where(F.col("passenger_count") > 0)
    path = session.run_dir(spark, "rerun")
    file_sinks.write_date_partitions(raw, path, "tpep_pickup_datetime")
    once = spark.read.parquet(path).count()
    file_sinks.write_date_partitions(raw, path, "tpep_pickup_datetime",
                                     first_day="2019-03-01", last_day="2019-03-31")
    file_sinks.write_date_partitions(raw, path, "tpep_pickup_datetime")
    assert spark.read.parquet(path).count() == once
    file_sinks.write_date_partitions(raw, path, "tpep_pickup_datetime", mode="append",
                                     first_day="2019-03-01", last_day="2019-03-01")
    march_first = raw.where(F.to_date("tpep_pickup_datetime") == F.lit("2019-03-01").cast("date")).count()
    assert spark.read.parquet(path).count() == once + march_first


def test_run_date_snapshot_path_and_separate_dates(spark, tables):
    raw = read_trips(spark, tables, "yellow").limit(5)
    base = session.run_dir(spark, "snap")
    p1 = file_sinks.write_run_date_snapshot(raw, base, dt.date(2021, 1, 5))
    p2 = file_sinks.write_run_date_snapshot(raw, base, "2021-01-06")
    assert p1.endswith("/2021/01/05/daily_trips.parquet")
    file_sinks.write_run_date_snapshot(raw, base, "2021-01-06")
    assert spark.read.parquet(p1).count() == 5 and spark.read.parquet(p2).count() == 5


def test_resume_skips_published_files(spark, tables):
    landing, raw = read_landing(spark, tables), read_trips(spark, tables, "yellow")
    out = session.run_dir(spark, "resume")
    first = batches.publish_year_files(spark, landing, raw, "yellow", 2019, out, last_month=3)
    second = batches.publish_year_files(spark, landing, raw, "yellow", 2019, out)
    third = batches.publish_year_files(spark, landing, raw, "yellow", 2019, out)
    assert len(first) == 3 and len(second) == 9 and third == []
    assert not set(first) & set(second)


def test_stop_right_after_the_commit_redoes_nothing(spark, tables):
    from tripframe.sinks import files
    landing, raw = read_landing(spark, tables), read_trips(spark, tables, "yellow")
    out = session.run_dir(spark, "stopped")
    done = ["yellow_tripdata_2019-02.csv.gz", "yellow_tripdata_2019-07.csv.gz"]
    files.write_csv_per_source_file(batches.cleaned_year_rows(raw, done, "yellow", 2019), f"{out}/cleaned")
    before = set(spark.read.text(f"{out}/cleaned").inputFiles())
    batches.resume_year_batch_job(spark, tables, out_dir=out)
    assert before < set(spark.read.text(f"{out}/cleaned").inputFiles())
    assert len(batches.published_files(spark, out)) == 12


def test_job_arguments_reach_the_job(spark, tables):
    from tripframe import run_job
    out = session.run_dir(spark, "job-output")
    run_job.main(["ingest.year_clean_job", tables, f"{out}/year", "--set", "service=green", "--set", "year=2019"])
    green = spark.read.parquet(f"{out}/year")
    assert green.count() and "lpep_pickup_datetime" in green.columns
    run_job.main(["ingest.month_range_scan_job", tables, f"{out}/months",
                  "--set", "first_month=2019-02", "--set", "last_month=2019-03"])
    assert {r.source_file for r in spark.read.parquet(f"{out}/months").select("source_file").distinct().collect()} == {
        "yellow_tripdata_2019-02.csv.gz", "yellow_tripdata_2019-03.csv.gz"}


def test_failed_publish_leaves_nothing_visible_and_rerun_completes(spark, tables):
    import os
    landing, raw = read_landing(spark, tables), read_trips(spark, tables, "yellow")
    out = session.run_dir(spark, "publish-failure")
    first = batches.publish_year_files(spark, landing, raw, "yellow", 2019, out, last_month=2)
    before = {r.filename: r.published_rows for r in
              batches.published_row_counts(spark, out, "yellow").collect()}
    # A value that fails only while the pending files are written, as a crash would.
    poisoned = raw.withColumn("fare_amount", F.when(
        ~F.col("source_file").isin(first), F.raise_error("simulated task failure"))
        .otherwise(F.col("fare_amount")).cast("double"))
    with pytest.raises(Exception, match="simulated task failure"):
        batches.publish_year_files(spark, landing, poisoned, "yellow", 2019, out)
    assert batches.published_files(spark, out) == set(first)
    folders = {d for d in os.listdir(f"{out.replace('file:', '')}/cleaned") if d.startswith("source_file=")}
    assert folders == {f"source_file={name}" for name in first}
    after = {r.filename: r.published_rows for r in
             batches.published_row_counts(spark, out, "yellow").collect()}
    assert after == before
    rest = batches.publish_year_files(spark, landing, raw, "yellow", 2019, out)
    assert len(rest) == 10 and not set(rest) & set(first)
    assert len(batches.published_files(spark, out)) == 12
