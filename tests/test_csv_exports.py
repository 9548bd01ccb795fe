"""CSV exports give each source file or month one file, whatever Spark's partition size."""

import glob
import re
from contextlib import contextmanager

import pytest

from tripframe import session
from tripframe.sinks import files


@pytest.fixture
def tiny_partitions(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def _trips(spark, months):
    return spark.range(3000).selectExpr("id", f"array({months})[int(id % {len(months.split(','))})] as source_month")


def test_one_gzip_csv_per_source_file(spark, tiny_partitions):
    path = session.run_dir(spark, "csv-test")
    files.write_csv_per_source_file(_trips(spark, "1, 2, 3").withColumnRenamed("source_month", "source_file"), path)
    local = path.removeprefix("file:")
    assert len(glob.glob(f"{local}/source_file=*/*.csv.gz")) == 3
    assert files.read_csv_per_source_file(spark, path, "id long").count() == 3000


def test_a_rerun_with_fewer_months_lists_only_those(spark, tiny_partitions):
    base = session.run_dir(spark, "csv-test")
    first = files.export_monthly_csv(_trips(spark, "1, 2, 3"), base, 2019, "year").collect()
    assert sorted((r.month, r.rows) for r in first) == [(1, 1000), (2, 1000), (3, 1000)]
    assert len(glob.glob(f"{base.removeprefix('file:')}/year/*/*.csv")) == 3
    again = files.export_monthly_csv(_trips(spark, "1"), base, 2019, "year").collect()
    assert [(r.month, r.rows) for r in again] == [(1, 3000)]


def test_exports_do_not_sort_a_month_of_trips(spark, monkeypatch):
    plans = []
    spark.sql(f"create table export_plan (id long, month long) using csv partitioned by (month) location '{session.run_dir(spark, 'csv-test')}'")
    unsorted_writes = files._unsorted_writes

    def planned():
        return spark.sql("explain insert into export_plan select id, id % 2 from range(9)").first()[0]

    @contextmanager
    def watched(session):
        with unsorted_writes(session):
            plans.append(planned())
            yield

    monkeypatch.setattr(files, "_unsorted_writes", watched)
    files.write_csv_per_source_file(_trips(spark, "1, 2").withColumnRenamed("source_month", "source_file"), session.run_dir(spark, "csv-test"))
    files.export_monthly_csv(_trips(spark, "1, 2"), session.run_dir(spark, "csv-test"), 2019, "year")
    assert len(plans) == 2 and not any("Sort" in plan for plan in plans)
    assert "Sort" in planned()
    spark.sql("drop table export_plan")


def test_rows_are_dealt_to_files_without_memory_however_many_partitions(spark, monkeypatch):
    frame, dealt = type(spark.range(1)), []
    repartition = frame.repartition

    def watched(df, *by):
        dealt.append(repartition(df, *by))
        return dealt[-1]

    monkeypatch.setattr(frame, "repartition", watched)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        files.write_csv_per_source_file(_trips(spark, "1, 2").withColumnRenamed("source_month", "source_file"), session.run_dir(spark, "csv-test"))
        files.export_monthly_csv(_trips(spark, "1, 2"), session.run_dir(spark, "csv-test"), 2019, "year")
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in dealt]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    tasks = [int(n) for plan in plans for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)]
    assert len(tasks) == 2 and max(tasks) <= 200  # with more, Spark gathers the rows in memory
