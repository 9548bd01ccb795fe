"""File sinks: Parquet datasets, run-date snapshots, date partitions and CSV exports.

Every write goes through Spark's commit protocol, so a failed job leaves no
partial output visible. Writes by date use a ``rebalance`` hint: adaptive
execution splits a busy day over several tasks. CSV exports give each source
file or month one file, so they repartition by it instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripframe.functions import pickup_date

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# CSV files that one task keeps open; Spark sorts only the rows of any beyond these.
OPEN_CSV_FILES = 64
# Tasks that write CSV files: the most to which Spark deals out rows without gathering them in memory.
CSV_WRITERS = 200


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write rows to their files as they come.

    Otherwise Spark sorts a task's rows by file first, which holds a whole
    month of trips in memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_CSV_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _one_task_a_file(df: DataFrame, column: str) -> DataFrame:
    """Bring all rows of each file, named by ``column``, to one task.

    A whole month may come from one task, as a gzip CSV cannot be split. With more
    tasks to deal to than these, that one would hold the month in memory.
    """
    return df.repartition(CSV_WRITERS, column)


def write_parquet(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as one Parquet dataset at ``path``, replacing what was there.

    ``single_file`` funnels the rows through one task and is meant for small
    outputs only.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode("overwrite").parquet(path)


def snapshot_path(base: str, run_date: dt.date | str, name: str = "daily_trips.parquet") -> str:
    """``base/YYYY/MM/DD/name`` for a run date."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return f"{base.rstrip('/')}/{run_date:%Y/%m/%d}/{name}"


def write_run_date_snapshot(df: DataFrame, base: str, run_date: dt.date | str) -> str:
    """Write every row of ``df`` under the run date's path; the date filters nothing."""
    if run_date is None:
        raise ValueError("a run date is required")
    path = snapshot_path(base, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


def write_date_partitions(df: DataFrame, path: str, ts_column: str,
                          date_column: str = "tpep_pickup_date", mode: str = "overwrite",
                          first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Write rows into one Parquet folder per pickup date.

    ``overwrite`` replaces only the dates present in this write and keeps the
    others, so reruns are idempotent; ``append`` adds rows. With a date window
    only rows whose date falls inside it are written.
    """
    dated = df.withColumn(date_column, pickup_date(ts_column))
    if first_day is not None:
        dated = dated.where(F.col(date_column) >= F.lit(first_day).cast("date"))
    if last_day is not None:
        dated = dated.where(F.col(date_column) <= F.lit(last_day).cast("date"))
    (dated.hint("rebalance", date_column).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(date_column).parquet(path))
    return dated


def write_csv_per_source_file(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One gzip CSV per source file, in a folder of its own: header, UTF-8,
    timestamps to the second.

    All rows of a source file go to one task, which bounds a task by one
    landed file. ``overwrite`` replaces only the source files present in ``df``.
    """
    with _unsorted_writes(df.sparkSession):
        (_one_task_a_file(df, "source_file").write.mode(mode)
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file")
         .option("header", True).option("compression", "gzip").option("encoding", "UTF-8")
         .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
         .csv(path))


def read_csv_per_source_file(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read the per-file CSV output back with declared types; ``source_file``
    comes from the folder names. A header that differs from the schema is an error."""
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))


def monthly_csv_uri(base: str, year: int, month: int, prefix: str) -> str:
    return f"{base.rstrip('/')}/{prefix}/export_file={year:04d}-{month:02d}.csv"


def export_monthly_csv(df: DataFrame, base: str, year: int, prefix: str,
                       month_column: str = "source_month") -> DataFrame:
    """Publish rows as plain CSV per month and return the export manifest.

    Each month's folder under ``base/prefix`` ends in ``.csv`` and holds one
    CSV file with a header. The export replaces all months under the prefix, so
    a rerun leaves none of an earlier one. Returns ``month, rows, uri``; the
    rows are counted by the tasks that write them.
    """
    labelled = df.withColumn(
        "export_file", F.format_string("%04d-%02d.csv", F.lit(year), F.col(month_column)))
    target = f"{base.rstrip('/')}/{prefix}"
    counted = Observation()
    with _unsorted_writes(df.sparkSession):
        (_one_task_a_file(labelled, "export_file")
         .observe(counted, *[F.count_if(F.col(month_column) == month).alias(str(month)) for month in range(1, 13)])
         .drop(month_column).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("export_file")
         .option("header", True).option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(target))
    written = [(int(month), rows, monthly_csv_uri(base, year, int(month), prefix)) for month, rows in counted.get.items() if rows]
    return df.sparkSession.createDataFrame(written, "month long, rows long, uri string")
