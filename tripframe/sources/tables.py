"""Reading the Parquet tables of a table folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_TABLE = {"yellow": "yellow_tripdata", "green": "green_tripdata"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder; filters and projections applied later
    are pushed into this scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_trips(spark: SparkSession, tables_dir: str, service: str) -> DataFrame:
    """Raw trips of one service (yellow or green)."""
    return read_table(spark, tables_dir, TRIP_TABLE[service])


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "taxi_zones")


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_types")


def read_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")
