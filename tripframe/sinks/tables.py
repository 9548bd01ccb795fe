"""Catalog tables and views: external views over files, and plain,
date-partitioned and vendor-clustered managed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.functions import pickup_date


def external_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                  schema=None, **options) -> DataFrame:
    """Register files as a queryable view without copying them.

    A view keeps the file listing it was created with; read it through
    ``read_external_view`` so files added later appear. For CSV, pass
    ``header=True`` to skip every file's header line.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    reader.load(path).createOrReplaceTempView(name)
    return spark.table(name)


def read_external_view(spark: SparkSession, name: str) -> DataFrame:
    """Read an external view after listing its files again."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def external_csv_trip_view(spark: SparkSession, name: str, paths: list[str],
                           service: str = "yellow") -> DataFrame:
    """Register raw monthly CSV files as a typed view without copying them.

    Every file's header is skipped and its columns are bound by name, so a
    file with its columns in another order reads correctly.
    """
    from tripframe.sources.csv_files import read_trip_csv
    read_trip_csv(spark, paths, service).createOrReplaceTempView(name)
    return spark.table(name)


def save_plain_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a managed Parquet table holding ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def with_pickup_date(df: DataFrame, ts_column: str, date_column: str = "pickup_date") -> DataFrame:
    return df.withColumn(date_column, pickup_date(ts_column))


def _writer(df: DataFrame, row_group_bytes: int | None):
    writer = df.write.mode("overwrite").format("parquet")
    if row_group_bytes:
        # The writer measures a row group every N rows; check often enough
        # for the requested size to take effect on small partitions.
        writer = (writer.option("parquet.block.size", row_group_bytes)
                  .option("parquet.page.size.row.check.min", 10)
                  .option("parquet.page.size.row.check.max", 100))
    return writer


def save_date_partitioned_table(df: DataFrame, table: str, ts_column: str,
                                date_column: str = "pickup_date",
                                row_group_bytes: int | None = None) -> DataFrame:
    """Managed table with one partition per pickup date (null dates in one partition).

    ``row_group_bytes`` sets the Parquet row-group size; smaller groups let
    statistics skip finer slices of a day.
    """
    dated = with_pickup_date(df, ts_column, date_column)
    _writer(dated.hint("rebalance", date_column), row_group_bytes) \
        .partitionBy(date_column).saveAsTable(table)
    return df.sparkSession.table(table)


def save_clustered_table(df: DataFrame, table: str, ts_column: str, cluster_column: str,
                         date_column: str = "pickup_date",
                         row_group_bytes: int | None = None) -> DataFrame:
    """Date-partitioned managed table with rows stored in ``cluster_column``
    order (nulls first) inside each partition, so Parquet min/max statistics
    let a filter on that column skip files and row groups. Rows are dealt out
    by range: a busy day spans several files, which follow each other in order."""
    dated = with_pickup_date(df, ts_column, date_column)
    order = [F.col(date_column), F.col(cluster_column).asc_nulls_first(), F.col(ts_column)]
    ordered = dated.repartitionByRange(*order).sortWithinPartitions(*order)
    _writer(ordered, row_group_bytes).partitionBy(date_column).saveAsTable(table)
    return df.sparkSession.table(table)
