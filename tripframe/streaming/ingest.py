"""Ingest landed monthly trip files into a table partitioned by pickup date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripframe import session
from tripframe.functions import pickup_date
from tripframe.schemas import PICKUP_COLUMN, RAW_SCHEMA
from tripframe.streaming.common import file_stream, run_available


def ingest_landed_trips(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        service: str = "yellow", fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every newly landed file's rows to ``target`` and return the table.

    The checkpoint records which files were read and the file sink's log
    records which output files were committed, so a stop at any point and a
    restart with the same checkpoint neither loses nor repeats a file's
    rows. Rows keep their raw columns and gain ``pickup_date``.
    """
    session.prepare(spark)
    stream = file_stream(spark, landing, RAW_SCHEMA[service], fmt, max_files_per_trigger)
    dated = stream.withColumn("pickup_date", pickup_date(PICKUP_COLUMN[service]))
    writer = (dated.writeStream.format("parquet").option("path", target)
              .partitionBy("pickup_date").outputMode("append"))
    run_available(writer, checkpoint)
    return spark.read.parquet(target)
