"""Spells in which a pickup location is busy without a break, kept from a trip stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe import session
from tripframe.functions import pickup_date
from tripframe.schemas import RAW_SCHEMA
from tripframe.streaming.common import compact_update_log, file_stream, run_available, write_update_log


def _joined(spells: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """Join the spells of each key that lie less than ``gap`` apart."""
    ordered = Window.partitionBy(*keys).orderBy("spell_start", "spell_end")
    last_end = F.max("spell_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("spell_start") >= last_end + F.expr(f"interval {gap}"), F.lit(True))
    return (spells.withColumn("starts", starts.cast("int"))
            .withColumn("spell", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "spell").agg(F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"),
                                         F.sum("trips").alias("trips")).drop("spell"))


def join_spells(spells: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Join each location's spells that lie less than ``gap`` apart.

    A single pickup is a spell of its own. Spells that start on the same day
    are joined first, so that a busy location leaves only a few rows a day for
    the pass over its whole history.
    """
    daily = _joined(spells.withColumn("day", pickup_date("spell_start")), ["PULocationID", "day"], gap)
    return _joined(daily.drop("day"), ["PULocationID"], gap)


def pickup_spells(trips: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Busy spells of the given yellow trips; rows without a pickup time are left out."""
    pickups = (trips.where("tpep_pickup_datetime is not null").groupBy("PULocationID", "tpep_pickup_datetime")
               .agg(F.count(F.lit(1)).alias("trips")))
    return join_spells(pickups.select("PULocationID", F.col("tpep_pickup_datetime").alias("spell_start"),
                                      F.col("tpep_pickup_datetime").alias("spell_end"), "trips"), gap)


def update_busy_spells(spark: SparkSession, landing: str, log_path: str, checkpoint: str,
                       gap: str = "10 minutes", fmt: str = "parquet") -> DataFrame:
    """Process newly landed yellow files and return all busy spells so far.

    Each micro-batch logs the spells of its own trips, and spells are joined
    across batches when read. A trip may therefore arrive however late: it can
    lengthen a spell or join two, and no trip waits in the stream's state.
    """
    session.prepare(spark)
    trips = file_stream(spark, landing, RAW_SCHEMA["yellow"], fmt)
    writer = trips.writeStream.foreachBatch(
        lambda batch, batch_id: write_update_log(pickup_spells(batch, gap), batch_id, log_path))
    run_available(writer, checkpoint)
    return compact_update_log(spark, log_path, f"{log_path}_snapshots", partial(join_spells, gap=gap))
