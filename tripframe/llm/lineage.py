"""Cutting lineage and ranking rows without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe import session


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder,
    so later steps survive lost executors and do not repeat the work."""
    session.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def with_rank(df: DataFrame, group: Column, order: list[Column], name: str) -> DataFrame:
    """Number the rows of each group from 0 in the given order.

    Rows are dealt out by range, so a group of any size spreads over many
    tasks: a row's rank is its place within its partition plus what the
    group's earlier partitions hold. ``order`` should end in a unique column;
    rows that tie in all of it get distinct ranks in no fixed order. A null
    group counts as a group of its own.
    """
    keyed = df.withColumn("_group", group)
    laid = cut(keyed.repartitionByRange("_group", *order)
               .sortWithinPartitions("_group", *order)
               .withColumn("_at", F.monotonically_increasing_id())
               .withColumn("_part", F.shiftright("_at", 33)))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (laid.groupBy("_group", "_part").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select(F.col("_group").alias("_start_group"), F.col("_part").alias("_start_part"),
                      (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("_shift")))
    same = (F.col("_part") == F.col("_start_part")) & F.col("_group").eqNullSafe(F.col("_start_group"))
    return (laid.join(starts, same).withColumn(name, F.col("_at") + F.col("_shift"))
            .select(*df.columns, name))
