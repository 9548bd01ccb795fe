"""Shared pieces of the streaming jobs: file streams, the update log sink and
its reader.

Aggregating streams run in ``update`` mode: each micro-batch emits the
groups it changed, with their running values. ``foreachBatch`` writes those
rows into an update log partitioned by batch id, overwriting that batch's
partition, so a batch replayed after a failure replaces its own output
instead of adding to it. The current table is each key's row from the
latest batch that touched it.

So that reading stays cheap however long a stream runs, each run ends by
compacting: the current values are written as a snapshot tagged with the
last batch id it covers, and readers combine the newest snapshot with only
the log partitions written after it (pruned by batch id). Nothing is
deleted; retention of old log partitions is left to the storage policy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather
    than on the JVM heap, so large aggregation state does not exhaust memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """A stream over files landing under ``path`` (a folder or glob), oldest first.

    A micro-batch takes all files that wait, unless ``max_files_per_trigger``
    bounds it.

    CSV files must carry a header whose names match the schema in order
    (checked per file, so a file with moved columns fails instead of being
    read into the wrong columns).
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("enforceSchema", False)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)


def write_update_log(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's changed groups under its batch id, replacing a replay."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def latest_values(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's values from the latest batch that emitted it (null keys match)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _last_batch(spark: SparkSession, folder: str, column: str) -> int | None:
    """Largest value of a partition column, from the folder listing alone."""
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                   .load(folder))
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    if column not in listing.columns:
        return None
    return listing.agg(F.max(column)).first()[0]


def current_values(spark: SparkSession, log_path: str, snapshot_root: str,
                   combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The newest snapshot and the log written after it, combined into one table.

    ``combine`` gets rows with their ``batch_id``; for running aggregates it is
    :func:`latest_values`.
    """
    upto = _last_batch(spark, snapshot_root, "upto")
    log = spark.read.parquet(log_path)
    if upto is None:
        return combine(log)
    snapshot = (spark.read.parquet(f"{snapshot_root}/upto={upto}")
                .withColumn("batch_id", F.lit(upto).cast("long")))
    recent = log.where(F.col("batch_id") > upto)
    return combine(snapshot.unionByName(recent.select(*snapshot.columns)))


def compact_update_log(spark: SparkSession, log_path: str, snapshot_root: str,
                       combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write the current values as a snapshot covering every batch so far.

    Each snapshot goes to a new folder named after the last batch it covers
    and is committed before any reader can choose it; when no batch arrived
    since the newest snapshot, that snapshot is returned as it is.
    """
    last = _last_batch(spark, log_path, "batch_id")
    if last is None:
        return spark.read.parquet(log_path)
    target = f"{snapshot_root}/upto={last}"
    if _last_batch(spark, snapshot_root, "upto") == last:
        return spark.read.parquet(target)
    current = current_values(spark, log_path, snapshot_root, combine)
    current.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available, and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
