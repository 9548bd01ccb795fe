"""Session settings and shared storage locations.

Trip times are naive wall-clock values stored as UTC instants, so every job
reads them in a UTC session: calendar dates and months then equal the
recorded wall-clock values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet INT96 timestamps carry no min/max statistics; micros do.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Re-plan at runtime: coalesce small shuffles, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A partitioned overwrite replaces only the partitions it writes.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Answer counts from Parquet footers where a reader can.
    "spark.sql.parquet.aggregatePushdown": "true",
    # Trips take some twenty times the room in memory that they take in their files,
    # so a task that sorts or keeps them reads less than Spark's default of 128 MB.
    "spark.sql.files.maxPartitionBytes": "32m",
    # List partition folders in batches rather than one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their outputs, streaming progress and lineage cuts there, so
    they survive the loss of any executor. A job never invents a local
    folder: the folder must be configured on the session.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = _context_checkpoint_dir(spark)
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; tripframe keeps job outputs in "
            "that shared folder")
    return location.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tripframe/{label}-{uuid.uuid4().hex[:12]}"


def database_dir(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create a catalog database unless it exists, and return the folder of its tables.

    A new one goes to ``location`` or a fresh folder under the shared folder;
    an existing one stays where it is, so its tables are rebuilt in place.
    """
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{location or run_dir(spark, database)}'")
    return spark.catalog.getDatabase(database).locationUri


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder, when the session has a local context."""
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    except Exception:
        return None
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder.

    A session without a local SparkContext (Spark Connect) takes the folder
    from ``spark.checkpoint.dir`` on the server, so nothing is set here.
    """
    try:
        context = spark.sparkContext
    except Exception:
        return
    if _context_checkpoint_dir(spark) is None:
        context.setCheckpointDir(f"{shared_dir(spark)}/lineage")
