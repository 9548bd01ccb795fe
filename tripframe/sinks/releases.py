"""Datasets published version by version."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class Releases:
    """Versions of one dataset below a folder.

    Each version is written to a folder of its own and then entered in a log
    beside them. Readers go by the log, so they find the last version that was
    written whole, and a failed write leaves it in place. One job at a time may publish.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of all published versions, oldest first."""
        try:
            log = self.spark.read.schema("version long").parquet(f"{self.location}/log")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(row.version for row in log.distinct().collect())

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number, from 0."""
        version = max(self.versions(), default=-1) + 1
        df.write.mode("overwrite").parquet(f"{self.location}/version-{version}")
        self.spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{self.location}/log")
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """One version, by default the last."""
        published = self.versions()
        if not published or version not in (None, *published):
            raise LookupError(f"no published version {'' if version is None else version} in {self.location}")
        return self.spark.read.parquet(f"{self.location}/version-{published[-1] if version is None else version}")
