"""Table layouts of the raw yellow trips and the range questions asked of them.

The raw files are exposed as an external view, then copied into a plain
table, a table partitioned by pickup date, and the same partitioned table
with rows ordered by vendor inside each partition. Range questions on the
partitioned layouts filter on ``pickup_date`` as well as on the timestamp,
so only the partitions in range are listed and read.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe import session
from tripframe.operators.reports import pickup_in_days, pickup_in_times
from tripframe.sinks import tables as table_sinks
from tripframe.schemas import PICKUP_COLUMN
from tripframe.sources.tables import TRIP_TABLE, table_path

PICKUP = "tpep_pickup_datetime"
LAYOUTS = ("plain", "partitioned", "clustered")


class TripLayouts:
    """The external view and the three managed tables of one build.

    Built for one service's raw trips (yellow by default; green works the
    same way with its own pickup column).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, location: str | None = None,
                 database: str | None = None,
                 service: str = "yellow", row_group_bytes: int | None = None):
        self.spark = session.prepare(spark)
        self.tables_dir = tables_dir
        self.database = database or "trip_layouts"
        self.location = session.database_dir(spark, self.database, location)
        self.service = service
        self.pickup = PICKUP_COLUMN[service]
        self.row_group_bytes = row_group_bytes
        self.view = f"{self.database}__external_{TRIP_TABLE[service]}"
        self.built: tuple[str, ...] = ()

    def table(self, layout: str) -> str:
        return f"{self.database}.{TRIP_TABLE[self.service]}_{layout}"

    def external(self) -> DataFrame:
        """All raw rows of the service as an external view over the source files."""
        path = table_path(self.tables_dir, TRIP_TABLE[self.service])
        table_sinks.external_view(self.spark, self.view, path)
        return table_sinks.read_external_view(self.spark, self.view)

    def build(self, layouts=LAYOUTS) -> "TripLayouts":
        """Create or replace the requested layouts from the external view."""
        source = self.external()
        if "plain" in layouts:
            table_sinks.save_plain_table(source, self.table("plain"))
        if "partitioned" in layouts:
            table_sinks.save_date_partitioned_table(source, self.table("partitioned"), self.pickup,
                                                    row_group_bytes=self.row_group_bytes)
        if "clustered" in layouts:
            table_sinks.save_clustered_table(source, self.table("clustered"), self.pickup, "VendorID",
                                             row_group_bytes=self.row_group_bytes)
        state = self._source_state()
        for layout in layouts:
            self.spark.sql(f"ALTER TABLE {self.table(layout)} SET TBLPROPERTIES ('built_from' = '{state}')")
        self.built = tuple(layout for layout in LAYOUTS if layout in layouts)
        return self

    def _source_state(self) -> str:
        """A value that changes when raw files come, go or change. It takes a listing of the files, not their contents."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(table_path(self.tables_dir, TRIP_TABLE[self.service])))
        found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("mark")).first()
        return f"{found.n} files, {found.mark}"

    def ready(self, layouts=LAYOUTS) -> "TripLayouts":
        """Build only the layouts that are missing or older than the raw files."""
        state = self._source_state()

        def is_current(table: str) -> bool:
            return self.spark.catalog.tableExists(table) and any(
                row.value == state for row in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if row.key == "built_from")

        missing = [layout for layout in layouts if not is_current(self.table(layout))]
        if missing:
            self.build(missing)
        self.built = tuple(layout for layout in LAYOUTS if layout in layouts)
        return self

    def read(self, layout: str) -> DataFrame:
        return self.spark.table(self.table(layout))


def _days(layout: str, first_day: str, last_day: str):
    """Inclusive pickup-date range; a partition filter on partitioned layouts."""
    if layout == "plain":
        return pickup_in_days(PICKUP, first_day, last_day)
    return F.col("pickup_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))


def _times(layout: str, start: str, end: str):
    """Half-open pickup time range, plus the date partitions up to its last instant."""
    condition = pickup_in_times(PICKUP, start, end)
    if layout != "plain":
        condition = condition & F.col("pickup_date").between(
            F.to_date(F.lit(start)), F.to_date(F.lit(end).cast("timestamp") - F.expr("interval 1 microsecond")))
    return condition


# The three range questions: (name, filter builder, aggregate).
def range_questions(layout: str, table: DataFrame) -> dict[str, DataFrame]:
    """One single-row DataFrame per question, answer as double."""
    vendors = table.where(_days(layout, "2019-06-01", "2019-06-30")).agg(
        (F.count_distinct("VendorID")
         + F.max(F.col("VendorID").isNull().cast("int"))).cast("double").alias("answer"))
    vendor1 = table.where(_days(layout, "2019-06-01", "2020-12-31") & (F.col("VendorID") == 1)).agg(
        F.count(F.lit(1)).cast("double").alias("answer"))
    vendor2 = table.where(_times(layout, "2019-06-01 00:00:00", "2019-07-01 00:00:00")
                          & (F.col("VendorID") == 2))
    return {
        "distinct_vendors": vendors.select(F.coalesce("answer", F.lit(0.0)).alias("answer")),
        "vendor1_trips": vendor1,
        "vendor2_trips": vendor2.agg(F.count(F.lit(1)).cast("double").alias("answer")),
        "vendor2_revenue": vendor2.agg(F.sum("total_amount").cast("double").alias("answer")),
    }


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def ask_range_questions(layouts: TripLayouts) -> DataFrame:
    """Answer every range question on every layout and record what that read.

    Returns ``layout, question, answer, partitions_read, files_read,
    bytes_read, seconds``. The files are those that the question's own plan
    opens after its partition filters; ``seconds`` is the time to answer.
    """
    spark = layouts.spark
    answers, opened = [], []
    for layout in layouts.built:
        for question, df in range_questions(layout, layouts.read(layout)).items():
            started = time.perf_counter()
            answer = df.first().answer
            answers.append((layout, question, answer, time.perf_counter() - started))
            opened += [(layout, question, path) for path in df.inputFiles()]
    asked = spark.createDataFrame(answers, "layout string, question string, answer double, seconds double")
    paths = spark.createDataFrame(opened, "layout string, question string, path string")
    place = F.regexp_replace(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "^[a-z]+:/+", "/")
    parts = []
    for layout in layouts.built:
        parts.append(spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
                     .load(table_location(spark, layouts.table(layout))).select(place.alias("place"), "length"))
    sizes = reduce(DataFrame.unionByName, parts)
    read = (paths.withColumn("place", place).join(sizes, "place", "left").groupBy("layout", "question").agg(
        F.count_distinct(F.regexp_extract("path", "pickup_date=([^/]*)", 1)).alias("partitions_read"),
        F.count(F.lit(1)).alias("files_read"), F.sum("length").alias("bytes_read")))
    nothing = F.lit(0).cast("long")
    return asked.join(read, ["layout", "question"], "left").select(
        "layout", "question", "answer",
        *[F.coalesce(name, nothing).alias(name) for name in ("partitions_read", "files_read", "bytes_read")], "seconds")


def table_layout_summary(layouts: TripLayouts) -> DataFrame:
    """Row and partition counts of each layout."""
    parts = []
    for layout in LAYOUTS:
        table = layouts.read(layout)
        partitions = (F.lit(1).cast("long") if layout == "plain" else
                      (F.count_distinct("pickup_date")
                       + F.max(F.col("pickup_date").isNull().cast("long"))).cast("long"))
        parts.append(table.agg(F.lit(layout).alias("layout"),
                               F.count(F.lit(1)).alias("row_count"),
                               partitions.alias("partition_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_by_footers(spark: SparkSession, table: str) -> DataFrame:
    """A Parquet table such that row counts per partition come from the files' footers alone.

    Spark answers counts from footers only through its newer file reader,
    which is chosen when the files are opened; the setting is put back afterwards.
    """
    setting = "spark.sql.sources.useV1SourceList"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ",".join(kind for kind in before.split(",") if kind != "parquet"))
    try:
        return spark.read.parquet(table_location(spark, table))
    finally:
        spark.conf.set(setting, before)


def partition_sizes(partitioned: DataFrame,
                    table_name: str = "yellow_tripdata_partitioned") -> DataFrame:
    """Rows per pickup-date partition, largest first (``__NULL__`` for null dates).

    With a table from :func:`read_by_footers` no row data is read.
    """
    return (partitioned.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("total_rows"))
            .select(F.lit(table_name).alias("table_name"),
                    F.coalesce(F.date_format("pickup_date", "yyyyMMdd"), F.lit("__NULL__"))
                    .alias("partition_id"),
                    "total_rows")
            .orderBy(F.col("total_rows").desc(), F.col("partition_id")))


def external_trip_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw yellow files as one view, read in place."""
    return TripLayouts(spark, tables_dir).external()


def plain_trip_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external trips copied into a managed table, read back."""
    return TripLayouts(spark, tables_dir).build(("plain",)).read("plain")


def date_partitioned_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The external trips in a table partitioned by pickup date, read back."""
    return TripLayouts(spark, tables_dir).build(("partitioned",)).read("partitioned")


def clustered_trip_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date-partitioned table with rows ordered by vendor, read back."""
    return TripLayouts(spark, tables_dir).build(("clustered",)).read("clustered")


def table_layout_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all three layouts; report their row and partition counts."""
    return table_layout_summary(TripLayouts(spark, tables_dir).build())


def layout_range_queries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range questions answered on each layout.

    What each question read (partitions, files and bytes) is recorded under
    the tables' folder, in ``range_question_reads``. Layouts built before are used again.
    """
    layouts = TripLayouts(spark, tables_dir).ready()
    record = f"{layouts.location}/range_question_reads"
    ask_range_questions(layouts).write.mode("overwrite").parquet(record)
    return spark.read.parquet(record).select("layout", "question", "answer")


def partition_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per pickup-date partition of the partitioned yellow table."""
    layouts = TripLayouts(spark, tables_dir).ready(("partitioned",))
    return partition_sizes(read_by_footers(spark, layouts.table("partitioned")))


def layout_scan_footprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions, files and bytes that each range question reads on each layout."""
    return ask_range_questions(TripLayouts(spark, tables_dir).ready()).drop("answer")
