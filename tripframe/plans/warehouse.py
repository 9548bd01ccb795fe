"""Warehouse build: materialize the models by layer, publish contract-checked
marts, run the declared data checks and report model sizes."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe import session
from tripframe.operators import models as ops
from tripframe.operators import quality, staging
from tripframe.operators.contracts import differences_frame, enforce_contract, schema_differences
from tripframe.operators.quality import Check
from tripframe.operators.reports import dedup_earliest_dropoff, duplicate_trip_keys
from tripframe.operators.summaries import summarize_trips, vendors_seen, zone_revenue
from tripframe.plans.star import TripModels, trip_models
from tripframe.schemas import FACT_TRIP_CONTRACT, TRIP_ENRICHED_CONTRACT
from tripframe.sinks.releases import Releases
from tripframe.sources.csv_lines import read_trip_lines, refused_files
from tripframe.sources.tables import read_payments, read_table

# Descriptions the payment dimension may hold.
ACCEPTED_PAYMENT_DESCRIPTIONS = ("Unknown", "Credit card", "Cash", "No charge", "Dispute",
                                 "Voided trip")
# Services a trip may belong to.
ACCEPTED_SERVICES = ("green", "yellow")

_TRIP_NOT_NULL = ("trip_id", "vendor_id", "service_type", "pickup_datetime", "total_amount")


def _not_null(model: str, *columns: str) -> list[Check]:
    return [Check(model, "not_null", c) for c in columns]


# The 38 declared checks of the warehouse models, in declaration order.
DECLARED_CHECKS: list[Check] = [
    *_not_null("payment_type_lookup", "payment_type"),
    Check("payment_type_lookup", "unique", "payment_type"),
    *_not_null("stg_green_tripdata", "vendor_id", "pickup_datetime"),
    *_not_null("stg_yellow_tripdata", "vendor_id", "pickup_datetime"),
    *_not_null("dim_vendor", "vendor_id"),
    Check("dim_vendor", "unique", "vendor_id"),
    *_not_null("dim_zone", "location_id"),
    Check("dim_zone", "unique", "location_id"),
    *_not_null("dim_payment_type", "payment_type_id"),
    Check("dim_payment_type", "unique", "payment_type_id"),
    Check("dim_payment_type", "accepted_values", "payment_type_description",
          values=ACCEPTED_PAYMENT_DESCRIPTIONS),
    *_not_null("fact_trip", *_TRIP_NOT_NULL),
    Check("fact_trip", "accepted_values", "service_type", values=ACCEPTED_SERVICES),
    Check("fact_trip", "relationships", "pickup_location_id", parent="dim_zone", field="location_id"),
    Check("fact_trip", "relationships", "dropoff_location_id", parent="dim_zone", field="location_id"),
    *_not_null("mart_trip_enriched", *_TRIP_NOT_NULL),
    Check("mart_trip_enriched", "accepted_values", "service_type", values=ACCEPTED_SERVICES),
    Check("mart_trip_enriched", "relationships", "vendor_id", parent="dim_vendor", field="vendor_id"),
    Check("mart_trip_enriched", "relationships", "pickup_location_id", parent="dim_zone",
          field="location_id"),
    Check("mart_trip_enriched", "relationships", "dropoff_location_id", parent="dim_zone",
          field="location_id"),
    Check("mart_trip_enriched", "relationships", "payment_type_id", parent="dim_payment_type",
          field="payment_type_id"),
    *_not_null("mart_monthly_zone_revenue", "pickup_zone", "revenue_month", "service_type",
               "revenue_monthly_total_amount", "total_monthly_trips"),
    Check("mart_monthly_zone_revenue", "accepted_values", "service_type", values=ACCEPTED_SERVICES),
    Check("mart_monthly_zone_revenue", "unique_combination", "pickup_zone,revenue_month,service_type",
          columns=("pickup_zone", "revenue_month", "service_type")),
]

# How each model is stored: staging and reporting as views, the rest as tables.
MODEL_KINDS = {
    "stg_green_tripdata": "view",
    "stg_yellow_tripdata": "view",
    "int_trips_unioned": "table",
    "int_trips_cleaned": "table",
    "fact_trip": "table",
    "dim_vendor": "table",
    "dim_zone": "table",
    "dim_payment_type": "table",
    "mart_trip_enriched": "view",
    "mart_monthly_zone_revenue": "view",
}


def model_frames(models: TripModels) -> dict[str, DataFrame]:
    """The checked models as lazy DataFrames, plus the payment lookup."""
    frames = {name: getattr(models, name) for name in MODEL_KINDS}
    frames["payment_type_lookup"] = read_payments(models.spark, models.tables_dir)
    return frames


def _checks_of(test: str) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.test == test]


def not_null_checks(frames: dict[str, DataFrame]) -> DataFrame:
    return quality.run_checks(frames, _checks_of("not_null")).select(
        "model", "column_name", F.col("failing").alias("failing_rows"))


def unique_checks(frames: dict[str, DataFrame]) -> DataFrame:
    return quality.run_checks(frames, _checks_of("unique")).select(
        "model", "column_name", F.col("failing").alias("failing_values"))


def accepted_values_checks(frames: dict[str, DataFrame]) -> DataFrame:
    parts = [quality.accepted_value_offenders(frames[c.model], c)
             for c in _checks_of("accepted_values")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationship_checks(frames: dict[str, DataFrame]) -> DataFrame:
    return quality.run_checks(frames, _checks_of("relationships")).select(
        "model", "column_name", F.col("failing").alias("failing_rows"))


CONTRACTS = {"fact_trip": FACT_TRIP_CONTRACT, "mart_trip_enriched": TRIP_ENRICHED_CONTRACT}


def publish_checked(spark: SparkSession, built: dict[str, DataFrame], location: str) -> DataFrame:
    """Publish the models that keep their contract; report why the others do not.

    ``built`` holds models as built, by name. A model without a difference
    becomes the next version below ``location/<name>``, where
    :class:`~tripframe.sinks.releases.Releases` reads it. Any other leaves the last good version in place and
    gives one row per column that is missing, extra or of another type.
    """
    differences = []
    for name, df in built.items():
        found = schema_differences(name, df.schema, CONTRACTS[name])
        differences += found
        if not found:
            Releases(spark, f"{location}/{name}").publish(enforce_contract(df, name, CONTRACTS[name]))
    return differences_frame(spark, differences)


# The row-level checks of fact rows, those of the enriched trips among them. Vendors
# are known only once the trips are summarized, so that check comes later.
TRIP_CHECKS = list({quality.counter(c): c for c in DECLARED_CHECKS
                    if c.model in ("fact_trip", "mart_trip_enriched") and c.parent != "dim_vendor"}.values())
STAGED = {"green": "stg_green_tripdata", "yellow": "stg_yellow_tripdata"}
# Lookups whose keys must be unique for the enriched trips to have one row per fact row.
LOOKUPS = ("dim_zone", "dim_payment_type")


def summarize_checked(fact: DataFrame, parents: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Sums of fact rows together with the rows that fail each of TRIP_CHECKS, in one scan."""
    scanned, bad = quality.row_conditions(fact, TRIP_CHECKS, parents)
    return summarize_trips(scanned, keep, {quality.counter(c): rows for c, rows in zip(TRIP_CHECKS, bad)})


def summarized_results(frames: dict[str, DataFrame], summary: DataFrame, staged: dict[str, dict[str, int]]) -> DataFrame:
    """All declared checks from a summary of the trips, without reading the trips.

    ``staged`` has the failing rows of staging models by counter name; a staging model that
    it lacks is read. The enriched trips are read only when a lookup repeats a key.
    """
    totals = summary.agg(*[F.coalesce(F.sum(quality.counter(c)), F.lit(0)).alias(quality.counter(c)) for c in TRIP_CHECKS]).first().asDict()
    summarized = ["fact_trip", *staged]
    if lookups_are_unique(frames):
        summarized.append("mart_trip_enriched")
    vendors = [c for c in DECLARED_CHECKS if c.model in summarized and c.parent == "dim_vendor"]
    counted = [c for c in DECLARED_CHECKS if c.model in summarized and c not in vendors]
    rows = [(c.model, c.test, c.column, int((staged.get(c.model) or totals)[quality.counter(c)])) for c in counted]
    results = summary.sparkSession.createDataFrame(rows, "model string, test string, column_name string, failing long")
    for check in vendors:
        strangers = summary.where("vendor_id is not null").join(F.broadcast(frames["dim_vendor"]), "vendor_id", "left_anti")
        results = results.unionByName(strangers.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("failing")).select(
            F.lit(check.model).alias("model"), F.lit(check.test).alias("test"), F.lit(check.column).alias("column_name"), "failing"))
    others = quality.run_checks(frames, [c for c in DECLARED_CHECKS if c.model not in summarized])
    return quality.number_checks(results.unionByName(others.select(results.columns)), DECLARED_CHECKS)


def lookups_are_unique(frames: dict[str, DataFrame]) -> bool:
    checks = [c for c in DECLARED_CHECKS if c.model in LOOKUPS and c.test == "unique"]
    return quality.run_checks(frames, checks).where("not passed").count() == 0


def check_in_one_pass(models: TripModels) -> DataFrame:
    """All declared checks over models that are not stored, with one scan of the raw trips."""
    frames = {name: getattr(models, name) for name in LOOKUPS}
    frames["payment_type_lookup"] = read_payments(models.spark, models.tables_dir)
    trips = staging.share_schema(models.stg_green_tripdata, "green").unionByName(
        staging.share_schema(models.stg_yellow_tripdata, "yellow"))
    session.ensure_checkpoint_dir(models.spark)
    staged_sums = summarize_checked(ops.fact_trips(ops.key_trips(trips)), frames).checkpoint()
    by_service = {row.service_type: row.asDict() for row in staged_sums.groupBy("service_type").agg(
        F.sum(F.when(F.col("vendor_id").isNull(), F.col("trips")).otherwise(0)).alias("not_null__vendor_id"),
        F.sum("not_null__pickup_datetime").alias("not_null__pickup_datetime")).collect()}
    none = {"not_null__vendor_id": 0, "not_null__pickup_datetime": 0}
    summary = staged_sums.where("vendor_id is not null")
    frames["dim_vendor"] = vendors_seen(summary)
    frames["mart_monthly_zone_revenue"] = zone_revenue(summary, frames["dim_zone"])
    frames["mart_trip_enriched"] = models.mart_trip_enriched
    return summarized_results(frames, summary, {model: by_service.get(service, none) for service, model in STAGED.items()})


# The part of the fact table that holds the trips of a full build; each file added later is a part of its own.
BUILT = "build"


def _file_and_delivery(part: str) -> tuple[str, int]:
    name, _, delivery = part.partition("@")
    return name, int(delivery or 1)


class Warehouse:
    """Materialized models.

    Tables are written as managed Parquet tables of a catalog database placed
    under the shared folder, and downstream models read them back, which cuts
    lineage at every table. Views are session views over their inputs. Every
    build of a session replaces the tables of the one before unless it names
    another ``database``.

    The fact table consists of parts: the full build and one for each file
    delivered later, named ``<file>@<delivery>``. Beside it lies ``trip_sums``, a small summary of every part,
    from which vendors, revenue and checks come without another scan of the trips, and
    ``fact_versions``, the log that names the parts of every version of the fact. Readers go by the log,
    so a part counts once it is written whole.

    With ``key_buckets`` the keyed trips are stored in that many buckets by trip key. That costs
    one shuffle in the build; questions about keys, such as :meth:`duplicate_keys`, then need none.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, location: str | None = None,
                 database: str | None = None, key_buckets: int | None = None, **model_options):
        self.spark = session.prepare(spark)
        self.key_buckets = key_buckets
        self.tables_dir = tables_dir
        self.model_options = model_options
        self.database = database or "trip_warehouse"
        self.location = session.database_dir(spark, self.database, location)
        self.frames: dict[str, DataFrame] = {}
        self.seen: dict[str, dict[str, int]] = {}

    def _save(self, name: str, df: DataFrame, part_column: str | None = None, buckets: int | None = None) -> DataFrame:
        writer = df.write.mode("overwrite").format("parquet")
        if buckets:
            writer = writer.bucketBy(buckets, "trip_id").sortBy("trip_id")
        (writer.partitionBy(part_column) if part_column else writer).saveAsTable(f"{self.database}.{name}")
        return self.spark.table(f"{self.database}.{name}")

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a model as a table, counting its rows on the way, or register it as a view."""
        if MODEL_KINDS[name] == "table":
            buckets = self.key_buckets if name == "int_trips_cleaned" else None
            watched, seen = quality.watch(df.repartition(buckets, "trip_id") if buckets else df)
            self.frames[name] = self._save(name, watched, buckets=buckets)
            self.seen[name] = seen.get
        else:
            view = f"{self.database}__{name}"
            df.createOrReplaceTempView(view)
            self.frames[name] = self.spark.table(view)
        return self.frames[name]

    def build(self) -> "Warehouse":
        """Rebuild every model in full, in dependency order. The fact starts again at version 0."""
        spark = self.spark
        source = trip_models(spark, self.tables_dir, **self.model_options)
        self._store("dim_zone", source.dim_zone)
        self._store("dim_payment_type", source.dim_payment_type)
        self.frames["payment_type_lookup"] = read_payments(spark, self.tables_dir)
        watched = {}
        for service, name in STAGED.items():
            staged = self._store(name, getattr(source, name))
            watched[service] = quality.watch(staged, [c for c in DECLARED_CHECKS if c.model == name])
        unioned = self._store("int_trips_unioned", staging.union_trips(watched["green"][0], watched["yellow"][0]))
        self.seen |= {name: watched[service][1].get for service, name in STAGED.items()}
        keyed = ops.key_trips(unioned)
        if self.model_options.get("deduplicate"):
            keyed = dedup_earliest_dropoff(keyed)
        keyed = self._store("int_trips_cleaned", keyed)
        fact = self._save("fact_trip", ops.fact_trips(keyed).withColumn("part", F.lit(BUILT)), "part")
        self._save("trip_sums", summarize_checked(fact, self.frames, ("part",)), "part")
        self._save("fact_versions", spark.createDataFrame([(0, BUILT)], "version long, part string"))
        self._refresh_marts()
        return self

    def open(self) -> "Warehouse":
        """Go on with the tables that an earlier build left, or build them if there are none."""
        if not self.spark.catalog.tableExists(f"{self.database}.fact_versions"):
            return self.build()
        source = trip_models(self.spark, self.tables_dir, **self.model_options)
        for name in STAGED.values():
            self._store(name, getattr(source, name))
        for name in ("dim_zone", "dim_payment_type", "int_trips_unioned", "int_trips_cleaned"):
            self.frames[name] = self.spark.table(f"{self.database}.{name}")
        self.frames["payment_type_lookup"] = read_payments(self.spark, self.tables_dir)
        self._refresh_marts()
        return self

    def parts(self, version: int | None = None) -> list[str]:
        """The parts that make up a version of the fact, by default the last: of each file the latest delivery."""
        latest: dict[str, int] = {}
        for row in self.spark.table(f"{self.database}.fact_versions").collect():
            if version is None or row.version <= version:
                name, delivery = _file_and_delivery(row.part)
                latest[name] = max(delivery, latest.get(name, 0))
        return [name if name == BUILT else f"{name}@{delivery}" for name, delivery in sorted(latest.items())]

    def fact(self, version: int | None = None) -> DataFrame:
        """The trip fact as of a version, by default the last."""
        return self.spark.table(f"{self.database}.fact_trip").where(F.col("part").isin(self.parts(version))).drop("part")

    def trip_sums(self, version: int | None = None) -> DataFrame:
        """The summary of :meth:`fact`."""
        return self.spark.table(f"{self.database}.trip_sums").where(F.col("part").isin(self.parts(version)))

    def _refresh_marts(self) -> None:
        """Renew what depends on the fact: the vendors seen and the reporting views."""
        self.frames["fact_trip"] = self.fact()
        sums = self.trip_sums()
        vendors = self._store("dim_vendor", vendors_seen(sums))
        self._store("mart_trip_enriched", ops.enrich_trips(
            self.frames["fact_trip"], self.frames["dim_zone"], self.frames["dim_payment_type"], vendors))
        self._store("mart_monthly_zone_revenue", zone_revenue(sums, self.frames["dim_zone"]))

    def add_files(self, trips: DataFrame, service: str = "yellow", parts: list[str] | None = None) -> "Warehouse":
        """Add raw trips of further files to the fact and renew the marts.

        ``source_file`` names each trip's file, followed by ``@`` and the delivery's number if it is not the
        first. Every new part makes a version of the fact, in the order of the names; the latest
        delivery of a file replaces the earlier ones. Parts added before are
        skipped, so they may come in any order and a run may be repeated. Only
        the new trips and the summaries are read. ``parts`` lists what has arrived, where
        that is known; a part without a trip counts too. The next full build
        starts from the trip tables again.
        """
        if self.model_options.get("deduplicate"):
            raise ValueError("a warehouse that keeps one trip of each group must be built anew with the further files")
        session.prepare(self.spark)  # an overwrite replaces only the partitions it writes
        if parts is None:
            parts = [row.source_file for row in trips.select("source_file").distinct().collect()]
        log = self.spark.table(f"{self.database}.fact_versions").collect()
        known = {_file_and_delivery(row.part) for row in log}
        new = sorted(part for part in parts if _file_and_delivery(part) not in known)
        if not new:
            return self
        origin = ("source_file",)
        staged = staging.stage_trips(trips.where(F.col("source_file").isin(new)), service, origin)
        keyed = ops.key_trips(staging.align_trips(staged, service, origin), origin)
        fact = ops.fact_trips(keyed, enforce=False)
        enforce_contract(fact.drop(*origin), "fact_trip", FACT_TRIP_CONTRACT)
        self._add("fact_trip", fact.withColumn("part", self._part_name(F.col("source_file"))))
        added = self.spark.table(f"{self.database}.fact_trip").where(F.col("part").isin([self._named(part) for part in new]))
        self._add("trip_sums", summarize_checked(added, self.frames, ("part",)))
        first = max(row.version for row in log) + 1
        versions = [(first + i, self._named(part)) for i, part in enumerate(new)]
        self.spark.createDataFrame(versions, "version long, part string").coalesce(1).write.insertInto(f"{self.database}.fact_versions")
        self._refresh_marts()
        return self

    @staticmethod
    def _named(part: str) -> str:
        return "{}@{}".format(*_file_and_delivery(part))

    @staticmethod
    def _part_name(file: Column) -> Column:
        return F.when(F.contains(file, F.lit("@")), file).otherwise(F.concat(file, F.lit("@1")))

    def _add(self, name: str, df: DataFrame) -> None:
        table = f"{self.database}.{name}"
        df.select(self.spark.table(table).columns).write.insertInto(table, overwrite=True)

    def add_lines(self, lines: DataFrame, service: str = "yellow") -> "Warehouse":
        """Add raw files that arrived as text; see :func:`~tripframe.sources.csv_lines.read_trip_lines`.

        A column ``delivery`` numbers the times a file was sent. Each delivery is taken
        whole or refused. Those refused change nothing; they are listed with the reason
        in the table ``refused_files``. Of the others, only those that
        were not added before are read.
        """
        if "delivery" in lines.columns:
            lines = lines.withColumn("filename", F.concat_ws("@", "filename", "delivery"))
        refused = self._save("refused_files", refused_files(lines, service))
        sound = lines.select("filename").distinct().join(F.broadcast(refused), "filename", "left_anti")
        parts = [row.filename for row in sound.collect()]
        return self.add_files(read_trip_lines(lines, service, refused=refused), service, parts)

    def duplicate_keys(self) -> DataFrame:
        """Trip keys that two or more trips of the last build share."""
        return duplicate_trip_keys(self.frames["int_trips_cleaned"])

    def model_sizes(self) -> DataFrame:
        """One row per model with its kind and row count, without reading the trips."""
        trips = self.trip_sums().agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips")).first().trips
        sizes = {name: seen["rows"] for name, seen in self.seen.items()} | {"fact_trip": trips}
        if lookups_are_unique(self.frames):
            sizes["mart_trip_enriched"] = trips
        rows = [(name, kind, sizes[name] if name in sizes else self.frames[name].count()) for name, kind in MODEL_KINDS.items()]
        return self.spark.createDataFrame(rows, "model string, kind string, rows long")

    def check_results(self) -> DataFrame:
        """All declared checks over the stored models; failures are reported, not raised."""
        staged = {name: self.seen[name] for name in STAGED.values() if name in self.seen}
        return summarized_results(self.frames, self.trip_sums(), staged)


def not_null_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every column the models declare not null."""
    return not_null_checks(model_frames(trip_models(spark, tables_dir)))


def unique_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values in the columns the models declare unique."""
    return unique_checks(model_frames(trip_models(spark, tables_dir)))


def accepted_values_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the declared lists, with their row counts."""
    return accepted_values_checks(model_frames(trip_models(spark, tables_dir)))


def relationship_checks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys without a row in their dimension."""
    return relationship_checks(model_frames(trip_models(spark, tables_dir)))


def revenue_grain_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone, month and service combinations held by more than one mart row."""
    mart = trip_models(spark, tables_dir).mart_monthly_zone_revenue
    return quality.duplicate_combinations(mart, ["pickup_zone", "revenue_month", "service_type"])


def published_dir(spark: SparkSession) -> str:
    """Where checked models are published, one folder of versions per model."""
    return f"{session.shared_dir(spark)}/tripframe/published"


def contract_checked_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the fact and the enriched trips if their columns keep the contracts; return the differences."""
    models = trip_models(spark, tables_dir, enforce_contracts=False)
    return publish_checked(spark, {name: getattr(models, name) for name in CONTRACTS}, published_dir(spark))


def quality_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 38 declared checks over the models, one row per check."""
    return check_in_one_pass(trip_models(spark, tables_dir))


def warehouse_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every model, run the checks, and report each model's row count."""
    warehouse = Warehouse(spark, tables_dir).build()
    warehouse.check_results().write.mode("overwrite").parquet(f"{warehouse.location}/check_results")
    return warehouse.model_sizes().select("model", F.col("rows").alias("row_count"))


def layer_materialization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's storage kind (table or view) and row count after a build."""
    return Warehouse(spark, tables_dir).build().model_sizes()


def warehouse_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the raw files that arrived as text to a built warehouse; return the monthly zone revenue.

    Files that cannot be loaded are listed with the reason in the
    warehouse's table ``refused_files``.
    """
    warehouse = Warehouse(spark, tables_dir).build()
    return warehouse.add_lines(read_table(spark, tables_dir, "trip_file_lines")).frames["mart_monthly_zone_revenue"]


def warehouse_redelivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the trips of files that were sent again in a built warehouse; return the monthly zone revenue.

    First and later deliveries are added together, and the latest sound one of each file counts.
    """
    warehouse = Warehouse(spark, tables_dir).build()
    first = read_table(spark, tables_dir, "trip_file_lines").withColumn("delivery", F.lit(1).cast("long"))
    again = read_table(spark, tables_dir, "redelivered_file_lines")
    return warehouse.add_lines(first.unionByName(again)).frames["mart_monthly_zone_revenue"]


def release_history(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """What each arriving file did to the trip fact: ``filename``, whether it was ``published``
    as a version, the ``current_version`` afterwards and that version's ``trips`` and ``revenue``.

    ``files`` has one row per ``filename``; files arrive in the order of their
    names. The first row, without a name, is version 0.
    """
    versions = warehouse.spark.table(f"{warehouse.database}.fact_versions")
    per_part = (warehouse.spark.table(f"{warehouse.database}.trip_sums").groupBy("part")
                .agg(F.sum("trips").alias("added"), F.sum("total_amount").alias("gained")))
    steps = versions.join(per_part, "part", "left").withColumn("filename", F.when(F.col("part") != BUILT, F.substring_index("part", "@", 1)))
    arrived = files.select("filename").distinct().unionByName(files.sparkSession.createDataFrame([(None,)], "filename string"))
    same = arrived["filename"].eqNullSafe(steps["filename"])
    told = arrived.join(F.broadcast(steps), same, "left").select(arrived["filename"], "version", "added", "gained")
    so_far = Window.orderBy(F.col("filename").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return told.select(
        "filename", F.col("version").isNotNull().alias("published"), F.max("version").over(so_far).alias("current_version"),
        F.coalesce(F.sum("added").over(so_far), F.lit(0)).alias("trips"), F.sum("gained").over(so_far).cast("decimal(38,9)").alias("revenue"))


def warehouse_releases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the trip fact anew for each raw file that arrived as text; return what each file did.

    Each table folder has a warehouse of its own, which later runs go on with.
    """
    warehouse = Warehouse(spark, tables_dir, database=f"trip_releases_{zlib.crc32(tables_dir.encode()):08x}").open()
    lines = read_table(spark, tables_dir, "trip_file_lines")
    return release_history(warehouse.add_lines(lines), lines)
