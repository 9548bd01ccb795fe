"""The warehouse grows by files: parts, versions, summaries, and what they save."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripframe import session
from tripframe.operators import models, quality
from tripframe.plans import warehouse
from tripframe.plans.star import TripModels, trip_models
from tripframe.sinks.releases import Releases
from tripframe.sources.csv_lines import read_trip_lines, refused_files
from tripframe.sources.tables import read_table, read_trips


@pytest.fixture(scope="module")
def deliveries(spark, tables):
    first = read_table(spark, tables, "trip_file_lines").withColumn("delivery", F.lit(1).cast("long"))
    return first.unionByName(read_table(spark, tables, "redelivered_file_lines")).cache()


def expected_revenue(spark, tables, monkeypatch, trips):
    """The mart as if the further trips had been among the yellow ones from the start."""
    monkeypatch.setattr("tripframe.plans.star.read_trips", lambda spark, folder, service: (
        read_trips(spark, folder, service).unionByName(trips) if service == "yellow" else read_trips(spark, folder, service)))
    return Counter(spark_rows(TripModels(spark, tables).mart_monthly_zone_revenue))


def test_latest_sound_delivery_counts_in_any_order(spark, tables, deliveries, monkeypatch):
    named = deliveries.withColumn("filename", F.concat_ws("@", "filename", "delivery"))
    refused = {row.filename for row in refused_files(named).collect()}
    latest = {}
    for row in named.select("filename").distinct().collect():
        name, number = row.filename.split("@")
        if row.filename not in refused:
            latest[name] = max(latest.get(name, 0), int(number))
    assert max(latest.values()) > 1 and any(name.endswith("@2") or name.endswith("@3") for name in refused)
    wanted = [f"{name}@{number}" for name, number in latest.items()]
    want = expected_revenue(spark, tables, monkeypatch, read_trip_lines(named.where(F.col("filename").isin(wanted))))
    monkeypatch.undo()

    built = warehouse.Warehouse(spark, tables, database="redelivery_test").build()
    for number in (3, 1, 2, 2):
        built.add_lines(deliveries.where(F.col("delivery") == number))
    assert Counter(spark_rows(built.frames["mart_monthly_zone_revenue"])) == want
    assert Counter(spark_rows(warehouse.warehouse_redelivery_job(spark, tables))) == want
    assert {row.filename for row in spark.table("trip_warehouse.refused_files").collect()} == refused
    fact = built.frames["fact_trip"]
    assert built.model_sizes().where("model = 'fact_trip'").first().rows == fact.count()


def test_a_delivery_without_trips_withdraws_the_file(spark, tables):
    # Lines made up for the test; the second delivery has only a trip of no known vendor.
    header = (1, "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,total_amount")
    rows = [("f_2021-01", 1, *header), ("f_2021-01", 1, 2, "1,2021-01-05 10:00:00,,5.5"),
            ("f_2021-01", 2, *header), ("f_2021-01", 2, 2, ",2021-01-05 10:00:00,,5.5")]
    lines = spark.createDataFrame(rows, "filename string, delivery long, line_no long, line string")
    built = warehouse.Warehouse(spark, tables, database="withdrawal_test").build()
    before = built.fact().count()
    built.add_lines(lines.where("delivery = 1"))
    assert built.fact().count() == before + 1
    built.add_lines(lines)
    assert built.fact().count() == before and built.fact(1).count() == before + 1


def test_every_release_stays_as_it_was(spark, tables):
    rows = sorted(warehouse.warehouse_releases_job(spark, tables).collect(), key=lambda r: r.filename or "")
    again = sorted(warehouse.warehouse_releases_job(spark, tables).collect(), key=lambda r: r.filename or "")
    assert rows == again and rows[0].filename is None and [r.filename for r in rows if not r.published]
    database = next(d.name for d in spark.catalog.listDatabases() if d.name.startswith("trip_releases_"))
    built = warehouse.Warehouse(spark, tables, database=database).open()
    for row in rows:
        got = built.fact(row.current_version).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")).first()
        assert (got.trips, got.revenue) == (row.trips, row.revenue)


def test_checks_from_summaries_equal_checks_of_the_models(spark, tables):
    frames = warehouse.model_frames(trip_models(spark, tables))
    want = Counter(tuple(row) for row in quality.run_checks(frames, warehouse.DECLARED_CHECKS).collect())
    assert Counter(tuple(row) for row in warehouse.quality_suite_job(spark, tables).collect()) == want
    built = warehouse.Warehouse(spark, tables).build()
    assert Counter(tuple(row) for row in built.check_results().collect()) == want
    assert Counter(tuple(row) for row in warehouse.Warehouse(spark, tables).open().check_results().collect()) == want


def test_a_repeated_zone_is_noticed_in_the_enriched_trips(spark, tables, monkeypatch):
    zones = models.dim_zone
    monkeypatch.setattr("tripframe.operators.models.dim_zone", lambda raw: zones(raw.unionByName(raw.where("LocationID = 142"))))
    built = warehouse.Warehouse(spark, tables, database="repeated_zone_test").build()
    sizes = {row.model: row.rows for row in built.model_sizes().collect()}
    assert sizes["mart_trip_enriched"] == built.frames["mart_trip_enriched"].count() > sizes["fact_trip"]
    assert not built.check_results().where("model = 'dim_zone' and test = 'unique'").first().passed


def test_readers_find_the_last_release_that_was_written_whole(spark):
    releases = Releases(spark, session.run_dir(spark, "releases"))
    with pytest.raises(LookupError):
        releases.read()
    assert [releases.publish(spark.range(3)), releases.publish(spark.range(5))] == [0, 1]
    broken = spark.range(7).select(F.raise_error(F.lit("no")).alias("id"))
    with pytest.raises(Exception, match="no"):
        releases.publish(broken)
    assert releases.read().count() == 5 and releases.read(0).count() == 3
    assert releases.publish(spark.range(9)) == 2 and releases.read().count() == 9


def test_counts_checks_and_revenue_need_no_trips(spark, tables):
    built = warehouse.Warehouse(spark, tables, database="no_scan_test").build()
    built.add_lines(read_table(spark, tables, "trip_file_lines"))
    files = built.frames["mart_monthly_zone_revenue"].inputFiles()
    assert files and all("/trip_sums/" in file or "/dim_zone/" in file for file in files)
    sizes, results = built.model_sizes().collect(), built.check_results().collect()
    for table in ("fact_trip", "int_trips_unioned", "int_trips_cleaned"):
        spark.sql(f"DROP TABLE no_scan_test.{table}")  # any scan of the trips would fail from here on
    assert built.model_sizes().collect() == sizes and built.check_results().collect() == results
    assert built.frames["mart_monthly_zone_revenue"].count() > 0


def test_keys_in_buckets_are_compared_without_a_shuffle(spark, tables):
    plain = warehouse.Warehouse(spark, tables, database="plain_keys_test").build().duplicate_keys()
    bucketed = warehouse.Warehouse(spark, tables, database="bucketed_keys_test", key_buckets=4).build().duplicate_keys()
    assert Counter(map(tuple, bucketed.collect())) == Counter(map(tuple, plain.collect())) != Counter()

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "hashpartitioning(trip_id" in plan(plain) and "hashpartitioning(trip_id" not in plan(bucketed)
