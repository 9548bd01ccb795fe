import pytest
from pyspark.sql import functions as F

from tripframe.plans import layouts, layouts_sql
from tests.compare import assert_same_bag, duck

CASES = [
    (layouts.external_trip_view_job, layouts_sql.EXTERNAL_TRIP_VIEW_SQL),
    (layouts.plain_trip_table_job, layouts_sql.PLAIN_TRIP_TABLE_SQL),
    (layouts.date_partitioned_table_job, layouts_sql.DATE_PARTITIONED_TABLE_SQL),
    (layouts.clustered_trip_table_job, layouts_sql.CLUSTERED_TRIP_TABLE_SQL),
    (layouts.table_layout_build_job, layouts_sql.TABLE_LAYOUT_BUILD_SQL),
    (layouts.layout_range_queries_job, layouts_sql.LAYOUT_RANGE_QUERIES_SQL),
    (layouts.partition_sizes_job, layouts_sql.PARTITION_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_layout_matches_reference_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)


def test_range_filters_prune_partitions(spark, tables):
    built = layouts.TripLayouts(spark, tables).build(("partitioned", "plain"))
    question = layouts.range_questions("partitioned", built.read("partitioned"))["vendor1_trips"]
    plan = question._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    footprint = {(r.layout, r.question): r for r in layouts.ask_range_questions(built).collect()}
    assert len(footprint) == 8
    june = footprint[("partitioned", "distinct_vendors")]
    assert june.partitions_read == footprint[("partitioned", "vendor2_revenue")].partitions_read == 30
    total = built.read("partitioned").select("pickup_date").distinct().count()
    assert june.files_read < total
    assert 0 < june.bytes_read < footprint[("partitioned", "vendor1_trips")].bytes_read
    assert footprint[("plain", "vendor1_trips")].partitions_read == 1


def test_record_follows_the_range_that_a_question_asks(spark, tables, monkeypatch):
    built = layouts.TripLayouts(spark, tables).ready(("partitioned",))
    monkeypatch.setattr(layouts, "range_questions", lambda layout, table: {
        "one_day": table.where(layouts._days(layout, "2019-06-03", "2019-06-03")).agg(F.count(F.lit(1)).cast("double").alias("answer"))})
    assert [r.partitions_read for r in layouts.ask_range_questions(built).collect()] == [1]


def test_questions_build_no_table_again_until_raw_files_change(spark, tables):
    def written():
        return {layout: set(first.read(layout).inputFiles()) for layout in layouts.LAYOUTS}

    first = layouts.TripLayouts(spark, tables).build()
    before = written()
    layouts.layout_range_queries_job(spark, tables)
    sizes = layouts.partition_sizes_job(spark, tables)
    assert written() == before
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    assert "PushedAggregation: [COUNT(*)]" in plan
    assert layouts.TripLayouts(spark, tables)._source_state() != layouts.TripLayouts(spark, tables, service="green")._source_state()


def test_clustered_rows_are_ordered_by_vendor_within_each_file(spark, tables):
    built = layouts.TripLayouts(spark, tables).build(("clustered",))
    files = built.read("clustered").select("VendorID", F.col("_metadata.file_path").alias("f"),
                                           F.col("_metadata.row_index").alias("i"))
    for f in [r.f for r in files.select("f").distinct().limit(5).collect()]:
        ids = [r.VendorID for r in files.where(F.col("f") == f).orderBy("i").collect()]
        keys = [(-1 if v is None else v) for v in ids]
        assert keys == sorted(keys)


def test_a_day_in_many_files_stays_in_vendor_order(spark, tables):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        built = layouts.TripLayouts(spark, tables).build(("clustered",))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    rows = built.read("clustered").select("pickup_date", F.coalesce("VendorID", F.lit(-1)).alias("vendor"),
                                          F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i"))
    days = {}
    for row in rows.orderBy("f", "i").collect():
        days.setdefault(row.pickup_date, []).append(row.vendor)
    assert all(vendors == sorted(vendors) for vendors in days.values())


def test_june_questions_read_thirty_days(spark, tables):
    built = layouts.TripLayouts(spark, tables).build(("plain", "partitioned"))
    condition = layouts._times("partitioned", "2019-06-01 00:00:00", "2019-07-01 00:00:00")
    days = {f.split("pickup_date=")[1].split("/")[0] for f in built.read("partitioned").where(condition).inputFiles()}
    assert days and all(day.startswith("2019-06-") for day in days)


def test_external_view_shows_files_added_later(spark):
    from tripframe import session
    from tripframe.sinks.tables import external_view, read_external_view
    folder = session.run_dir(spark, "external")
    spark.range(5).write.parquet(folder)
    external_view(spark, "external_test_view", folder)
    assert read_external_view(spark, "external_test_view").count() == 5
    spark.range(7).write.mode("append").parquet(folder)
    assert read_external_view(spark, "external_test_view").count() == 12
    assert read_external_view(spark, "external_test_view").count() == 12


def test_green_trips_get_the_same_layouts(spark, tables):
    from pyspark.sql import functions as F
    built = layouts.TripLayouts(spark, tables, service="green").build(("plain", "partitioned"))
    plain, part = built.read("plain"), built.read("partitioned")
    assert built.table("partitioned").endswith("green_tripdata_partitioned")
    assert plain.count() == part.count() > 0
    dated = part.where(F.col("pickup_date") != F.to_date("lpep_pickup_datetime")).count()
    assert dated == 0
