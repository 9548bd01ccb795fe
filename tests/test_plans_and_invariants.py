import re

from pyspark.sql import functions as F

from tripframe import session
from tripframe.plans import reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_every_dimension(spark, tables):
    plan = _plan(star.trip_enriched_job(spark, tables))
    assert len(re.findall(r"BroadcastHashJoin", plan)) == 3
    assert "SortMergeJoin" not in plan and "Exchange hashpartitioning" not in plan


def test_no_python_evaluation_in_models_and_reports(spark, tables):
    for job in (star.monthly_zone_revenue_job, star.trip_enriched_job,
                reports.dedup_earliest_dropoff_job, reports.payment_mix_by_month_job,
                reports.zone_pair_flows_job):
        plan = _plan(job(spark, tables))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_flagship_scan_reads_only_needed_columns(spark, tables):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(star.monthly_zone_revenue_job(spark, tables))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    trip_schemas = [s for s in schemas if "VendorID" in s]
    assert len(trip_schemas) == 2
    for s in trip_schemas:
        assert "store_and_fwd_flag" not in s and "DOLocationID" not in s
        assert "RatecodeID" not in s
    assert "PushedFilters: [IsNotNull(VendorID)]" in plan


def test_report_aggregations_stay_hash_based(spark, tables):
    for job in (reports.payment_mix_by_month_job, reports.zone_pair_flows_job,
                reports.monthly_vendor_revenue_job):
        assert "SortAggregate" not in _plan(job(spark, tables))


def test_row_counts_are_conserved_through_the_models(spark, tables):
    m = star.trip_models(spark, tables)
    staged_known = (m.stg_green_tripdata.where(F.col("vendor_id").isNotNull()).count()
                    + m.stg_yellow_tripdata.where(F.col("vendor_id").isNotNull()).count())
    for model in (m.int_trips_unioned, m.int_trips_cleaned, m.fact_trip, m.mart_trip_enriched):
        assert model.count() == staged_known


def test_revenue_mart_adds_up_to_the_fact(spark, tables):
    m = star.trip_models(spark, tables)
    fact = m.fact_trip.agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("t"),
                           F.sum("fare_amount").alias("f")).first()
    mart = m.mart_monthly_zone_revenue.agg(
        F.sum("total_monthly_trips").alias("n"), F.sum("revenue_monthly_total_amount").alias("t"),
        F.sum("revenue_monthly_fare").alias("f")).first()
    assert (mart.n, mart.t, mart.f) == (fact.n, fact.t, fact.f)


def test_a_task_reads_at_most_32_megabytes(spark, tmp_path):
    session.prepare(spark)
    with open(tmp_path / "trips.txt", "wb") as file:
        file.truncate(320 << 20)
    assert spark.read.text(str(tmp_path / "trips.txt")).rdd.getNumPartitions() >= 10
