import pytest

from tripframe.plans import ingest_sql, reports, reports_sql
from tests.compare import assert_same_bag, duck

CASES = [
    (reports.total_trips_job, reports_sql.TOTAL_TRIPS_SQL),
    (reports.daily_trips_by_service_job, reports_sql.DAILY_TRIPS_BY_SERVICE_SQL),
    (reports.service_split_job, reports_sql.SERVICE_SPLIT_SQL),
    (reports.top_pickup_zones_job, reports_sql.TOP_PICKUP_ZONES_SQL),
    (reports.filtered_daily_trend_job, reports_sql.FILTERED_DAILY_TREND_SQL),
    (reports.monthly_vendor_revenue_job, reports_sql.MONTHLY_VENDOR_REVENUE_SQL),
    (reports.borough_monthly_revenue_job, reports_sql.BOROUGH_MONTHLY_REVENUE_SQL),
    (reports.zone_pair_flows_job, reports_sql.ZONE_PAIR_FLOWS_SQL),
    (reports.hourly_pickups_by_zone_job, reports_sql.HOURLY_PICKUPS_BY_ZONE_SQL),
    (reports.payment_mix_by_month_job, reports_sql.PAYMENT_MIX_BY_MONTH_SQL),
    (reports.distinct_vendors_in_range_job, reports_sql.DISTINCT_VENDORS_IN_RANGE_SQL),
    (reports.vendor_trip_count_in_range_job, reports_sql.VENDOR_TRIP_COUNT_IN_RANGE_SQL),
    (reports.vendor_revenue_in_range_job, reports_sql.VENDOR_REVENUE_IN_RANGE_SQL),
    (reports.staging_vendor_null_audit_job, reports_sql.STAGING_VENDOR_NULL_AUDIT_SQL),
    (reports.file_month_drift_job, reports_sql.FILE_MONTH_DRIFT_SQL),
    (reports.shared_zone_names_job, reports_sql.SHARED_ZONE_NAMES_SQL),
    (reports.duplicate_trip_keys_job, reports_sql.DUPLICATE_TRIP_KEYS_SQL),
    (reports.dedup_earliest_dropoff_job, reports_sql.DEDUP_EARLIEST_DROPOFF_SQL),
    (reports.inferred_profile_job, reports_sql.INFERRED_PROFILE_SQL),
    (reports.trip_time_anomalies_job, reports_sql.TRIP_TIME_ANOMALIES_SQL),
    (reports.route_travel_times_job, reports_sql.ROUTE_TRAVEL_TIMES_SQL),
    (reports.peak_trips_under_way_job, reports_sql.PEAK_TRIPS_UNDER_WAY_SQL),
    (reports.zone_year_change_job, ingest_sql.ZONE_YEAR_CHANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)


def test_preview_rows_are_a_sub_bag(spark, tables):
    from collections import Counter
    from tests.compare import spark_rows
    from tripframe.sources.tables import read_trips
    preview = Counter(spark_rows(reports.preview_rows_job(spark, tables)))
    assert sum(preview.values()) == 10
    full = Counter(spark_rows(read_trips(spark, tables, "yellow")))
    assert not preview - full


def test_inferred_profile(spark, tables):
    rows = reports.inferred_profile_job(spark, tables).orderBy("position").collect()
    con = duck(tables)
    n = con.execute("select count(*) from yellow_tripdata").fetchall()[0][0]
    assert [r.column_name for r in rows][:2] == ["VendorID", "tpep_pickup_datetime"]
    assert {r.row_count for r in rows} == {n}
    for r in rows:
        want = con.execute(f'select count("{r.column_name}") from yellow_tripdata').fetchall()[0][0]
        assert r.non_null_count == want
    assert rows[1].data_type == "timestamp" and rows[0].data_type == "bigint"


def test_dashboard_filter_feeds_every_dashboard_query(spark, tables):
    from pyspark.sql import functions as F
    from tripframe.operators import reports as ops
    from tripframe.plans.star import trip_models
    enriched = trip_models(spark, tables).mart_trip_enriched
    chosen = ops.dashboard_filter(enriched, "2019-03-01", "2019-03-31", (2,))
    total = ops.total_trips(chosen).first().total_trips
    want = enriched.where((F.to_date("pickup_datetime") >= F.lit("2019-03-01").cast("date"))
                          & (F.to_date("pickup_datetime") <= F.lit("2019-03-31").cast("date"))
                          & (F.col("vendor_id") == 2)).count()
    assert total == want > 0
    assert sum(r.trips for r in ops.top_pickup_zones(chosen, k=1000).collect()) == want
    assert abs(sum(r.share for r in ops.service_split(chosen).collect()) - 1.0) < 1e-12
    assert ops.dashboard_filter(enriched).count() == enriched.count()
