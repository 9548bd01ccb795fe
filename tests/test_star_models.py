import pytest

from tripframe.plans import star, star_sql
from tests.compare import assert_same_bag, duck

CASES = [
    (star.stg_yellow_trips_job, star_sql.STG_YELLOW_TRIPS_SQL),
    (star.stg_green_trips_job, star_sql.STG_GREEN_TRIPS_SQL),
    (star.dev_window_staging_job, star_sql.DEV_WINDOW_STAGING_SQL),
    (star.trips_unioned_job, star_sql.TRIPS_UNIONED_SQL),
    (star.trips_keyed_job, star_sql.TRIPS_KEYED_SQL),
    (star.fact_trips_job, star_sql.FACT_TRIPS_SQL),
    (star.dim_zone_job, star_sql.DIM_ZONE_SQL),
    (star.dim_payment_type_job, star_sql.DIM_PAYMENT_TYPE_SQL),
    (star.dim_vendor_job, star_sql.DIM_VENDOR_SQL),
    (star.trip_enriched_job, star_sql.TRIP_ENRICHED_SQL),
    (star.monthly_zone_revenue_job, star_sql.MONTHLY_ZONE_REVENUE_SQL),
    (star.monthly_location_revenue_job, star_sql.MONTHLY_LOCATION_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_matches_reference_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)
