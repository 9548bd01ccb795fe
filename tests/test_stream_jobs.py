import pytest

from tests.compare import assert_same_bag, duck
from tripframe.plans import star_sql, streams, streams_sql

CASES = [
    (streams.streaming_trip_ingest_job, streams_sql.STREAMING_TRIP_INGEST_SQL),
    (streams.streaming_hourly_zone_counts_job, streams_sql.STREAMING_HOURLY_ZONE_COUNTS_SQL),
    (streams.streaming_busy_spells_job, streams_sql.STREAMING_BUSY_SPELLS_SQL),
    (streams.streaming_zone_revenue_job, star_sql.MONTHLY_ZONE_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_after_restart_equals_batch(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)
