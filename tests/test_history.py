import datetime as dt

import pytest

from tests.compare import assert_same_bag, duck
from tripframe.operators import history
from tripframe.plans import reports, reports_sql

DAYS = [dt.date(2019, month, 1) for month in (1, 2, 3, 4)]


@pytest.mark.parametrize("job,sql", [
    (reports.revenue_restatements_job, reports_sql.REVENUE_RESTATEMENTS_SQL),
    (reports.zone_history_job, reports_sql.ZONE_HISTORY_SQL)], ids=["restatements", "zones"])
def test_history_matches_reference_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)


def test_zones_that_change_leave_and_return_get_new_rows(spark):
    # Zones made up for the test, one list per delivery.
    deliveries = [[(1, "A", "x", None), (2, "B", "y", "s")], [(1, "A", "x", None), (2, "B", "Y", "s")],
                  [(2, "B", "Y", "s")], [(1, "A", "x", None), (2, "B", "y", "s"), (2, "B", "y", "s")]]
    told = None
    for day, rows in zip(DAYS, deliveries):
        zones = spark.createDataFrame(rows, "location_id long, borough string, zone string, service_zone string")
        told = history.next_zone_history(told, zones, day) if told else history.first_zone_history(zones, day)
    got = sorted((r.location_id, r.zone, r.valid_from, r.valid_to or dt.date.max) for r in told.collect())
    assert got == [(1, "x", DAYS[0], DAYS[2]), (1, "x", DAYS[3], dt.date.max),
                   (2, "Y", DAYS[1], DAYS[3]), (2, "y", DAYS[0], DAYS[1]), (2, "y", DAYS[3], dt.date.max)]
