import math
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripframe.operators import forecast, graph, sketches
from tripframe.plans.star import trip_models


@pytest.fixture(scope="module")
def fact(spark, tables):
    return trip_models(spark, tables).fact_trip.checkpoint()


def test_approx_distinct_within_five_percent(spark, tables):
    keyed = trip_models(spark, tables).int_trips_cleaned
    exact = {(r[0], r[1]): r[2] for r in keyed.groupBy(
        F.trunc(F.to_date("pickup_datetime"), "month"), "service_type").agg(
        F.count_distinct("trip_id")).collect()}
    for r in sketches.approx_distinct_trip_keys(keyed).collect():
        assert abs(r.distinct_trips_estimate - exact[(r.revenue_month, r.service_type)]) \
            <= 0.05 * exact[(r.revenue_month, r.service_type)]


def test_approx_quantiles_rank_error(spark, fact):
    got = {(r.revenue_month, r.service_type): r for r in sketches.approx_total_quantiles(fact).collect()}
    groups = defaultdict(list)
    for r in fact.where(F.col("total_amount").isNotNull()).select(
            F.trunc(F.to_date("pickup_datetime"), "month").alias("m"), "service_type",
            F.col("total_amount").cast("double").alias("t")).collect():
        groups[(r.m, r.service_type)].append(r.t)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "median_total"), (0.9, "p90_total")):
            v = getattr(got[key], name)
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _links(fact):
    return [(r.src, r.dst, r.weight) for r in graph.trip_links(fact).collect()]


def test_flow_rank_on_small_graph_with_dangling_node(spark):
    # Small trips made up for the test: 3 -> 1 only; 2 has no out-links.
    rows = [(1, 2), (1, 2), (1, 3), (3, 1), (2, None), (None, 1)]
    fact = spark.createDataFrame(rows, "pickup_location_id long, dropoff_location_id long")
    got = {r.location_id: r.rank for r in graph.zone_flow_rank(fact).collect()}
    assert set(got) == {1, 2, 3}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert got[2] > got[3]


def test_hop_distance_matches_bfs(spark, fact):
    adjacency = defaultdict(set)
    for a, b, _ in _links(fact):
        adjacency[a].add(b)
    start = 142 if 142 in adjacency else sorted(adjacency)[0]
    want = {start: 0}
    queue = deque([start])
    while queue:
        v = queue.popleft()
        for u in adjacency[v]:
            if u not in want:
                want[u] = want[v] + 1
                queue.append(u)
    got = {r.location_id: r.hops for r in graph.zone_hop_distance(fact, start).collect()}
    assert got == want


def test_flow_rank_that_does_not_settle_is_an_error(spark):
    fact = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "pickup_location_id long, dropoff_location_id long")
    with pytest.raises(RuntimeError, match="not settled"):
        graph.zone_flow_rank(fact, max_iterations=2)


def test_forecast_weighs_all_landed_months(spark):
    # Monthly counts made up for the test; the yellow file of 2020-11 never landed.
    counts = spark.sql("""select * from values (1, 'yellow', date'2020-12-01', 10), (1, 'yellow', date'2020-10-01', 20),
        (2, 'yellow', date'2019-01-01', 99), (3, 'green', date'2020-12-01', 7), (3, 'green', date'2088-01-01', 7)
        as t(pickup_location_id, service_type, month, trips)""")
    landed = spark.sql("""select * from values ('yellow', date'2020-12-01'), ('yellow', date'2020-10-01'),
        ('yellow', date'2019-01-01'), ('green', date'2020-12-01') as t(service_type, month)""")
    got = {r.pickup_location_id: r for r in forecast.forecast_next_month(counts, landed, "2020-12-01").collect()}
    total = 1 + 0.2 + 0.04
    assert math.isclose(got[1].forecast_trips, (10 + 0.2 * 20) / total) and got[1].last_month_trips == 10
    assert math.isclose(got[2].forecast_trips, 0.04 * 99 / total) and got[3].forecast_trips == 7
