from collections import defaultdict

import numpy as np
import pytest

from tripframe.operators.profiles import group_by_hours
from tripframe.plans.star import trip_models

SCHEMA = "pickup_datetime timestamp, pickup_location_id long"


def rides(spark, hours):
    """Trips made up for the test: per location the hours of its pickups."""
    rows = [(zone, hour) for zone, own in hours.items() for hour in own]
    table = spark.createDataFrame(rows, "zone long, hour int")
    return table.selectExpr("make_timestamp(2019, 1, 1 + zone % 20, hour, 30, 0) as pickup_datetime", "zone as pickup_location_id")


def check_groups(counts, rows, groups):
    """Every location must be nearest to the profile of its own group's trips."""
    pooled = defaultdict(lambda: np.zeros(24))
    for row in rows:
        pooled[row["group_no"]] += counts[row["location_id"]]
    centres = {number: total / total.sum() for number, total in pooled.items()}
    for row in rows:
        own = counts[row["location_id"]]
        distance = {number: np.linalg.norm(own / own.sum() - centre) for number, centre in centres.items()}
        assert row["trips"] == own.sum() and abs(row["distance"] - distance[row["group_no"]]) < 1e-9
        assert row["distance"] <= min(distance.values()) + 1e-9
    different = len({tuple(own / own.sum()) for own in counts.values()})
    assert set(centres) == set(range(1, min(groups, different) + 1))


@pytest.mark.parametrize("groups", [1, 2, 6, 40])
def test_locations_are_nearest_to_their_own_group(spark, groups):
    rng = np.random.default_rng(groups)
    hours = {zone: (rng.normal(4 + 7 * (zone % 3), 2.5, rng.integers(1, 60)) % 24).astype(int).tolist() for zone in range(30)}
    hours |= {100: [3, 9], 101: [3, 9, 9, 3], 102: [5] * 400}
    rows = group_by_hours(rides(spark, hours), groups).collect()
    assert sorted(row["location_id"] for row in rows) == sorted(hours)
    check_groups({zone: np.bincount(own, minlength=24) for zone, own in hours.items()}, rows, groups)
    home = {row["location_id"]: row["group_no"] for row in rows}
    assert home[100] == home[101]


def test_equal_profiles_and_missing_values(spark):
    rows = group_by_hours(rides(spark, {1: [5, 6], 2: [5, 5, 6, 6], 3: [7]}), 6).collect()
    home = {row["location_id"]: row["group_no"] for row in rows}
    assert home[1] == home[2] != home[3] and {row["distance"] for row in rows} == {0.0}
    missing = spark.createDataFrame([(None, 1), (None, None)], SCHEMA)
    assert group_by_hours(missing).count() == 0
