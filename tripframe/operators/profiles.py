"""Groups of pickup locations whose passengers ride at the same hours.

A location's profile is the share of its trips in each hour of the day. Trips are
counted per location and hour first, so only the counts are grouped. The
driver keeps one profile per group and nothing per location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe import session

HOURS = range(24)


def hourly_profiles(fact: DataFrame) -> DataFrame:
    """Each pickup location's ``trips``, their number by UTC hour (``counts``) and its ``profile``.

    Trips without a pickup time or location are left out.
    """
    hours = (fact.where("pickup_datetime is not null and pickup_location_id is not null")
             .groupBy(F.col("pickup_location_id").alias("location_id"), F.hour("pickup_datetime").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    in_hour = [F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(0)) for hour in HOURS]
    counted = hours.groupBy("location_id").agg(F.sum("n").alias("trips"), F.array(*in_hour).alias("counts"))
    return counted.withColumn("profile", F.transform("counts", lambda n: n / F.col("trips")))


def _nearest(centres: list[list[float]]) -> Column:
    """The (``distance``, ``group_no``) of the centre nearest to a profile; groups count from 1."""
    def distance(centre: list[float]) -> Column:
        gaps = F.zip_with("profile", F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
        return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda done, gap: done + gap))

    return F.array_min(F.array(*[F.struct(distance(centre).alias("distance"), F.lit(number).cast("long").alias("group_no"))
                                 for number, centre in enumerate(centres, start=1)]))


def _farthest(placed: DataFrame) -> list[float] | None:
    """The profile farthest from its centre, or None if all lie on theirs."""
    most = placed.where("nearest.distance > 0").agg(
        F.max(F.struct("nearest.distance", "trips", "location_id", "profile")).alias("most")).first()["most"]
    return most and list(most["profile"])


def group_by_hours(fact: DataFrame, groups: int = 6) -> DataFrame:
    """Put every pickup location into one of ``groups`` groups with alike profiles.

    A group's profile is that of all its trips taken together. Starting from
    profiles far apart, locations join the nearest group and the groups'
    profiles are taken anew, until no location would change. A group that
    loses all its locations starts again at the profile farthest from its own
    group's. With fewer different profiles than groups, each is a group.

    Returns ``location_id``, ``group_no`` from 1, ``trips`` and ``distance``
    (Euclidean, between the location's profile and its group's).
    """
    session.ensure_checkpoint_dir(fact.sparkSession)
    profiles = hourly_profiles(fact).checkpoint()
    busiest = profiles.agg(F.max(F.struct("trips", "location_id", "profile")).alias("most")).first()["most"]
    centres = [list(busiest["profile"])] if busiest else [[0.0] * len(HOURS)]
    while len(centres) < groups and (far := _farthest(profiles.withColumn("nearest", _nearest(centres)))):
        centres.append(far)

    seen = set()
    while True:
        placed = profiles.withColumn("nearest", _nearest(centres))
        sums = {row["group_no"]: row["counts"] for row in placed.groupBy("nearest.group_no").agg(
            F.array(*[F.sum(F.col("counts")[hour]) for hour in HOURS]).alias("counts")).collect()}
        state = tuple(sorted((number, *counts) for number, counts in sums.items()))
        if state in seen or not sums:
            return placed.select("location_id", "nearest.group_no", "trips", "nearest.distance")
        seen.add(state)
        centres = [[n / sum(sums[number]) for n in sums[number]] if number in sums else centre
                   for number, centre in enumerate(centres, start=1)]
        empty = next((at for at in range(len(centres)) if at + 1 not in sums), None)
        if empty is not None:
            others = [centre for at, centre in enumerate(centres) if at != empty]
            centres[empty] = _farthest(profiles.withColumn("nearest", _nearest(others))) or centres[empty]
