"""How long trips take and how many are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def route_travel_times(fact: DataFrame) -> DataFrame:
    """Median and 90th percentile of seconds from pickup to dropoff, per direction of a route.

    The exact quantiles come from counts per distinct second, which Spark
    combines before the shuffle: a busy route costs no more than its spread of
    travel times. Trips without both locations or with no time passed are left out.
    """
    seconds = F.unix_seconds("dropoff_datetime") - F.unix_seconds("pickup_datetime")
    routes = ["pickup_location_id", "dropoff_location_id"]
    return (fact.where("pickup_location_id is not null and dropoff_location_id is not null "
                       "and dropoff_datetime > pickup_datetime")
            .select(*routes, seconds.alias("seconds")).groupBy(*routes)
            .agg(F.count(F.lit(1)).alias("trips"), F.percentile("seconds", 0.5).alias("median_seconds"),
                 F.percentile("seconds", 0.9).alias("p90_seconds")))


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """The most trips of a service under way at once on each date, and when that was first reached.

    A trip counts from its pickup until just before its dropoff. Starts and
    ends are first added up per point in time, so a day has at most one row per
    second however many trips there are. Each day is then swept on its own,
    beginning with the trips that earlier days left under way.
    """
    turns = (fact.where("dropoff_datetime > pickup_datetime")
             .select("service_type", F.explode(F.array(
                 F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
                 F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")))).alias("turn"))
             .groupBy("service_type", "turn.at")
             .agg(F.sum("turn.change").alias("change"), F.max("turn.change").alias("kind"))
             .withColumn("pickup_date", F.to_date("at")))
    day = ["service_type", "pickup_date"]
    before = Window.partitionBy("service_type").orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = (turns.groupBy(*day).agg(F.sum("change").alias("change"))
               .select(*day, F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening")))
    so_far = Window.partitionBy(*day).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (turns.withColumn("since_midnight", F.sum("change").over(so_far)).where("kind = 1")
            .groupBy(*day).agg(F.max("since_midnight").alias("most"), F.min_by("at", F.struct(-F.col("since_midnight"), "at")).alias("peak_at"))
            .join(opening, day)
            .select(*day, (F.col("most") + F.col("opening")).alias("peak_trips"), "peak_at"))
