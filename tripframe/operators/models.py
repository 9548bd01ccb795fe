"""Star schema: keyed trips, the trip fact, dimensions, the enriched mart and
the monthly zone revenue mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions import (
    month_start, surrogate_key, trip_duration_minutes, vendor_name,
)
from tripframe.operators.contracts import enforce_contract
from tripframe.operators.joins import bounded_broadcast
from tripframe.schemas import (
    FACT_TRIP_CONTRACT, KEYED_SCHEMA, TRIP_ENRICHED_CONTRACT,
)

# Fields of the trip key, in key order, with their types.
TRIP_KEY_FIELDS = (
    ("service_type", "string"),
    ("vendor_id", "bigint"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("pickup_location_id", "bigint"),
    ("dropoff_location_id", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "decimal"),
    ("fare_amount", "decimal"),
    ("total_amount", "decimal"),
    ("payment_type", "bigint"),
)

MEASURES = (
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge",
    "congestion_surcharge", "total_amount",
)


def key_trips(unioned: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``trip_id`` and replace ``payment_type`` with ``payment_type_id``.

    The key hashes eleven fields, the raw payment type among them, so a null
    payment and payment 0 give different keys. No row is removed: repeated
    trips keep one shared key. Columns beyond the schema go unless ``keep`` names them.
    """
    key = surrogate_key([(F.col(name), kind) for name, kind in TRIP_KEY_FIELDS])
    with_key = unioned.withColumns({
        "trip_id": key,
        "payment_type_id": F.coalesce(F.col("payment_type"), F.lit(0).cast("long")),
    })
    return with_key.select(*KEYED_SCHEMA.names, *keep)


def fact_trips(keyed: DataFrame, enforce: bool = True) -> DataFrame:
    """The trip fact: keys, attributes, measures and ``trip_duration_minutes``.

    With ``enforce`` the columns are checked against the declared contract and
    a mismatch raises before anything is published; without it the fact comes
    as built, with any column that the trips have gained.
    """
    fact = keyed.withColumn(
        "trip_duration_minutes",
        trip_duration_minutes("pickup_datetime", "dropoff_datetime"))
    return enforce_contract(fact, "fact_trip", FACT_TRIP_CONTRACT) if enforce else fact


def dim_zone(zones: DataFrame) -> DataFrame:
    """Zone dimension: the zone lookup with snake-case names, text unchanged."""
    return zones.select(
        F.col("LocationID").cast("long").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def dim_payment_type(payments: DataFrame) -> DataFrame:
    """Payment type dimension from the payment lookup."""
    return payments.select(
        F.col("payment_type").cast("long").alias("payment_type_id"),
        F.col("description").alias("payment_type_description"),
    )


def dim_vendor(keyed: DataFrame) -> DataFrame:
    """Vendors seen in the trips with their names.

    ``distinct`` aggregates map-side first, so only one row per vendor and
    partition crosses the shuffle however skewed the vendors are.
    """
    return (keyed.select("vendor_id").where(F.col("vendor_id").isNotNull()).distinct()
            .select("vendor_id", vendor_name("vendor_id").alias("vendor_name")))


def _zone_role(zones: DataFrame, role: str) -> DataFrame:
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
        F.col("service_zone").alias(f"{role}_service_zone"),
    )


def enrich_trips(fact: DataFrame, zones: DataFrame, payments: DataFrame,
                 vendors: DataFrame | None = None, enforce: bool = True) -> DataFrame:
    """One wide row per fact row with vendor, zone and payment attributes.

    All joins are left joins against size-checked broadcast dimensions, so
    the fact is never shuffled and a busy zone costs nothing extra. When
    ``vendors`` is omitted the vendor name is computed from the id, which
    equals the join with ``dim_vendor`` built from the same trips.
    """
    zones = bounded_broadcast(zones)
    out = fact
    if vendors is None:
        out = out.withColumn("vendor_name", vendor_name("vendor_id"))
    else:
        out = out.join(bounded_broadcast(vendors), "vendor_id", "left")
    out = (out.join(_zone_role(zones, "pickup"), "pickup_location_id", "left")
              .join(_zone_role(zones, "dropoff"), "dropoff_location_id", "left")
              .join(bounded_broadcast(payments), "payment_type_id", "left"))
    out = out.drop("store_and_fwd_flag")
    return enforce_contract(out, "mart_trip_enriched", TRIP_ENRICHED_CONTRACT) if enforce else out


def pickup_zone_trips(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Fact rows with the pickup zone name only.

    The monthly revenue mart needs no other dimension; with unique zone ids
    this equals reading the enriched mart, and it skips three joins.
    """
    pickup = bounded_broadcast(zones).select(
        F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"))
    return fact.join(pickup, "pickup_location_id", "left")


def _money_sum(name: str, alias: str):
    return F.sum(name).cast("decimal(38,9)").alias(alias)


def _mean(name: str):
    return F.try_divide(F.sum(F.col(name).cast("double")), F.count(name).cast("double"))


def monthly_location_revenue(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Monthly revenue and trip volume by pickup location id and service.

    Unlike the zone-name mart, zones that share a name stay apart. The fact
    is aggregated by id first and the names are joined to the aggregated rows.
    """
    keyed = fact.select("pickup_location_id",
                        month_start("pickup_datetime").alias("revenue_month"),
                        "service_type", "total_amount", "fare_amount", "tip_amount")
    totals = keyed.groupBy("pickup_location_id", "revenue_month", "service_type").agg(
        F.count(F.lit(1)).alias("trips"),
        _money_sum("fare_amount", "revenue_fare"),
        _money_sum("tip_amount", "revenue_tip_amount"),
        _money_sum("total_amount", "revenue_total_amount"))
    names = bounded_broadcast(zones).select(
        F.col("location_id").alias("pickup_location_id"), F.col("zone").alias("pickup_zone"),
        F.col("borough").alias("pickup_borough"))
    return totals.join(names, "pickup_location_id", "left").select(
        "pickup_location_id", "pickup_zone", "pickup_borough", "revenue_month", "service_type",
        "trips", "revenue_fare", "revenue_tip_amount", "revenue_total_amount")


def monthly_zone_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue and trip volume by pickup zone name and service.

    ``trips`` carries ``pickup_zone`` (enriched rows, or ``pickup_zone_trips``).
    A null zone name reports as ``Unknown Zone``; it is replaced before
    grouping so a real zone of that name shares the group. Sums are exact
    decimals; averages are double over non-null values.
    """
    keyed = trips.select(
        F.coalesce(F.col("pickup_zone"), F.lit("Unknown Zone")).alias("pickup_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type", *MEASURES)
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        _money_sum("fare_amount", "revenue_monthly_fare"),
        _money_sum("extra", "revenue_monthly_extra"),
        _money_sum("mta_tax", "revenue_monthly_mta_tax"),
        _money_sum("tip_amount", "revenue_monthly_tip_amount"),
        _money_sum("tolls_amount", "revenue_monthly_tolls_amount"),
        _money_sum("ehail_fee", "revenue_monthly_ehail_fee"),
        _money_sum("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
        _money_sum("total_amount", "revenue_monthly_total_amount"),
        F.count(F.lit(1)).alias("total_monthly_trips"),
        _mean("passenger_count").alias("avg_monthly_passenger_count"),
        _mean("trip_distance").alias("avg_monthly_trip_distance"),
    )
