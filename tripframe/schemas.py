"""Column names, types and declared model contracts."""

from __future__ import annotations

import re

from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)
LONG = T.LongType()
STRING = T.StringType()
TIMESTAMP = T.TimestampType()
DOUBLE = T.DoubleType()
DATE = T.DateType()

SERVICES = ("green", "yellow")

# Pickup and dropoff column names per service in the raw files.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}

# Raw yellow columns in file order, with their types.
YELLOW_RAW = T.StructType([
    T.StructField("VendorID", LONG),
    T.StructField("tpep_pickup_datetime", TIMESTAMP),
    T.StructField("tpep_dropoff_datetime", TIMESTAMP),
    T.StructField("passenger_count", LONG),
    T.StructField("trip_distance", DOUBLE),
    T.StructField("RatecodeID", LONG),
    T.StructField("store_and_fwd_flag", STRING),
    T.StructField("PULocationID", LONG),
    T.StructField("DOLocationID", LONG),
    T.StructField("payment_type", LONG),
    T.StructField("fare_amount", DOUBLE),
    T.StructField("extra", DOUBLE),
    T.StructField("mta_tax", DOUBLE),
    T.StructField("tip_amount", DOUBLE),
    T.StructField("tolls_amount", DOUBLE),
    T.StructField("improvement_surcharge", DOUBLE),
    T.StructField("total_amount", DOUBLE),
    T.StructField("congestion_surcharge", DOUBLE),
    T.StructField("source_file", STRING),
])

# Raw green columns in file order, with their types.
GREEN_RAW = T.StructType([
    T.StructField("VendorID", LONG),
    T.StructField("lpep_pickup_datetime", TIMESTAMP),
    T.StructField("lpep_dropoff_datetime", TIMESTAMP),
    T.StructField("store_and_fwd_flag", STRING),
    T.StructField("RatecodeID", LONG),
    T.StructField("PULocationID", LONG),
    T.StructField("DOLocationID", LONG),
    T.StructField("passenger_count", LONG),
    T.StructField("trip_distance", DOUBLE),
    T.StructField("fare_amount", DOUBLE),
    T.StructField("extra", DOUBLE),
    T.StructField("mta_tax", DOUBLE),
    T.StructField("tip_amount", DOUBLE),
    T.StructField("tolls_amount", DOUBLE),
    T.StructField("ehail_fee", DOUBLE),
    T.StructField("improvement_surcharge", DOUBLE),
    T.StructField("total_amount", DOUBLE),
    T.StructField("payment_type", LONG),
    T.StructField("trip_type", LONG),
    T.StructField("congestion_surcharge", DOUBLE),
    T.StructField("source_file", STRING),
])

RAW_SCHEMA = {"yellow": YELLOW_RAW, "green": GREEN_RAW}

ZONES_RAW = T.StructType([
    T.StructField("LocationID", LONG),
    T.StructField("Borough", STRING),
    T.StructField("Zone", STRING),
    T.StructField("service_zone", STRING),
])

PAYMENTS_RAW = T.StructType([
    T.StructField("payment_type", LONG),
    T.StructField("description", STRING),
])

# Raw name -> staged name for the columns that are renamed.
STAGED_NAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
}

# Money and distance columns: doubles in the raw files, decimal(38,9) staged.
MEASURE_COLUMNS = (
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge",
    "congestion_surcharge", "total_amount",
)

# Staged column order; green adds trip_type and ehail_fee at the end.
STAGED_COLUMNS = (
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge",
    "congestion_surcharge", "total_amount", "payment_type",
)
GREEN_ONLY_COLUMNS = ("trip_type", "ehail_fee")


_SIMPLE_TYPES = {
    "bigint": LONG, "string": STRING, "timestamp": TIMESTAMP, "double": DOUBLE,
    "date": DATE, "boolean": T.BooleanType(),
}


def _type(name: str) -> T.DataType:
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    if name.startswith("array<"):
        return T.ArrayType(_type(name[len("array<"):-1]))
    return _SIMPLE_TYPES[name]


def struct(spec: str) -> T.StructType:
    """A schema from ``name type, ...`` text, without needing a session."""
    pairs = re.findall(r"(\w+) (decimal\(\d+,\d+\)|array<\w+>|\w+)", spec)
    return T.StructType([T.StructField(n, _type(t)) for n, t in pairs])


# Measures in the order the marts list them.
_MEASURES_DDL = (
    "passenger_count bigint, trip_distance decimal(38,9), fare_amount decimal(38,9), "
    "extra decimal(38,9), mta_tax decimal(38,9), tip_amount decimal(38,9), "
    "tolls_amount decimal(38,9), ehail_fee decimal(38,9), "
    "improvement_surcharge decimal(38,9), congestion_surcharge decimal(38,9), "
    "total_amount decimal(38,9)"
)

KEYED_SCHEMA = struct(
    "trip_id string, vendor_id bigint, payment_type_id bigint, "
    "pickup_location_id bigint, dropoff_location_id bigint, rate_code_id bigint, "
    "service_type string, store_and_fwd_flag string, trip_type bigint, "
    "pickup_datetime timestamp, dropoff_datetime timestamp, " + _MEASURES_DDL)

# Declared contract of the trip fact.
FACT_TRIP_CONTRACT = struct(
    "trip_id string, vendor_id bigint, payment_type_id bigint, "
    "pickup_location_id bigint, dropoff_location_id bigint, rate_code_id bigint, "
    "service_type string, store_and_fwd_flag string, trip_type bigint, "
    "pickup_datetime timestamp, dropoff_datetime timestamp, "
    "trip_duration_minutes bigint, " + _MEASURES_DDL)

# Declared contract of the enriched trip mart.
TRIP_ENRICHED_CONTRACT = struct(
    "trip_id string, vendor_id bigint, vendor_name string, service_type string, "
    "trip_type bigint, rate_code_id bigint, pickup_location_id bigint, "
    "pickup_borough string, pickup_zone string, pickup_service_zone string, "
    "dropoff_location_id bigint, dropoff_borough string, dropoff_zone string, "
    "dropoff_service_zone string, payment_type_id bigint, "
    "payment_type_description string, pickup_datetime timestamp, "
    "dropoff_datetime timestamp, trip_duration_minutes bigint, " + _MEASURES_DDL)
