"""Reference SQL (DuckDB dialect) for the warehouse models.

Each constant states what one model returns, over views named after the
input tables. Tests run them in DuckDB and compare with the Spark jobs.
Times are read as UTC wall-clock values.
"""

from tripframe.functions.columns import NULL_KEY_TOKEN, VENDOR_NAMES

_VENDOR_CASE = "CASE vendor_id " + " ".join(
    f"WHEN {code} THEN '{name}'" for code, name in VENDOR_NAMES.items()) + " END"

_MONEY = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
          "tolls_amount", "improvement_surcharge", "congestion_surcharge",
          "total_amount")


def _money(name: str) -> str:
    return f"CAST(CASE WHEN isfinite({name}) THEN {name} END AS DECIMAL(38,9)) AS {name}"


def _staged(service: str) -> str:
    prefix = "tpep" if service == "yellow" else "lpep"
    cols = [
        "VendorID AS vendor_id", "RatecodeID AS rate_code_id",
        "PULocationID AS pickup_location_id", "DOLocationID AS dropoff_location_id",
        f"({prefix}_pickup_datetime AT TIME ZONE 'UTC') AS pickup_datetime",
        f"({prefix}_dropoff_datetime AT TIME ZONE 'UTC') AS dropoff_datetime",
        "store_and_fwd_flag", "passenger_count",
        *[_money(c) for c in _MONEY], "payment_type",
    ]
    if service == "green":
        cols += ["trip_type", _money("ehail_fee")]
    return f"SELECT {', '.join(cols)} FROM {service}_tripdata"


STG_YELLOW_TRIPS_SQL = _staged("yellow")
STG_GREEN_TRIPS_SQL = _staged("green")

DEV_WINDOW_STAGING_SQL = (
    f"SELECT * FROM ({STG_YELLOW_TRIPS_SQL}) s "
    "WHERE pickup_datetime >= TIMESTAMP '2019-01-01' AND pickup_datetime < TIMESTAMP '2019-02-01'")

_UNION_COLUMNS = (
    "vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime, "
    "dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "congestion_surcharge, total_amount, payment_type")


def _dec(c: str) -> str:
    return f"regexp_replace(CAST({c} AS VARCHAR), '\\.?0+$', '')"


def _ts(c: str) -> str:
    micros = f"(((epoch_us({c}) % 1000000) + 1000000) % 1000000)"
    return (f"(strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN {micros} <> 0 THEN '.' || "
            f"regexp_replace(lpad(CAST({micros} AS VARCHAR), 6, '0'), '0+$', '') ELSE '' END || '+00')")


def _k(text: str) -> str:
    return f"coalesce({text}, '{NULL_KEY_TOKEN}')"


_TRIP_ID = "md5(concat_ws('-', " + ", ".join([
    _k("service_type"), _k("CAST(vendor_id AS VARCHAR)"), _k(_ts("pickup_datetime")),
    _k(_ts("dropoff_datetime")), _k("CAST(pickup_location_id AS VARCHAR)"),
    _k("CAST(dropoff_location_id AS VARCHAR)"), _k("CAST(passenger_count AS VARCHAR)"),
    _k(_dec("trip_distance")), _k(_dec("fare_amount")), _k(_dec("total_amount")),
    _k("CAST(payment_type AS VARCHAR)"),
]) + "))"

_MEASURES = ("passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, "
             "tolls_amount, ehail_fee, improvement_surcharge, congestion_surcharge, total_amount")

# The model chain as common table expressions; queries select from its names.
STAR_MODELS_CTE = f"""
WITH stg_green_tripdata AS ({STG_GREEN_TRIPS_SQL}),
stg_yellow_tripdata AS ({STG_YELLOW_TRIPS_SQL}),
int_trips_unioned AS (
  SELECT {_UNION_COLUMNS}, trip_type, ehail_fee, 'green' AS service_type
  FROM stg_green_tripdata WHERE vendor_id IS NOT NULL
  UNION ALL
  SELECT {_UNION_COLUMNS}, CAST(1 AS BIGINT) AS trip_type,
         CAST(0 AS DECIMAL(38,9)) AS ehail_fee, 'yellow' AS service_type
  FROM stg_yellow_tripdata WHERE vendor_id IS NOT NULL
),
int_trips_cleaned AS (
  SELECT {_TRIP_ID} AS trip_id, vendor_id, coalesce(payment_type, 0) AS payment_type_id,
         pickup_location_id, dropoff_location_id, rate_code_id, service_type,
         store_and_fwd_flag, trip_type, pickup_datetime, dropoff_datetime, {_MEASURES}
  FROM int_trips_unioned
),
fact_trip AS (
  SELECT trip_id, vendor_id, payment_type_id, pickup_location_id, dropoff_location_id,
         rate_code_id, service_type, store_and_fwd_flag, trip_type, pickup_datetime,
         dropoff_datetime,
         CAST((epoch_us(date_trunc('minute', dropoff_datetime))
               - epoch_us(date_trunc('minute', pickup_datetime))) // 60000000 AS BIGINT)
           AS trip_duration_minutes,
         {_MEASURES}
  FROM int_trips_cleaned
),
dim_zone AS (
  SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone,
         service_zone FROM taxi_zones
),
dim_payment_type AS (
  SELECT CAST(payment_type AS BIGINT) AS payment_type_id,
         description AS payment_type_description FROM payment_types
),
dim_vendor AS (
  SELECT DISTINCT vendor_id, {_VENDOR_CASE} AS vendor_name
  FROM int_trips_cleaned
),
mart_trip_enriched AS (
  SELECT f.trip_id, f.vendor_id, v.vendor_name, f.service_type, f.trip_type, f.rate_code_id,
         f.pickup_location_id, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
         pz.service_zone AS pickup_service_zone,
         f.dropoff_location_id, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
         dz.service_zone AS dropoff_service_zone,
         f.payment_type_id, p.payment_type_description, f.pickup_datetime, f.dropoff_datetime,
         f.trip_duration_minutes, f.passenger_count, f.trip_distance, f.fare_amount, f.extra,
         f.mta_tax, f.tip_amount, f.tolls_amount, f.ehail_fee, f.improvement_surcharge,
         f.congestion_surcharge, f.total_amount
  FROM fact_trip f
  LEFT JOIN dim_vendor v ON f.vendor_id = v.vendor_id
  LEFT JOIN dim_zone pz ON f.pickup_location_id = pz.location_id
  LEFT JOIN dim_zone dz ON f.dropoff_location_id = dz.location_id
  LEFT JOIN dim_payment_type p ON f.payment_type_id = p.payment_type_id
),
mart_monthly_zone_revenue AS (
  SELECT pickup_zone, revenue_month, service_type,
         sum(fare_amount) AS revenue_monthly_fare,
         sum(extra) AS revenue_monthly_extra,
         sum(mta_tax) AS revenue_monthly_mta_tax,
         sum(tip_amount) AS revenue_monthly_tip_amount,
         sum(tolls_amount) AS revenue_monthly_tolls_amount,
         sum(ehail_fee) AS revenue_monthly_ehail_fee,
         sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
         sum(total_amount) AS revenue_monthly_total_amount,
         CAST(count(*) AS BIGINT) AS total_monthly_trips,
         CAST(sum(passenger_count) AS DOUBLE) / nullif(count(passenger_count), 0)
           AS avg_monthly_passenger_count,
         CAST(sum(trip_distance) AS DOUBLE) / nullif(count(trip_distance), 0)
           AS avg_monthly_trip_distance
  FROM (SELECT coalesce(pickup_zone, 'Unknown Zone') AS pickup_zone,
               CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
               service_type, passenger_count, trip_distance, fare_amount, extra, mta_tax,
               tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount
        FROM mart_trip_enriched) t
  GROUP BY ALL
)
"""


def _from(model: str) -> str:
    return STAR_MODELS_CTE + f"SELECT * FROM {model}"


TRIPS_UNIONED_SQL = _from("int_trips_unioned")
TRIPS_KEYED_SQL = _from("int_trips_cleaned")
FACT_TRIPS_SQL = _from("fact_trip")
DIM_ZONE_SQL = _from("dim_zone")
DIM_PAYMENT_TYPE_SQL = _from("dim_payment_type")
DIM_VENDOR_SQL = _from("dim_vendor")
TRIP_ENRICHED_SQL = _from("mart_trip_enriched")
MONTHLY_ZONE_REVENUE_SQL = _from("mart_monthly_zone_revenue")

MONTHLY_LOCATION_REVENUE_SQL = STAR_MODELS_CTE + """
SELECT f.pickup_location_id, z.zone AS pickup_zone, z.borough AS pickup_borough,
       f.revenue_month, f.service_type, f.trips, f.revenue_fare, f.revenue_tip_amount,
       f.revenue_total_amount
FROM (SELECT pickup_location_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
             service_type, count(*) AS trips, sum(fare_amount) AS revenue_fare,
             sum(tip_amount) AS revenue_tip_amount, sum(total_amount) AS revenue_total_amount
      FROM fact_trip GROUP BY 1, 2, 3) f
LEFT JOIN dim_zone z ON f.pickup_location_id = z.location_id"""
