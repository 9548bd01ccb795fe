"""Reference SQL (DuckDB dialect) for the report jobs."""

from tripframe.plans.star_sql import STAR_MODELS_CTE

_E = STAR_MODELS_CTE

TOTAL_TRIPS_SQL = _E + "SELECT count(*) AS total_trips FROM mart_trip_enriched"

DAILY_TRIPS_BY_SERVICE_SQL = _E + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips
FROM mart_trip_enriched GROUP BY 1, 2"""

SERVICE_SPLIT_SQL = _E + """
SELECT service_type, count(*) AS trips,
       count(*) / (SELECT count(*) FROM mart_trip_enriched) AS share
FROM mart_trip_enriched GROUP BY 1"""

TOP_PICKUP_ZONES_SQL = _E + """
SELECT pickup_zone, count(*) AS trips FROM mart_trip_enriched
GROUP BY 1 ORDER BY trips DESC, pickup_zone ASC NULLS FIRST LIMIT 10"""

FILTERED_DAILY_TREND_SQL = _E + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, service_type, count(*) AS trips
FROM mart_trip_enriched
WHERE CAST(pickup_datetime AS DATE) BETWEEN DATE '2019-03-01' AND DATE '2019-05-31'
  AND vendor_id IN (1, 2)
GROUP BY 1, 2"""

MONTHLY_VENDOR_REVENUE_SQL = _E + """
SELECT vendor_id, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type, any_value(vendor_name) AS vendor_name, count(*) AS trips,
       sum(total_amount) AS revenue_total
FROM mart_trip_enriched GROUP BY 1, 2, 3"""

BOROUGH_MONTHLY_REVENUE_SQL = _E + """
SELECT pickup_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
       service_type, count(*) AS trips, sum(total_amount) AS revenue_total
FROM mart_trip_enriched GROUP BY 1, 2, 3"""

ZONE_PAIR_FLOWS_SQL = _E + """
SELECT pickup_location_id, dropoff_location_id, any_value(pickup_zone) AS pickup_zone,
       any_value(dropoff_zone) AS dropoff_zone, count(*) AS trips,
       sum(total_amount) AS revenue_total
FROM mart_trip_enriched GROUP BY 1, 2"""

HOURLY_PICKUPS_BY_ZONE_SQL = _E + """
SELECT pickup_location_id, CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour,
       service_type, count(*) AS trips
FROM mart_trip_enriched WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""

PAYMENT_MIX_BY_MONTH_SQL = _E + """
SELECT revenue_month, service_type, payment_type_id, payment_type_description, trips,
       trips / sum(trips) OVER (PARTITION BY revenue_month, service_type) AS share
FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS revenue_month,
             service_type, payment_type_id,
             any_value(payment_type_description) AS payment_type_description,
             count(*) AS trips
      FROM mart_trip_enriched GROUP BY 1, 2, 3) t"""

DISTINCT_VENDORS_IN_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_tripdata
WHERE CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE)
      BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'"""

VENDOR_TRIP_COUNT_IN_RANGE_SQL = """
SELECT count(*) AS trips FROM yellow_tripdata
WHERE CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE)
      BETWEEN DATE '2019-06-01' AND DATE '2020-12-31' AND VendorID = 1"""

VENDOR_REVENUE_IN_RANGE_SQL = """
SELECT VendorID, count(*) AS trip_count, CAST(sum(total_amount) AS DOUBLE) AS total_revenue
FROM yellow_tripdata
WHERE (tpep_pickup_datetime AT TIME ZONE 'UTC') >= TIMESTAMP '2019-06-01 00:00:00'
  AND (tpep_pickup_datetime AT TIME ZONE 'UTC') < TIMESTAMP '2019-07-01 00:00:00'
  AND VendorID = 2
GROUP BY VendorID"""

_FILE_PARTS = ("CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 1) AS BIGINT)",
               "CAST(regexp_extract(source_file, '(\\d{4})-(\\d{2})', 2) AS BIGINT)")


def _audit(service: str) -> str:
    return f"""
SELECT '{service}' AS service_type, source_file, count(*) AS staged_rows,
       count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor_rows,
       count(*) - count(*) FILTER (WHERE VendorID IS NULL) AS kept_rows
FROM {service}_tripdata GROUP BY source_file"""


STAGING_VENDOR_NULL_AUDIT_SQL = _audit("green") + " UNION ALL " + _audit("yellow")


def _drift(service: str) -> str:
    prefix = "tpep" if service == "yellow" else "lpep"
    return f"""
SELECT '{service}' AS service_type, source_file, file_year, file_month, count(*) AS rows,
       count(*) FILTER (WHERE ts < lo) AS before_rows,
       count(*) FILTER (WHERE ts >= lo AND ts < lo + INTERVAL 1 MONTH) AS inside_rows,
       count(*) FILTER (WHERE ts >= lo + INTERVAL 1 MONTH) AS after_rows,
       count(*) FILTER (WHERE ts IS NULL) AS null_pickup_rows
FROM (SELECT source_file, {_FILE_PARTS[0]} AS file_year, {_FILE_PARTS[1]} AS file_month,
             make_timestamp({_FILE_PARTS[0]}, {_FILE_PARTS[1]}, 1, 0, 0, 0) AS lo,
             ({prefix}_pickup_datetime AT TIME ZONE 'UTC') AS ts
      FROM {service}_tripdata) t
GROUP BY 1, 2, 3, 4"""


FILE_MONTH_DRIFT_SQL = _drift("green") + " UNION ALL " + _drift("yellow")

SHARED_ZONE_NAMES_SQL = """
SELECT Zone AS zone, list_sort(list(DISTINCT CAST(LocationID AS BIGINT))) AS location_ids,
       CAST(count(DISTINCT LocationID) AS BIGINT) AS id_count
FROM taxi_zones WHERE Zone IS NOT NULL GROUP BY Zone HAVING count(DISTINCT LocationID) >= 2"""

DUPLICATE_TRIP_KEYS_SQL = STAR_MODELS_CTE + """
SELECT trip_id, count(*) AS row_count FROM int_trips_cleaned GROUP BY trip_id
HAVING count(*) > 1 ORDER BY row_count DESC, trip_id"""

DEDUP_EARLIEST_DROPOFF_SQL = STAR_MODELS_CTE + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, pickup_location_id, service_type
    ORDER BY dropoff_datetime ASC NULLS LAST, payment_type_id NULLS FIRST,
             dropoff_location_id NULLS FIRST, rate_code_id NULLS FIRST,
             store_and_fwd_flag NULLS FIRST, trip_type NULLS FIRST,
             passenger_count NULLS FIRST, trip_distance NULLS FIRST, fare_amount NULLS FIRST,
             extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
             tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
             improvement_surcharge NULLS FIRST, congestion_surcharge NULLS FIRST,
             total_amount NULLS FIRST, trip_id) AS rn
  FROM int_trips_cleaned) t
WHERE rn = 1"""


_YELLOW_COLUMNS = [
    ("VendorID", "bigint"), ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "bigint"), ("DOLocationID", "bigint"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("source_file", "string"),
]

INFERRED_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS BIGINT) AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"count({name}) AS non_null_count, count(*) AS row_count FROM yellow_tripdata"
    for i, (name, kind) in enumerate(_YELLOW_COLUMNS))

TRIP_TIME_ANOMALIES_SQL = STAR_MODELS_CTE + """
SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips,
       count(*) FILTER (WHERE trip_duration_minutes < 0) AS negative_duration,
       count(*) FILTER (WHERE trip_duration_minutes = 0) AS zero_duration,
       count(*) FILTER (WHERE trip_duration_minutes >= 1440) AS over_one_day,
       count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoff
FROM fact_trip GROUP BY 1, 2"""

ROUTE_TRAVEL_TIMES_SQL = _E + """
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM (SELECT *, CAST(epoch(dropoff_datetime) - epoch(pickup_datetime) AS DOUBLE) AS seconds FROM fact_trip)
WHERE seconds > 0 AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 2"""

PEAK_TRIPS_UNDER_WAY_SQL = _E + """,
trips AS (SELECT service_type, pickup_datetime AS a, dropoff_datetime AS b FROM fact_trip
          WHERE dropoff_datetime > pickup_datetime),
turns AS (SELECT service_type, a AS moment, 1 AS change FROM trips UNION ALL SELECT service_type, b, -1 FROM trips),
levels AS (SELECT service_type, moment, max(change) AS kind,
                  sum(sum(change)) OVER (PARTITION BY service_type ORDER BY moment) AS n
           FROM turns GROUP BY 1, 2)
SELECT service_type, CAST(moment AS DATE) AS pickup_date, CAST(max(n) AS BIGINT) AS peak_trips,
       min_by(moment, (-n, moment)) AS peak_at
FROM levels WHERE kind = 1 GROUP BY 1, 2"""


REVENUE_RESTATEMENTS_SQL = """
WITH landed AS (SELECT filename, max(landed_at) AS landed_at FROM landing_files GROUP BY filename),
trips AS (
    SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup, total_amount, source_file FROM green_tripdata
    UNION ALL SELECT 'yellow', tpep_pickup_datetime, total_amount, source_file FROM yellow_tripdata),
steps AS (
    SELECT service_type, CAST(date_trunc('month', pickup AT TIME ZONE 'UTC') AS DATE) AS revenue_month, landed_at,
           count(*) AS trips_added,
           CAST(sum(CAST(CASE WHEN isfinite(total_amount) THEN total_amount END AS DECIMAL(38,9))) AS DECIMAL(38,9)) AS revenue_added
    FROM trips JOIN landed ON filename = source_file GROUP BY 1, 2, 3)
SELECT service_type, revenue_month, landed_at AT TIME ZONE 'UTC' AS landed_at, trips_added, revenue_added,
       sum(trips_added) OVER w AS trips_known, CAST(sum(revenue_added) OVER w AS DECIMAL(38,9)) AS revenue_known
FROM steps WINDOW w AS (PARTITION BY service_type, revenue_month ORDER BY landed_at)"""

ZONE_HISTORY_SQL = STAR_MODELS_CTE + """
, numbered AS (SELECT *, dense_rank() OVER (ORDER BY delivered_on) AS n FROM (SELECT DISTINCT * FROM zone_deliveries)),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY LocationID, Borough, Zone, service_zone ORDER BY n) AS island FROM numbered),
spans AS (
    SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone, min(delivered_on) AS valid_from, max(n) AS last_n
    FROM islands GROUP BY LocationID, Borough, Zone, service_zone, island),
history AS (
    SELECT s.*, d.delivered_on AS valid_to FROM spans s
    LEFT JOIN (SELECT DISTINCT n, delivered_on FROM numbered) d ON d.n = s.last_n + 1)
SELECT h.location_id, h.borough, h.zone, h.service_zone, h.valid_from, h.valid_to, count(f.trip_id) AS trips,
       CAST(sum(f.total_amount) AS DECIMAL(38,9)) AS revenue
FROM history h LEFT JOIN fact_trip f ON f.pickup_location_id = h.location_id AND CAST(f.pickup_datetime AS DATE) >= h.valid_from
     AND (h.valid_to IS NULL OR CAST(f.pickup_datetime AS DATE) < h.valid_to)
GROUP BY ALL"""
