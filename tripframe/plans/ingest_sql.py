"""Reference SQL (DuckDB dialect) for the ingestion jobs."""

_LATEST_LANDING = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY filename ORDER BY landed_at DESC) rn
               FROM landing_files) WHERE rn = 1"""

_EXPECTED = """
SELECT s.service, y.file_year, m.file_month,
       printf('%s_tripdata_%04d-%02d.csv.gz', s.service, y.file_year, m.file_month) AS filename
FROM (VALUES ('green'), ('yellow')) s(service),
     (VALUES (2019), (2020)) y(file_year),
     range(1, 13) m(file_month)"""


def _manifest(expected: str) -> str:
    return f"""
SELECT e.service, CAST(e.file_year AS BIGINT) AS file_year, CAST(e.file_month AS BIGINT) AS file_month,
       e.filename,
       CASE WHEN l.filename IS NULL THEN 'missing'
            WHEN coalesce(l.compressed_bytes, 0) = 0 THEN 'empty'
            WHEN l.magic IS NULL OR lower(l.magic) <> '1f8b' THEN 'not_gzip'
            ELSE 'ok' END AS state,
       l.compressed_bytes, l.local_path
FROM ({expected}) e LEFT JOIN ({_LATEST_LANDING}) l ON e.filename = l.filename"""


LANDING_MANIFEST_SQL = _manifest(_EXPECTED)

MONTH_RANGE_SCAN_SQL = """
SELECT * REPLACE (tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime,
                  tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime)
FROM yellow_tripdata
WHERE source_file IN ('yellow_tripdata_2019-11.csv.gz', 'yellow_tripdata_2019-12.csv.gz',
                      'yellow_tripdata_2020-01.csv.gz', 'yellow_tripdata_2020-02.csv.gz')"""

_RAW_YELLOW = """
SELECT * REPLACE (tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime,
                  tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime)
FROM yellow_tripdata"""

LINEAGE_COLUMNS_SQL = f"""
SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 1) AS BIGINT) AS source_year,
       CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS BIGINT) AS source_month
FROM ({_RAW_YELLOW}) t"""

JANUARY_CLEAN_SQL = f"""
SELECT * FROM ({_RAW_YELLOW}) t
WHERE passenger_count > 0 AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2019-02-01'"""

YEAR_CLEAN_SQL = f"""
SELECT * FROM ({_RAW_YELLOW}) t
WHERE passenger_count > 0 AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2020-01-01'"""

CLEANING_AUDIT_SQL = f"""
SELECT f.filename, coalesce(c.rows_before, 0) AS rows_before, coalesce(c.rows_after, 0) AS rows_after,
       coalesce(c.rows_before, 0) - coalesce(c.rows_after, 0) AS rows_removed
FROM (SELECT DISTINCT filename FROM landing_files WHERE service = 'yellow' AND file_year = 2019) f
LEFT JOIN (SELECT source_file, count(*) AS rows_before,
                  count(*) FILTER (WHERE passenger_count > 0
                      AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
                      AND tpep_pickup_datetime < TIMESTAMP '2020-01-01') AS rows_after
           FROM ({_RAW_YELLOW}) t GROUP BY source_file) c ON f.filename = c.source_file"""

REQUIRED_COLUMNS_CHECK_SQL = f"""
SELECT filename, missing_columns FROM (
  SELECT filename,
         list_sort(list_filter(
           CASE WHEN service = 'green'
                THEN ['lpep_dropoff_datetime', 'lpep_pickup_datetime', 'passenger_count']
                ELSE ['passenger_count', 'tpep_dropoff_datetime', 'tpep_pickup_datetime'] END,
           lambda x: NOT list_contains(list_transform(string_split(header_line, ','),
                                                 lambda h: lower(trim(h))), x))) AS missing_columns
  FROM ({_LATEST_LANDING}) l WHERE header_line IS NOT NULL) t
WHERE len(missing_columns) > 0"""

OUTPUT_ASSERTIONS_SQL = f"""
SELECT count(*) AS row_count,
       count(*) FILTER (WHERE NOT coalesce(passenger_count > 0
            AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
            AND tpep_pickup_datetime < TIMESTAMP '2020-01-01', false)) AS violating_rows,
       count(*) > 0 AND count(*) FILTER (WHERE NOT coalesce(passenger_count > 0
            AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
            AND tpep_pickup_datetime < TIMESTAMP '2020-01-01', false)) = 0 AS passed
FROM ({YEAR_CLEAN_SQL}) t"""

_GREEN_2020 = """
SELECT 'green' AS service, 2020 AS file_year, m.file_month,
       printf('green_tripdata_2020-%02d.csv.gz', m.file_month) AS filename
FROM range(1, 13) m(file_month)"""

BATCH_COMPLETENESS_SQL = f"""
SELECT m.file_month, m.state AS file_state, coalesce(c.rows_after, 0) AS rows_after,
       m.state = 'ok' AND coalesce(c.rows_after, 0) > 0 AS complete
FROM ({_manifest(_GREEN_2020)}) m
LEFT JOIN (SELECT source_file, count(*) FILTER (WHERE passenger_count > 0
                      AND (lpep_pickup_datetime AT TIME ZONE 'UTC') >= TIMESTAMP '2020-01-01'
                      AND (lpep_pickup_datetime AT TIME ZONE 'UTC') < TIMESTAMP '2021-01-01')
                  AS rows_after
           FROM green_tripdata GROUP BY source_file) c ON m.filename = c.source_file"""

SEED_LOOKUP_SCAN_SQL = """
SELECT 'zones' AS lookup, CAST(LocationID AS BIGINT) AS code, Zone AS name,
       Borough AS group_name, service_zone FROM taxi_zones
UNION ALL
SELECT 'payments', CAST(payment_type AS BIGINT), description, NULL, NULL FROM payment_types"""

ZONE_YEAR_CHANGE_SQL = f"""
WITH trips AS (
  SELECT source_file, PULocationID, total_amount FROM green_tripdata
  UNION ALL SELECT source_file, PULocationID, total_amount FROM yellow_tripdata),
landed AS (
  SELECT *, count(*) OVER (PARTITION BY service, file_month) AS years
  FROM ({LANDING_MANIFEST_SQL}) WHERE state = 'ok'),
counted AS (
  SELECT service AS service_type, PULocationID, file_month, file_year = 2020 AS is_after,
         CASE WHEN NOT isnan(total_amount) THEN CAST(total_amount AS DECIMAL(38, 9)) END AS amount
  FROM trips JOIN landed ON source_file = filename AND years = 2)
SELECT service_type, PULocationID, file_month,
       count(*) FILTER (NOT is_after) AS trips_before, count(*) FILTER (is_after) AS trips_after,
       sum(amount) FILTER (NOT is_after) AS revenue_before, sum(amount) FILTER (is_after) AS revenue_after,
       count(*) FILTER (is_after) / nullif(count(*) FILTER (NOT is_after), 0) - 1 AS trips_change
FROM counted GROUP BY ALL"""
