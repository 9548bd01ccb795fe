"""Reference SQL (DuckDB dialect) for the table layout jobs."""

_RAW = """SELECT * REPLACE (tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime,
                  tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime)
FROM yellow_tripdata"""

EXTERNAL_TRIP_VIEW_SQL = _RAW
PLAIN_TRIP_TABLE_SQL = _RAW
DATE_PARTITIONED_TABLE_SQL = f"SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({_RAW}) t"
CLUSTERED_TRIP_TABLE_SQL = DATE_PARTITIONED_TABLE_SQL

TABLE_LAYOUT_BUILD_SQL = f"""
SELECT 'plain' AS layout, count(*) AS row_count, CAST(1 AS BIGINT) AS partition_count FROM yellow_tripdata
UNION ALL
SELECT layout, count(*), count(DISTINCT coalesce(CAST(pickup_date AS VARCHAR), '__NULL__'))
FROM ({DATE_PARTITIONED_TABLE_SQL}) t, (VALUES ('partitioned'), ('clustered')) l(layout)
GROUP BY layout"""

_ANSWERS = f"""
SELECT 'distinct_vendors' AS question,
       CAST(count(DISTINCT coalesce(CAST(VendorID AS VARCHAR), 'null')) AS DOUBLE) AS answer
FROM ({_RAW}) t
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
UNION ALL
SELECT 'vendor1_trips', CAST(count(*) AS DOUBLE) FROM ({_RAW}) t
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
  AND VendorID = 1
UNION ALL
SELECT 'vendor2_trips', CAST(count(*) AS DOUBLE) FROM ({_RAW}) t
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-06-01' AND tpep_pickup_datetime < TIMESTAMP '2019-07-01'
  AND VendorID = 2
UNION ALL
SELECT 'vendor2_revenue', CAST(sum(total_amount) AS DOUBLE) FROM ({_RAW}) t
WHERE tpep_pickup_datetime >= TIMESTAMP '2019-06-01' AND tpep_pickup_datetime < TIMESTAMP '2019-07-01'
  AND VendorID = 2"""

LAYOUT_RANGE_QUERIES_SQL = f"""
SELECT l.layout, a.question, a.answer
FROM ({_ANSWERS}) a, (VALUES ('plain'), ('partitioned'), ('clustered')) l(layout)"""

PARTITION_SIZES_SQL = f"""
SELECT 'yellow_tripdata_partitioned' AS table_name,
       coalesce(strftime(pickup_date, '%Y%m%d'), '__NULL__') AS partition_id,
       count(*) AS total_rows
FROM ({DATE_PARTITIONED_TABLE_SQL}) t
GROUP BY 2 ORDER BY total_rows DESC, partition_id"""
