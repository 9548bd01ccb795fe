"""Reference SQL (DuckDB dialect) for the database loads and file sinks."""

_RAW = """SELECT * REPLACE (tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime,
                  tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime)
FROM yellow_tripdata"""

MONTH_DB_REPLACE_LOAD_SQL = f"SELECT * FROM ({_RAW}) t WHERE source_file = 'yellow_tripdata_2019-01.csv.gz'"

MONTH_RANGE_DB_LOAD_SQL = f"""
SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 1) AS BIGINT) AS source_year,
       CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS BIGINT) AS source_month
FROM ({_RAW}) t
WHERE source_file IN ('yellow_tripdata_2019-11.csv.gz', 'yellow_tripdata_2019-12.csv.gz',
                      'yellow_tripdata_2020-01.csv.gz', 'yellow_tripdata_2020-02.csv.gz')"""

ZONE_LOOKUP_DB_LOAD_SQL = "SELECT * FROM taxi_zones"

_JANUARY = f"""SELECT * FROM ({_RAW}) t
WHERE passenger_count > 0 AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2019-02-01'"""

_YEAR = f"""SELECT * FROM ({_RAW}) t
WHERE passenger_count > 0 AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2020-01-01'"""

MONTH_CLEAN_SINGLE_PARQUET_SQL = f"SELECT * FROM ({_JANUARY}) j WHERE source_file = 'yellow_tripdata_2019-01.csv.gz'"
MONTH_CLEAN_RUN_DATE_SNAPSHOT_SQL = MONTH_CLEAN_SINGLE_PARQUET_SQL
MONTH_CLEAN_DAILY_PARTITIONS_SQL = (
    f"SELECT *, CAST(tpep_pickup_datetime AS DATE) AS tpep_pickup_date FROM ({_JANUARY}) j "
    "WHERE source_file = 'yellow_tripdata_2019-01.csv.gz'")
SINGLE_PARQUET_EXPORT_SQL = _JANUARY
RUN_DATE_SNAPSHOT_SQL = _JANUARY
DAILY_PARTITION_EXPORT_SQL = f"SELECT *, CAST(tpep_pickup_datetime AS DATE) AS tpep_pickup_date FROM ({_YEAR}) y"
CLEANED_CSV_PER_FILE_SQL = f"""
SELECT *, CAST(regexp_extract(source_file, '(\\d{{4}})-(\\d{{2}})', 2) AS BIGINT) AS source_month
FROM ({_YEAR}) y"""


def _year_batch(service: str) -> str:
    prefix = "tpep" if service == "yellow" else "lpep"
    return f"""
SELECT CAST(regexp_extract(f.filename, '-(\\d{{2}})\\.csv', 1) AS BIGINT) AS file_month, f.filename,
       coalesce(c.rows_before, 0) AS rows_before, coalesce(c.rows_after, 0) AS rows_after,
       coalesce(c.rows_before, 0) - coalesce(c.rows_after, 0) AS rows_removed
FROM (SELECT DISTINCT filename FROM landing_files WHERE service = '{service}' AND file_year = 2019) f
LEFT JOIN (SELECT source_file, count(*) AS rows_before,
                  count(*) FILTER (WHERE passenger_count > 0
                     AND ({prefix}_pickup_datetime AT TIME ZONE 'UTC') >= TIMESTAMP '2019-01-01'
                     AND ({prefix}_pickup_datetime AT TIME ZONE 'UTC') < TIMESTAMP '2020-01-01')
                    AS rows_after
           FROM {service}_tripdata GROUP BY source_file) c ON f.filename = c.source_file"""


# The audit columns of the yearly batches (the uri column depends on where it ran).
YELLOW_YEAR_CSV_BATCH_AUDIT_SQL = _year_batch("yellow")
GREEN_YEAR_CSV_BATCH_AUDIT_SQL = _year_batch("green")

RESUME_YEAR_BATCH_SQL = f"""
SELECT filename, rows_after AS published_rows FROM ({_year_batch('yellow')}) b"""

MONTHLY_CSV_EXPORT_COUNTS_SQL = f"""
SELECT CAST(regexp_extract(source_file, '-(\\d{{2}})\\.csv', 1) AS BIGINT) AS month, count(*) AS rows
FROM ({_YEAR}) y GROUP BY 1"""
