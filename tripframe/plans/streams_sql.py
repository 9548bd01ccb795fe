"""Reference SQL (DuckDB dialect) for the streaming queries' final results."""

STREAMING_TRIP_INGEST_SQL = """
SELECT * REPLACE (tpep_pickup_datetime AT TIME ZONE 'UTC' AS tpep_pickup_datetime,
                  tpep_dropoff_datetime AT TIME ZONE 'UTC' AS tpep_dropoff_datetime),
       CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_date
FROM yellow_tripdata"""

STREAMING_HOURLY_ZONE_COUNTS_SQL = """
SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', tpep_pickup_datetime AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips
FROM yellow_tripdata WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""

STREAMING_BUSY_SPELLS_SQL = """
WITH pickups AS (SELECT PULocationID, tpep_pickup_datetime AT TIME ZONE 'UTC' AS t
                 FROM yellow_tripdata WHERE tpep_pickup_datetime IS NOT NULL),
marked AS (SELECT *, coalesce(t - lag(t) OVER w >= INTERVAL 10 MINUTE, true) AS starts
           FROM pickups WINDOW w AS (PARTITION BY PULocationID ORDER BY t)),
numbered AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY PULocationID ORDER BY t) AS spell FROM marked)
SELECT PULocationID, min(t) AS spell_start, max(t) AS spell_end, count(*) AS trips
FROM numbered GROUP BY PULocationID, spell"""
