"""Reference SQL (DuckDB dialect) for the analytical jobs with exact answers."""

from tripframe.plans.star_sql import STAR_MODELS_CTE

HEAVY_PICKUP_ZONES_SQL = STAR_MODELS_CTE + """
SELECT pickup_location_id, count(*) AS trips_estimate FROM fact_trip
GROUP BY pickup_location_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact_trip)"""
