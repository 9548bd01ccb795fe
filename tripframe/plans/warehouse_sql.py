"""Reference SQL (DuckDB dialect) for the data checks and the warehouse build."""

from tripframe.plans.star_sql import STAR_MODELS_CTE

_NOT_NULL = [
    ("payment_type_lookup", "payment_type"),
    ("stg_green_tripdata", "vendor_id"), ("stg_green_tripdata", "pickup_datetime"),
    ("stg_yellow_tripdata", "vendor_id"), ("stg_yellow_tripdata", "pickup_datetime"),
    ("dim_vendor", "vendor_id"), ("dim_zone", "location_id"),
    ("dim_payment_type", "payment_type_id"),
    *[("fact_trip", c) for c in ("trip_id", "vendor_id", "service_type", "pickup_datetime",
                                 "total_amount")],
    *[("mart_trip_enriched", c) for c in ("trip_id", "vendor_id", "service_type",
                                          "pickup_datetime", "total_amount")],
    *[("mart_monthly_zone_revenue", c) for c in ("pickup_zone", "revenue_month", "service_type",
                                                 "revenue_monthly_total_amount",
                                                 "total_monthly_trips")],
]

_CTE = STAR_MODELS_CTE.rstrip() + ", payment_type_lookup AS (SELECT * FROM payment_types)\n"

NOT_NULL_CHECKS_SQL = _CTE + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
    f"AS failing_rows FROM {m}" for m, c in _NOT_NULL)

_UNIQUE = [("payment_type_lookup", "payment_type"), ("dim_vendor", "vendor_id"),
           ("dim_zone", "location_id"), ("dim_payment_type", "payment_type_id")]

UNIQUE_CHECKS_SQL = _CTE + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, (SELECT count(*) FROM (SELECT {c} FROM {m} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS failing_values"
    for m, c in _UNIQUE)

ACCEPTED_VALUES_CHECKS_SQL = _CTE + """
SELECT 'dim_payment_type' AS model, 'payment_type_description' AS column_name,
       payment_type_description AS value, count(*) AS failing_rows
FROM dim_payment_type
WHERE payment_type_description NOT IN ('Unknown', 'Credit card', 'Cash', 'No charge',
                                       'Dispute', 'Voided trip')
GROUP BY 3
""" + "".join(f"""UNION ALL
SELECT '{m}', 'service_type', service_type, count(*) FROM {m}
WHERE service_type NOT IN ('green', 'yellow') GROUP BY 3
""" for m in ("fact_trip", "mart_trip_enriched", "mart_monthly_zone_revenue"))

_REL = [("fact_trip", "pickup_location_id", "dim_zone", "location_id"),
        ("fact_trip", "dropoff_location_id", "dim_zone", "location_id"),
        ("mart_trip_enriched", "vendor_id", "dim_vendor", "vendor_id"),
        ("mart_trip_enriched", "pickup_location_id", "dim_zone", "location_id"),
        ("mart_trip_enriched", "dropoff_location_id", "dim_zone", "location_id"),
        ("mart_trip_enriched", "payment_type_id", "dim_payment_type", "payment_type_id")]

RELATIONSHIP_CHECKS_SQL = _CTE + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, count(*) AS failing_rows FROM {m} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL)"
    for m, c, p, f in _REL)

REVENUE_GRAIN_CHECK_SQL = STAR_MODELS_CTE + """
SELECT pickup_zone, revenue_month, service_type, count(*) AS row_count
FROM mart_monthly_zone_revenue GROUP BY ALL HAVING count(*) > 1"""

CONTRACT_CHECKED_PUBLISH_SQL = """
SELECT CAST(NULL AS VARCHAR) AS model, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS VARCHAR) AS problem, CAST(NULL AS VARCHAR) AS declared_type,
       CAST(NULL AS VARCHAR) AS actual_type WHERE false"""

_KINDS = [("stg_green_tripdata", "view"), ("stg_yellow_tripdata", "view"),
          ("int_trips_unioned", "table"), ("int_trips_cleaned", "table"), ("fact_trip", "table"),
          ("dim_vendor", "table"), ("dim_zone", "table"), ("dim_payment_type", "table"),
          ("mart_trip_enriched", "view"), ("mart_monthly_zone_revenue", "view")]

LAYER_MATERIALIZATION_SQL = STAR_MODELS_CTE + " UNION ALL ".join(
    f"SELECT '{m}' AS model, '{k}' AS kind, count(*) AS rows FROM {m}" for m, k in _KINDS)

WAREHOUSE_BUILD_SQL = STAR_MODELS_CTE + " UNION ALL ".join(
    f"SELECT '{m}' AS model, count(*) AS row_count FROM {m}" for m, _ in _KINDS)
