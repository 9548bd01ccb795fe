"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tripframe.functions.columns import (
    NULL_KEY_TOKEN,
    decimal_text,
    lenient_timestamp,
    month_start,
    pickup_date,
    surrogate_key,
    timestamp_text,
    to_money,
    trip_duration_minutes,
    vendor_name,
)

__all__ = [
    "NULL_KEY_TOKEN", "decimal_text", "lenient_timestamp", "month_start",
    "pickup_date", "surrogate_key", "timestamp_text", "to_money",
    "trip_duration_minutes", "vendor_name",
]
