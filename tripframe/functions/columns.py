"""Scalar column expressions: money casts, vendor names, durations, dates and
the repeatable trip key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripframe.schemas import MONEY

# Vendor names by vendor id, as published in the vendor dimension.
# "Unkown Vendor" is spelled so on purpose: it is output data.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies, LLC",
    2: "VeriFone Inc.",
    4: "Unkown Vendor",
}

# Text that stands for a null field inside the trip key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """A double as decimal(38,9), rounded half up; NaN and infinities become null."""
    c = _col(c)
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, c).cast(MONEY)


def vendor_name(vendor_id: Column | str) -> Column:
    """Vendor name for an id; null for ids without a name."""
    vendor_id = _col(vendor_id)
    expr = None
    for code, name in VENDOR_NAMES.items():
        expr = (F.when(vendor_id == code, F.lit(name)) if expr is None
                else expr.when(vendor_id == code, F.lit(name)))
    return expr


def trip_duration_minutes(pickup: Column | str, dropoff: Column | str) -> Column:
    """Signed whole minutes between the two times after truncating both to the minute.

    10:00:59 to 10:01:01 gives 1; a dropoff before the pickup is negative;
    null when either time is null.
    """
    start = F.unix_seconds(F.date_trunc("minute", _col(pickup)))
    end = F.unix_seconds(F.date_trunc("minute", _col(dropoff)))
    return ((end - start) / F.lit(60)).cast("long")


def pickup_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone (UTC for jobs)."""
    return F.to_date(_col(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def lenient_timestamp(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text as a timestamp; text that does not parse becomes null."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def _tiny_decimal_text(c: Column) -> Column:
    """Plain text of a decimal(38,9) below 1e-6 in magnitude.

    Only such values print in scientific notation. Their value in units of
    1e-9 is an integer below 1000, so multiplying and casting is exact.
    """
    units = F.abs((c * F.lit(1000000000)).cast("long"))
    digits = F.rtrim(F.lpad(units.cast("string"), 9, "0"), F.lit("0"))
    return F.when(units == 0, F.lit("0")).otherwise(
        F.concat(F.when(c < 0, F.lit("-")).otherwise(F.lit("")), F.lit("0."), digits))


def decimal_text(c: Column | str) -> Column:
    """Plain text of a decimal without trailing zeros: 2.5, 10, -0.000000001.

    The cast text has its trailing zeros (and a bare point) trimmed. Sessions
    without ANSI mode print very small values in scientific notation
    (``0E-9``); those values, all below 1e-6, are formatted from their
    integer count of 1e-9 units instead.
    """
    c = _col(c)
    text = c.cast("string")
    plain = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.when(text.contains("E"), _tiny_decimal_text(c)).otherwise(plain)


def timestamp_text(c: Column | str) -> Column:
    """Text of a UTC timestamp as ``yyyy-MM-dd HH:mm:ss+00``, with a fraction
    of a second only when there is one (Spark's own timestamp text, which
    drops trailing zeros of the fraction, in a UTC session)."""
    return F.concat(_col(c).cast("string"), F.lit("+00"))


def key_field_text(c: Column, data_type: str) -> Column:
    """Text of one key field by its Spark type name."""
    if data_type.startswith("decimal"):
        return decimal_text(c)
    if data_type == "timestamp":
        return timestamp_text(c)
    return c.cast("string")


def surrogate_key(fields: list[tuple[Column, str]]) -> Column:
    """MD5 hex digest of the fields' text joined by '-', a null field written
    as a fixed token, so rows equal in every field share a key."""
    parts = [F.coalesce(key_field_text(c, t), F.lit(NULL_KEY_TOKEN)) for c, t in fields]
    return F.md5(F.concat_ws("-", *parts))
