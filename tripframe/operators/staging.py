"""Staging and union: raw service-specific trips to one typed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.functions import to_money
from tripframe.schemas import (
    DROPOFF_COLUMN, GREEN_ONLY_COLUMNS, MEASURE_COLUMNS, MONEY, PICKUP_COLUMN,
    STAGED_COLUMNS, STAGED_NAMES,
)


def stage_trips(raw: DataFrame, service: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename raw columns to snake case and fix their types.

    Ids and counts stay bigint; distance and money become decimal(38,9)
    (NaN becomes null); times and the store-and-forward flag pass through.
    No row is dropped. Other columns, such as ``source_file``, are left out
    unless ``keep`` names them.
    """
    renames = dict(STAGED_NAMES)
    renames[PICKUP_COLUMN[service]] = "pickup_datetime"
    renames[DROPOFF_COLUMN[service]] = "dropoff_datetime"
    by_staged = {staged: raw_name for raw_name, staged in renames.items()}
    names = list(STAGED_COLUMNS)
    if service == "green":
        names += list(GREEN_ONLY_COLUMNS)
    out = []
    for name in names:
        source = F.col(by_staged.get(name, name))
        if name in MEASURE_COLUMNS:
            out.append(to_money(source).alias(name))
        elif name in ("pickup_datetime", "dropoff_datetime"):
            out.append(source.cast("timestamp").alias(name))
        elif name == "store_and_fwd_flag":
            out.append(source.cast("string").alias(name))
        else:
            out.append(source.cast("long").alias(name))
    return raw.select(*out, *keep)


def dev_window(staged: DataFrame, target: str = "prod", limit_dev_data: bool = True,
               dev_start_date: str = "2019-01-01", dev_end_date: str = "2019-02-01") -> DataFrame:
    """Restrict staged trips to ``[dev_start_date, dev_end_date)`` when building
    for development with the limit flag on; otherwise return every row."""
    if target != "dev" or not limit_dev_data:
        return staged
    ts = F.col("pickup_datetime")
    return staged.where((ts >= F.lit(dev_start_date).cast("timestamp"))
                        & (ts < F.lit(dev_end_date).cast("timestamp")))


def share_schema(staged: DataFrame, service: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged trips in the schema that both services share, tagged by ``service_type``."""
    if service == "yellow":
        staged = staged.withColumns({
            "trip_type": F.lit(1).cast("long"),
            "ehail_fee": F.lit(0).cast(MONEY),
        })
    return staged.withColumn("service_type", F.lit(service)).select(*STAGED_COLUMNS, *GREEN_ONLY_COLUMNS, "service_type", *keep)


def align_trips(staged: DataFrame, service: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged trips of known vendors in the schema that both services share."""
    return share_schema(staged.where(F.col("vendor_id").isNotNull()), service, keep)


def union_trips(green_staged: DataFrame, yellow_staged: DataFrame) -> DataFrame:
    """Trips of known vendors from both services in one schema, tagged by
    ``service_type``. Yellow trips get trip_type 1 and ehail_fee 0; repeats stay."""
    return align_trips(green_staged, "green").unionByName(align_trips(yellow_staged, "yellow"))
