"""Report queries over the enriched trips, the keyed trips and raw trip tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.functions import month_start, pickup_date, to_money


def _day_start(day: str):
    return F.lit(day).cast("date").cast("timestamp")


def _day_after(day: str):
    next_day = dt.date.fromisoformat(day) + dt.timedelta(days=1)
    return F.lit(next_day.isoformat()).cast("date").cast("timestamp")


def pickup_in_days(ts_column: str, first_day: str, last_day: str):
    """Pickup date between two days, both inclusive, as a timestamp range.

    ``ts >= first 00:00 and ts < (last + 1 day) 00:00`` equals
    ``to_date(ts) between first and last`` in a UTC session and, unlike it,
    is pushed into the Parquet scan for row-group skipping.
    """
    ts = F.col(ts_column)
    return (ts >= _day_start(first_day)) & (ts < _day_after(last_day))


def pickup_in_times(ts_column: str, start: str, end: str):
    """Pickup at or after ``start`` and before ``end`` (timestamps as text)."""
    ts = F.col(ts_column)
    return (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))


# --- dashboard queries over the enriched trips --------------------------------

def total_trips(enriched: DataFrame) -> DataFrame:
    return enriched.agg(F.count(F.lit(1)).alias("total_trips"))


def daily_trips_by_service(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy(pickup_date("pickup_datetime").alias("pickup_date"), "service_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def service_split(enriched: DataFrame) -> DataFrame:
    """Trips per service and their share of all trips.

    The share's window runs over the aggregated rows, one per service.
    """
    counts = enriched.groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy())
    return counts.withColumn("share", F.col("trips").cast("double") / total)


def top_pickup_zones(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone names with the most trips; a null name is its own group."""
    counts = enriched.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("trips"))
    return counts.orderBy(F.col("trips").desc(), F.col("pickup_zone").asc_nulls_first()).limit(k)


def dashboard_filter(enriched: DataFrame, first_day: str | None = None,
                     last_day: str | None = None,
                     vendors: tuple[int, ...] | None = None) -> DataFrame:
    """The dashboard's optional filters, applied ahead of any dashboard query.

    Dates are inclusive pickup dates (a bound given excludes null pickups);
    ``vendors`` keeps only the listed vendor ids. Each filter reaches the scan.
    """
    out = enriched
    if first_day is not None:
        out = out.where(F.col("pickup_datetime") >= _day_start(first_day))
    if last_day is not None:
        out = out.where(F.col("pickup_datetime") < _day_after(last_day))
    if vendors is not None:
        out = out.where(F.col("vendor_id").isin(list(vendors)))
    return out


def filtered_daily_trend(enriched: DataFrame, first_day: str = "2019-03-01",
                         last_day: str = "2019-05-31",
                         vendors: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Daily trips per service for chosen vendors between two inclusive dates."""
    return daily_trips_by_service(dashboard_filter(enriched, first_day, last_day, vendors))


def monthly_vendor_revenue(enriched: DataFrame) -> DataFrame:
    """Trips and revenue per vendor, month and service.

    The vendor name depends on the id alone, so it joins the grouping keys:
    that keeps every aggregation buffer fixed-width (hash aggregation).
    """
    return (enriched.groupBy("vendor_id", month_start("pickup_datetime").alias("revenue_month"),
                             "service_type", "vendor_name")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(38,9)").alias("revenue_total"))
            .select("vendor_id", "revenue_month", "service_type", "vendor_name", "trips",
                    "revenue_total"))


def borough_monthly_revenue(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("pickup_borough",
                             month_start("pickup_datetime").alias("revenue_month"),
                             "service_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(38,9)").alias("revenue_total")))


def zone_pair_flows(enriched: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup, dropoff) location pair with zone names.

    Names depend only on the ids (zone ids are unique), so they join the
    grouping keys rather than being carried in variable-width buffers.
    """
    return (enriched.groupBy("pickup_location_id", "dropoff_location_id", "pickup_zone",
                             "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").cast("decimal(38,9)").alias("revenue_total")))


def hourly_pickups_by_zone(enriched: DataFrame) -> DataFrame:
    return (enriched.where(F.col("pickup_datetime").isNotNull())
            .groupBy("pickup_location_id",
                     F.hour("pickup_datetime").cast("long").alias("pickup_hour"),
                     "service_type")
            .agg(F.count(F.lit(1)).alias("trips")))


def payment_mix_by_month(enriched: DataFrame) -> DataFrame:
    """Share of trips per payment type within each month and service."""
    counts = (enriched.groupBy(month_start("pickup_datetime").alias("revenue_month"),
                               "service_type", "payment_type_id", "payment_type_description")
              .agg(F.count(F.lit(1)).alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("revenue_month", "service_type"))
    return counts.withColumn("share", F.col("trips").cast("double") / total)


# --- range questions over raw yellow trips ----------------------------------

def distinct_vendors_in_range(raw: DataFrame, first_day: str = "2019-06-01",
                              last_day: str = "2019-06-30",
                              pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Vendors with a pickup between two inclusive dates; null is a value."""
    return raw.where(pickup_in_days(pickup_column, first_day, last_day)).select("VendorID").distinct()


def vendor_trip_count_in_range(raw: DataFrame, first_day: str = "2019-06-01",
                               last_day: str = "2020-12-31", vendor: int = 1,
                               pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """One row: the vendor's trips between two inclusive dates (0 when none)."""
    chosen = raw.where(pickup_in_days(pickup_column, first_day, last_day)
                       & (F.col("VendorID") == vendor))
    return chosen.agg(F.count(F.lit(1)).alias("trips"))


def vendor_revenue_in_range(raw: DataFrame, start: str = "2019-06-01 00:00:00",
                            end: str = "2019-07-01 00:00:00", vendor: int = 2,
                            pickup_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Trip count and revenue of one vendor over ``[start, end)``; no row when none match."""
    chosen = raw.where(pickup_in_times(pickup_column, start, end) & (F.col("VendorID") == vendor))
    return chosen.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").cast("double").alias("total_revenue"))


def preview_rows(raw: DataFrame, n: int = 10) -> DataFrame:
    """A few rows for a first look; which rows is not specified."""
    return raw.limit(n)


# --- profiles and audits of raw trips ---------------------------------------

def inferred_profile(raw: DataFrame) -> DataFrame:
    """Per column: position, name, type as read, non-null count, and the row count.

    One aggregation pass counts every column at once; the single result row is
    then turned into one row per column.
    """
    fields = raw.schema.fields
    counts = raw.agg(F.count(F.lit(1)).alias("row_count"),
                     *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null_count"))
        for i, f in enumerate(fields)])
    return (counts.select(F.explode(entries).alias("e"), "row_count")
            .select("e.position", "e.column_name", "e.data_type", "e.non_null_count",
                    "row_count"))


def _file_name_part(source_file: str, group: int):
    """A number from ``..._YYYY-MM...`` in a file name; null when the name has none."""
    text = F.regexp_extract(F.col(source_file), r"(\d{4})-(\d{2})", group)
    return F.when(text != "", text).cast("long")


def file_name_year(source_file: str = "source_file"):
    return _file_name_part(source_file, 1)


def file_name_month(source_file: str = "source_file"):
    return _file_name_part(source_file, 2)


def staging_vendor_null_audit(raw: DataFrame, service: str) -> DataFrame:
    """Raw rows per file, and how many the union drops for a null vendor."""
    return (raw.groupBy(F.lit(service).alias("service_type"), "source_file")
            .agg(F.count(F.lit(1)).alias("staged_rows"),
                 F.count_if(F.col("VendorID").isNull()).alias("null_vendor_rows"))
            .withColumn("kept_rows", F.col("staged_rows") - F.col("null_vendor_rows")))


def file_month_drift(raw: DataFrame, service: str, pickup_column: str) -> DataFrame:
    """Per monthly file, pickups before, inside and after the file's month."""
    year, month = file_name_year(), file_name_month()
    start = F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = start + F.expr("INTERVAL 1 MONTH")
    ts = F.col(pickup_column)
    tagged = raw.select("source_file", year.alias("file_year"), month.alias("file_month"),
                        start.alias("lo"), end.alias("hi"), ts.alias("ts"))
    return (tagged.groupBy(F.lit(service).alias("service_type"), "source_file",
                           "file_year", "file_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("ts") < F.col("lo")).alias("before_rows"),
                 F.count_if((F.col("ts") >= F.col("lo")) & (F.col("ts") < F.col("hi")))
                  .alias("inside_rows"),
                 F.count_if(F.col("ts") >= F.col("hi")).alias("after_rows"),
                 F.count_if(F.col("ts").isNull()).alias("null_pickup_rows")))


def shared_zone_names(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more zone ids (the lookup is small and fixed)."""
    return (zones.where(F.col("Zone").isNotNull())
            .groupBy(F.col("Zone").alias("zone"))
            .agg(F.array_sort(F.collect_set(F.col("LocationID").cast("long"))).alias("location_ids"))
            .withColumn("id_count", F.size("location_ids").cast("long"))
            .where(F.col("id_count") >= 2))


def trip_time_anomalies(fact: DataFrame) -> DataFrame:
    """Per service and pickup month: trips whose times look wrong.

    ``negative_duration`` (dropoff before pickup), ``zero_duration`` (same
    minute), ``over_one_day`` (24 hours or more) and ``null_dropoff``,
    beside all ``trips``; one aggregation pass over the fact.
    """
    minutes = F.col("trip_duration_minutes")
    return (fact.groupBy("service_type", month_start("pickup_datetime").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(minutes < 0).alias("negative_duration"),
                 F.count_if(minutes == 0).alias("zero_duration"),
                 F.count_if(minutes >= 24 * 60).alias("over_one_day"),
                 F.count_if(F.col("dropoff_datetime").isNull()).alias("null_dropoff")))


# --- keyed trips ------------------------------------------------------------

def duplicate_trip_keys(keyed: DataFrame) -> DataFrame:
    """Trip keys held by two or more rows, most frequent first."""
    return (keyed.groupBy("trip_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1)
            .orderBy(F.col("row_count").desc(), F.col("trip_id")))


DEDUP_KEYS = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")


def dedup_earliest_dropoff(keyed: DataFrame) -> DataFrame:
    """Keep one trip per vendor, pickup time, pickup zone and service.

    The kept row has the earliest dropoff (null dropoffs last); remaining ties
    go to the row smallest in the other columns in output order, nulls first.
    Expressed as ``min`` over a struct per group rather than a window: the
    minimum combines map-side, so a group holding a third of all rows is
    reduced in every partition before the shuffle instead of landing whole in
    one task.
    """
    columns = keyed.columns
    rest = [c for c in columns if c not in DEDUP_KEYS and c not in ("trip_id", "dropoff_datetime")]
    order = F.struct(
        F.col("dropoff_datetime").isNull().alias("_dropoff_missing"),
        F.col("dropoff_datetime"),
        *[F.col(c) for c in rest],
        F.col("trip_id"),
    )
    best = keyed.groupBy(*DEDUP_KEYS).agg(F.min(order).alias("_best"))
    return best.select(*[F.col(c) if c in DEDUP_KEYS else F.col(f"_best.{c}").alias(c)
                         for c in columns])


def zone_year_change(trips: DataFrame, files: DataFrame, year: int = 2020) -> DataFrame:
    """Trips and revenue per pickup location and month against the year before.

    ``trips`` has ``PULocationID``, ``total_amount`` and ``source_file``; a
    trip belongs to its file's month. ``files`` holds the landing state of both
    years' monthly files, a few dozen rows. A service's month counts only if
    its file landed well in both years.
    """
    month = ["service", "file_month"]
    landed = files.where((F.col("state") == "ok") & F.col("file_year").isin(year - 1, year))
    both = landed.groupBy(*month).agg(F.count_distinct("file_year").alias("years")).where("years = 2").select(*month)
    counted = landed.join(both, month).select(
        F.col("service").alias("service_type"), "file_month", F.col("filename").alias("source_file"),
        (F.col("file_year") == year).alias("after"))
    after, amount = F.col("after"), to_money("total_amount")
    return (trips.join(F.broadcast(counted), "source_file").groupBy("service_type", "PULocationID", "file_month")
            .agg(F.count_if(~after).alias("trips_before"), F.count_if(after).alias("trips_after"),
                 F.sum(F.when(~after, amount)).cast("decimal(38,9)").alias("revenue_before"),
                 F.sum(F.when(after, amount)).cast("decimal(38,9)").alias("revenue_after"))
            .withColumn("trips_change", F.try_divide("trips_after", "trips_before") - 1))
