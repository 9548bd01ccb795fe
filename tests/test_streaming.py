from functools import partial

from pyspark.sql import functions as F

from tripframe import session
from tripframe.schemas import YELLOW_RAW
from tripframe.streaming.aggregates import update_hourly_zone_counts
from tripframe.streaming.ingest import ingest_landed_trips
from tripframe.streaming.spells import update_busy_spells


def _trip(vendor, pickup, zone):
    # Small trips made up for the test.
    return (vendor, pickup, pickup, 1, 1.0, 1, "N", zone, 1, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8,
            None, "yellow_tripdata_2019-01.csv.gz")


def _land(spark, root, name, rows):
    df = spark.createDataFrame(rows, YELLOW_RAW).withColumn(
        "tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("timestamp")).withColumn(
        "tpep_dropoff_datetime", F.col("tpep_dropoff_datetime").cast("timestamp"))
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/landing/{name}")


def _rows(spark):
    import datetime as dt
    base = dt.datetime(2019, 1, 15, 10, 0, 0)
    return [_trip(1, base, 132), _trip(1, base, 132), _trip(2, base + dt.timedelta(minutes=70), 138),
            _trip(None, None, None)]


def test_ingest_resumes_without_loss_or_repeats(spark):
    root = session.run_dir(spark, "test-ingest")
    args = (f"{root}/landing/*", f"{root}/table", f"{root}/checkpoint")
    rows = _rows(spark)
    _land(spark, root, "m1", rows[:2])
    assert ingest_landed_trips(spark, *args).count() == 2
    _land(spark, root, "m2", rows[2:])
    table = ingest_landed_trips(spark, *args)
    assert table.count() == 4
    assert ingest_landed_trips(spark, *args).count() == 4
    assert table.where(F.col("pickup_date").isNull()).count() == 1


def test_hourly_counts_accumulate_late_rows(spark):
    root = session.run_dir(spark, "test-hourly")
    args = (f"{root}/landing/*", f"{root}/log", f"{root}/checkpoint")
    rows = _rows(spark)
    _land(spark, root, "m1", rows[:1])
    first = {(r.PULocationID, r.trips) for r in update_hourly_zone_counts(spark, *args).collect()}
    assert first == {(132, 1)}
    _land(spark, root, "m2", rows[1:])
    got = {(r.PULocationID, str(r.window_start), r.trips)
           for r in update_hourly_zone_counts(spark, *args).collect()}
    assert got == {(132, "2019-01-15 10:00:00", 2), (138, "2019-01-15 11:00:00", 1)}


def test_compacted_snapshot_plus_recent_log_equals_full_log(spark):
    from tripframe.streaming.common import compact_update_log, current_values, latest_values
    root = session.run_dir(spark, "test-compact")
    by_key = partial(latest_values, keys=["k"])
    # Update-log rows made up for the test: key k, running value v per batch.
    batches = {0: [(1, 10), (2, 5)], 1: [(1, 12)], 2: [(3, 7), (2, 6)]}
    for batch_id, rows in batches.items():
        (spark.createDataFrame(rows, "k long, v long").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/log"))
        if batch_id == 1:
            compact_update_log(spark, f"{root}/log", f"{root}/snap", by_key)
    full = {(r.k, r.v) for r in latest_values(spark.read.parquet(f"{root}/log"), ["k"]).collect()}
    mixed = {(r.k, r.v) for r in current_values(spark, f"{root}/log", f"{root}/snap", by_key).collect()}
    assert full == mixed == {(1, 12), (2, 6), (3, 7)}
    again = compact_update_log(spark, f"{root}/log", f"{root}/snap", by_key)
    assert {(r.k, r.v) for r in again.collect()} == full
    unchanged = compact_update_log(spark, f"{root}/log", f"{root}/snap", by_key)
    assert {(r.k, r.v) for r in unchanged.collect()} == full


def test_csv_ingest_reads_by_header_and_rejects_moved_columns(spark):
    import os
    from tripframe.schemas import YELLOW_RAW
    root = session.run_dir(spark, "test-csv-stream").replace("file:", "")
    os.makedirs(f"{root}/landing/m1")
    names = [f.name for f in YELLOW_RAW.fields]
    # A trip line made up for the test.
    values = ["1", "2019-01-15 10:00:00", "2019-01-15 10:10:00", "1", "2.5", "1", "N", "132", "138",
              "1", "10", "0", "0.5", "1.5", "0", "0.3", "12.3", "", "yellow_tripdata_2019-01.csv.gz"]
    with open(f"{root}/landing/m1/part.csv", "w") as handle:
        handle.write(",".join(names) + "\n" + ",".join(values) + "\n")
    args = (f"{root}/landing/*", f"{root}/table", f"{root}/checkpoint")
    table = ingest_landed_trips(spark, *args, fmt="csv")
    row = table.first()
    assert table.count() == 1 and row.PULocationID == 132 and row.total_amount == 12.3
    os.makedirs(f"{root}/landing/m2")
    swapped = names[:]
    swapped[7], swapped[8] = swapped[8], swapped[7]
    with open(f"{root}/landing/m2/part.csv", "w") as handle:
        handle.write(",".join(swapped) + "\n" + ",".join(values) + "\n")
    import pytest
    with pytest.raises(Exception):
        ingest_landed_trips(spark, *args, fmt="csv")


def test_late_pickup_joins_two_busy_spells(spark):
    import datetime as dt
    root = session.run_dir(spark, "test-spells")
    args = (f"{root}/landing/*", f"{root}/log", f"{root}/checkpoint")
    night = dt.datetime(2019, 1, 15, 23, 50)

    def at(minutes, zone=132):
        return _trip(1, night + dt.timedelta(minutes=minutes), zone)

    def spells():
        return sorted((r.PULocationID or 0, int((r.spell_start - night).total_seconds() / 60),
                       int((r.spell_end - night).total_seconds() / 60), r.trips)
                      for r in update_busy_spells(spark, *args).collect())

    _land(spark, root, "m1", [at(0), at(0), at(9), at(19), at(27), at(0, None), _trip(1, None, 132)])
    assert spells() == [(0, 0, 0, 1), (132, 0, 9, 3), (132, 19, 27, 2)]
    _land(spark, root, "m2", [at(14), at(37)])
    assert spells() == [(0, 0, 0, 1), (132, 0, 27, 6), (132, 37, 37, 1)]
    assert spells() == [(0, 0, 0, 1), (132, 0, 27, 6), (132, 37, 37, 1)]
