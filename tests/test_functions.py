import pytest
from pyspark.sql import functions as F

from tripframe.functions import columns as C
from tripframe.operators import models, staging
from tripframe.schemas import YELLOW_RAW


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_text_is_plain_in_both_modes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.sql("select cast(x as decimal(38,9)) v from values (0), (2.5), (-0.000000001), "
                       "(100), (-12.3), (0.00000012), (null) t(x)")
        got = [r[0] for r in df.select(C.decimal_text("v")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == ["0", "2.5", "-0.000000001", "100", "-12.3", "0.00000012", None]


def test_timestamp_text_adds_fraction_only_when_present(spark):
    df = spark.sql("select timestamp'2019-01-15 10:00:00' a, timestamp'2019-01-15 10:00:00.250' b")
    row = df.select(C.timestamp_text("a"), C.timestamp_text("b")).first()
    assert tuple(row) == ("2019-01-15 10:00:00+00", "2019-01-15 10:00:00.25+00")


def test_trip_duration_truncates_to_minutes(spark):
    df = spark.sql("select timestamp'2019-01-15 10:00:59' p, timestamp'2019-01-15 10:01:01' d "
                   "union all select timestamp'2019-01-15 10:00:00', timestamp'2019-01-15 09:55:00' "
                   "union all select timestamp'2019-01-15 10:00:00', null")
    assert [r[0] for r in df.select(C.trip_duration_minutes("p", "d")).collect()] == [1, -5, None]


def test_vendor_names(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (5,), (None,)], "v long")
    assert [r[0] for r in df.select(C.vendor_name("v")).collect()] == [
        "Creative Mobile Technologies, LLC", "VeriFone Inc.", "Unkown Vendor", None, None]


def _raw(spark, rows):
    df = spark.createDataFrame(rows, YELLOW_RAW.simpleString().replace("timestamp", "string"))
    return df.withColumns({c: F.col(c).cast("timestamp")
                           for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")})


def _base(**change):
    # A trip made up for the test: vendor 1, 10:00 to 10:10 on 2019-01-15.
    row = dict(VendorID=1, tpep_pickup_datetime="2019-01-15 10:00:00",
               tpep_dropoff_datetime="2019-01-15 10:10:00", passenger_count=1, trip_distance=2.5,
               RatecodeID=1, store_and_fwd_flag="N", PULocationID=132, DOLocationID=138,
               payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.5,
               tolls_amount=0.0, improvement_surcharge=0.3, total_amount=12.3,
               congestion_surcharge=None, source_file="yellow_tripdata_2019-01.csv.gz")
    row.update(change)
    return tuple(row[f.name] for f in YELLOW_RAW.fields)


def _keys(spark, rows):
    staged = staging.stage_trips(_raw(spark, rows), "yellow")
    green = spark.createDataFrame([], staged.schema).withColumns(
        {"trip_type": F.lit(None).cast("long"), "ehail_fee": F.lit(None).cast("decimal(38,9)")})
    keyed = models.key_trips(staging.union_trips(green, staged))
    return [(r.trip_id, r.payment_type_id) for r in keyed.collect()]


def test_trip_key_of_the_base_row(spark):
    assert _keys(spark, [_base()]) == [("c32c7e215b27e42e0885f25dcd71e567", 1)]


def test_trip_key_ignores_tip_and_separates_null_from_zero_payment(spark):
    keys = _keys(spark, [_base(), _base(), _base(tip_amount=9.0), _base(payment_type=None),
                         _base(payment_type=0), _base(VendorID=None)])
    assert len(keys) == 5
    assert keys[0] == keys[1] == keys[2]
    assert keys[3][1] == keys[4][1] == 0
    assert keys[3][0] != keys[4][0]


def test_staging_turns_nan_into_null_and_rounds_half_up(spark):
    staged = staging.stage_trips(_raw(spark, [_base(trip_distance=float("nan"), fare_amount=0.1234567895)]),
                                 "yellow").first()
    assert staged.trip_distance is None
    assert str(staged.fare_amount) == "0.123456790"


def test_run_job_writes_a_job_result(spark, tables):
    from tripframe import session
    from tripframe.run_job import main
    out = session.run_dir(spark, "run-job")
    main(["reports.total_trips_job", tables, out])
    assert spark.read.parquet(out).first().total_trips > 0


def test_unknown_and_unmatched_zones_share_one_revenue_row(spark):
    # Zones and trips made up for the test: id 3 is really named "Unknown Zone",
    # ids 1 and 2 share a name, id 999 has no zone.
    zones = spark.createDataFrame(
        [(1, "Queens", "Corona", "Boro Zone"), (2, "Queens", "Corona", "Boro Zone"),
         (3, "Unknown", "Unknown Zone", None)],
        "LocationID long, Borough string, Zone string, service_zone string")
    raw = _raw(spark, [_base(PULocationID=1), _base(PULocationID=2), _base(PULocationID=3),
                       _base(PULocationID=999), _base(PULocationID=None)])
    staged = staging.stage_trips(raw, "yellow")
    green = spark.createDataFrame([], staged.schema).withColumns(
        {"trip_type": F.lit(None).cast("long"), "ehail_fee": F.lit(None).cast("decimal(38,9)")})
    fact = models.fact_trips(models.key_trips(staging.union_trips(green, staged)))
    mart = models.monthly_zone_revenue(models.pickup_zone_trips(fact, models.dim_zone(zones)))
    got = {r.pickup_zone: r.total_monthly_trips for r in mart.collect()}
    assert got == {"Corona": 2, "Unknown Zone": 3}
    import decimal
    assert all(r.revenue_monthly_ehail_fee == decimal.Decimal(0) for r in mart.collect())


def test_cleaning_lineage_and_range_boundaries(spark):
    from tripframe.operators import cleaning, reports
    rows = [_base(tpep_pickup_datetime="2019-01-01 00:00:00"),
            _base(tpep_pickup_datetime="2020-01-01 00:00:00"),
            _base(tpep_pickup_datetime=None),
            _base(tpep_pickup_datetime="2019-02-10 08:00:00", passenger_count=0),
            _base(tpep_pickup_datetime="2019-02-10 08:00:00", total_amount=-12.3),
            _base(tpep_pickup_datetime="2019-06-30 23:59:59", VendorID=2),
            _base(tpep_pickup_datetime="2019-07-01 00:00:00", VendorID=2)]
    raw = _raw(spark, rows)
    kept = cleaning.clean_year(raw, 2019).collect()
    assert len(kept) == 4
    assert min(r.tpep_pickup_datetime for r in kept).isoformat() == "2019-01-01T00:00:00"
    tagged = cleaning.lineage_columns(raw).where(F.col("tpep_pickup_datetime") == "2019-02-10 08:00:00")
    assert {(r.source_year, r.source_month) for r in tagged.collect()} == {(2019, 1)}
    june_days = reports.vendor_trip_count_in_range(raw, "2019-06-01", "2019-06-30", vendor=2).first()
    june_times = reports.vendor_revenue_in_range(raw).first()
    assert june_days.trips == 1 and june_times.trip_count == 1
    assert reports.distinct_vendors_in_range(raw, "2019-07-01", "2019-07-01").count() == 1
