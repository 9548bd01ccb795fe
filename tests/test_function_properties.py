import datetime as dt
import decimal
import random

from pyspark.sql import functions as F

from tripframe.functions import columns as C


def test_decimal_text_round_trips_exactly(spark):
    rng = random.Random(7)
    values = [decimal.Decimal(rng.randint(-10**14, 10**14)) / (10 ** rng.randint(0, 9))
              for _ in range(2000)] + [decimal.Decimal("0"), decimal.Decimal("-0.000000001")]
    df = spark.createDataFrame([(str(v),) for v in values], "v string") \
        .select(F.col("v").cast("decimal(38,9)").alias("v"))
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            rows = df.select("v", C.decimal_text("v").alias("t")).collect()
        finally:
            spark.conf.set("spark.sql.ansi.enabled", "true")
        for row in rows:
            assert decimal.Decimal(row.t) == row.v
            assert "E" not in row.t
            if "." in row.t:
                assert not row.t.endswith("0") and not row.t.endswith(".")


def test_timestamp_text_and_duration_match_python(spark):
    rng = random.Random(11)
    base = dt.datetime(2019, 1, 1)
    pairs = []
    for _ in range(2000):
        a = base + dt.timedelta(seconds=rng.randint(0, 3 * 10**7), microseconds=rng.choice([0, 0, 250000, 1]))
        b = a + dt.timedelta(seconds=rng.randint(-7200, 7200))
        pairs.append((a.isoformat(sep=" "), b.isoformat(sep=" ")))
    df = spark.createDataFrame(pairs, "a string, b string").select(
        F.col("a").cast("timestamp").alias("a"), F.col("b").cast("timestamp").alias("b"))
    rows = df.select("a", "b", C.timestamp_text("a").alias("t"),
                     C.trip_duration_minutes("a", "b").alias("m")).collect()
    for row in rows:
        a, b = row.a, row.b
        whole = a.strftime("%Y-%m-%d %H:%M:%S")
        fraction = f"{a.microsecond:06d}".rstrip("0")
        assert row.t == whole + (f".{fraction}" if fraction else "") + "+00"
        minutes = (b.replace(second=0, microsecond=0) - a.replace(second=0, microsecond=0))
        assert row.m == int(minutes.total_seconds() // 60)


def test_keep_first_dedup_matches_brute_force_on_tied_rows(spark):
    from collections import Counter
    from tripframe.operators.reports import dedup_earliest_dropoff
    rng = random.Random(5)
    base = dt.datetime(2019, 1, 1)

    def pick(values):
        return rng.choice(values)

    # Rows made up for the test: few distinct values, many ties and nulls.
    rows = []
    for i in range(400):
        rows.append((
            f"k{i % 37}", pick([1, 2, None]), pick([base, base + dt.timedelta(minutes=1), None]),
            pick([132, 138, None]), pick(["green", "yellow"]),
            pick([base + dt.timedelta(minutes=m) for m in (5, 9)] + [None]),
            pick([None, decimal.Decimal("2.5"), decimal.Decimal("10")]), pick([None, "N", "Y"])))
    schema = ("trip_id string, vendor_id long, pickup_datetime timestamp, pickup_location_id long, "
              "service_type string, dropoff_datetime timestamp, fare_amount decimal(38,9), "
              "store_and_fwd_flag string")
    df = spark.createDataFrame(rows, schema)
    got = Counter(tuple(r)[1:] for r in dedup_earliest_dropoff(df).collect())

    def nulls_first(v):
        return (0, v) if v is not None else (-1, 0)

    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2], r[3], r[4]), []).append(r)
    want = Counter()
    for members in groups.values():
        best = min(members, key=lambda r: ((r[5] is None), r[5] or base, nulls_first(r[6]),
                                           nulls_first(r[7])))
        want[best[1:]] += 1
    assert got == want
