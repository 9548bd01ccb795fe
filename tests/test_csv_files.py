import gzip
import os

import pytest
from pyspark.sql import functions as F

from tripframe import session
from tripframe.schemas import ZONES_RAW
from tripframe.sources import csv_files

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "RatecodeID,store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,"
          "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
# Trip lines made up for the test.
BASE = "1,2019-01-15 10:00:00,2019-01-15 10:10:00,1,2.5,1,N,132,138,1,10,0,0.5,1.2,0,0.3,12.3,"


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with gzip.open(path, "wt", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


@pytest.fixture()
def folder(spark):
    path = session.run_dir(spark, "csv-test").replace("file:", "")
    os.makedirs(path, exist_ok=True)
    return path


def test_columns_bind_by_name_across_headers(spark, folder):
    a = _write(folder, "yellow_tripdata_2019-01.csv.gz", [HEADER, BASE, BASE.replace("1,2019", ",2019", 1)])
    names = HEADER.split(",")
    order = [names[i] for i in (7, 0, 1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17)]
    values = BASE.split(",")
    reordered = ",".join(values[names.index(n)] for n in order).replace("1,2019", "1.0,2019", 1)
    b = _write(folder, "yellow_tripdata_2019-02.csv.gz", [",".join(order), reordered])
    df = csv_files.read_trip_csv(spark, [a, b])
    rows = df.orderBy("source_file", F.col("VendorID").asc_nulls_first()).collect()
    assert len(rows) == 3
    assert rows[0].VendorID is None and rows[1].VendorID == 1
    assert rows[2].VendorID == 1 and rows[2].PULocationID == 132 and rows[2].DOLocationID == 138
    assert rows[2].source_file == "yellow_tripdata_2019-02.csv.gz"
    assert rows[2].congestion_surcharge is None and rows[2].total_amount == 12.3


def test_bad_number_fails_when_read(spark, folder):
    bad = _write(folder, "yellow_tripdata_2019-03.csv.gz", [HEADER, BASE.replace(",10,0,", ",abc,0,")])
    with pytest.raises(Exception, match="fare_amount"):
        csv_files.read_trip_csv(spark, [bad]).write.format("noop").mode("overwrite").save()


def test_lenient_times_turn_bad_text_into_null(spark, folder):
    junk = _write(folder, "yellow_tripdata_2019-04.csv.gz",
                  [HEADER, BASE.replace("2019-01-15 10:10:00", "junk")])
    with pytest.raises(Exception):
        csv_files.read_trip_csv(spark, [junk]).collect()
    row = csv_files.read_trip_csv(spark, [junk], lenient_times=True).first()
    assert row.tpep_dropoff_datetime is None and row.tpep_pickup_datetime is not None


def test_missing_required_column_names_file_and_column(spark, folder):
    names = HEADER.split(",")
    keep = [i for i, n in enumerate(names) if n != "passenger_count"]
    lines = [",".join(names[i] for i in keep), ",".join(BASE.split(",")[i] for i in keep)]
    path = _write(folder, "yellow_tripdata_2020-05.csv.gz", lines)
    with pytest.raises(csv_files.MissingColumnsError, match="yellow_tripdata_2020-05.*passenger_count"):
        csv_files.read_trip_csv(spark, [path], required=csv_files.cleaning_required_columns("yellow"))
    assert csv_files.read_trip_csv(spark, [path]).first().passenger_count is None


def test_lookup_keeps_na_text_unless_asked(spark, folder):
    path = os.path.join(folder, "zones.csv")
    with open(path, "w", newline="") as handle:
        handle.write('"LocationID","Borough","Zone","service_zone"\r\n'
                     '1,"EWR","Newark Airport","EWR"\r\n264,"Unknown","N/A","N/A"\r\n')
    zones = csv_files.read_lookup_csv(spark, path, ZONES_RAW)
    assert {r.Zone for r in zones.collect()} == {"Newark Airport", "N/A"}
    nulled = csv_files.read_lookup_csv(spark, path, ZONES_RAW, null_tokens=("N/A",))
    assert nulled.where(F.col("Zone").isNull()).count() == 1
    with pytest.raises(Exception):
        csv_files.read_lookup_csv(spark, os.path.join(folder, "absent.csv"), ZONES_RAW).collect()


def test_external_csv_view_reads_files_in_place(spark, folder):
    from tripframe.sinks.tables import external_csv_trip_view
    a = _write(folder, "yellow_tripdata_2019-05.csv.gz", [HEADER, BASE])
    view = external_csv_trip_view(spark, "csv_view_test", [a])
    assert view.count() == 1
    assert spark.sql("select PULocationID from csv_view_test").first()[0] == 132


def test_all_headers_are_read_in_one_job(spark, folder):
    names = HEADER.split(",")
    paths = []
    for month in range(24):
        # Files made up for the test; each header has its columns in an order of its own.
        order = names[month % len(names):] + names[:month % len(names)]
        values = dict(zip(names, BASE.split(",")))
        paths.append(_write(folder, f"yellow_tripdata_{2019 + month // 12}-{month % 12 + 1:02d}.csv.gz",
                            [",".join(order), ",".join(values[name] for name in order)]))
    open(os.path.join(folder, "empty.csv"), "w").close()
    spark.sparkContext.setJobGroup("headers", "reading headers")
    df = csv_files.read_trip_csv(spark, [*paths, os.path.join(folder, "empty.csv")])
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    spark.sparkContext.setJobGroup("rows", "reading rows")
    assert len(jobs) == 1
    assert df.count() == 24 and df.where("total_amount = 12.3 and PULocationID = 132").count() == 24
