import csv
import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import assert_same_bag, duck, spark_rows
from tripframe.plans import ingest, warehouse
from tripframe.plans.star import TripModels, trip_models
from tripframe.schemas import YELLOW_RAW
from tripframe.sources.csv_lines import read_trip_lines, refused_files, split_fields
from tripframe.sources.tables import read_table, read_trips

TIMES = "tpep_pickup_datetime,tpep_dropoff_datetime"
START = "2021-01-05 10:00:00"


def _lines(spark, files):
    rows = [(name, number, line) for name, lines in files.items() for number, line in lines]
    return spark.createDataFrame(rows, "filename string, line_no long, line string")


def test_files_load_by_header_and_whole_or_not_at_all(spark):
    # Files made up for the test; the names tell what is odd about each.
    lines = _lines(spark, {
        "moved_2021-01": [(1, f'total_amount,other,"VendorID",{TIMES}'), (4, ""), (7, "-2"), (9, "-2"),
                          (3, f'1.5,"a,b",1.0,"{START}",0000-00-00 00:00:00')],
        "fraction_2021-02": [(1, f"VendorID,{TIMES}"), (2, f"1,{START},"), (3, f"1.5,{START},")],
        "wide_2021-03": [(1, f"VendorID,{TIMES}"), (2, "1,,,")],
        "headless_2021-04": [(2, "1,,")],
        "renamed_2021-05": [(1, "VendorID,TPEP_pickup_datetime,tpep_dropoff_datetime"), (2, "1,,")],
        "word_2021-06": [(1, f"{TIMES},fare_amount"), (2, ",,ten")],
    })
    got = [(r.VendorID, r.total_amount, r.tpep_pickup_datetime, r.tpep_dropoff_datetime, r.source_file)
           for r in read_trip_lines(lines).orderBy(F.desc("total_amount")).collect()]
    late = (None, -2.0, None, None, "moved_2021-01")
    assert got == [(1, 1.5, dt.datetime.fromisoformat(START), None, "moved_2021-01"), late, late]
    assert dict(refused_files(lines).collect()) == {
        "fraction_2021-02": "line 3: unreadable VendorID",
        "wide_2021-03": "line 2: more fields than the header",
        "headless_2021-04": "no header",
        "renamed_2021-05": "missing columns: tpep_pickup_datetime",
        "word_2021-06": "line 2: unreadable fare_amount"}
    assert refused_files(lines, first_month="2021-03", last_month="2021-04").count() == 2
    assert read_trip_lines(lines, first_month="2021-02").count() == 0


def test_each_line_is_split_once(spark):
    lines = _lines(spark, {"plain_2021-01": [(1, TIMES), (2, ",")]})
    for read in (refused_files, read_trip_lines):
        checked = read(lines)._jdf.queryExecution().optimizedPlan().toString()
        passes = checked.count("explode(")
        # Headers and lines, each with and without quotes.
        assert passes and checked.count("split(line") == 4 * passes


def test_reading_lines_runs_as_compiled_code(spark, capsys):
    lines = _lines(spark, {"plain_2021-01": [(1, TIMES), (2, ",")]})
    refused = spark.createDataFrame([], "filename string, reason string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the code is known before the run
    try:
        read_trip_lines(lines, refused=refused).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


def test_fields_in_quotes(spark):
    # Lines made up for the test; the last two leave a quote open.
    want = {'"a,b",,"c ""d"""': ["a,b", "", 'c "d"'], ',"",x"y,z"': ["", "", 'x"y,z"'], '"",': ["", ""],
            'a,b",c': ['a,b"', "c"], '"': ['"']}
    lines = spark.createDataFrame([(line,) for line in want], "line string")
    assert dict(lines.select("line", split_fields(F.col("line"))).collect()) == want


def test_given_files_match_a_plain_csv_reader(spark, tables):
    lines = read_table(spark, tables, "trip_file_lines")
    refused = {r.filename for r in refused_files(lines).collect()}
    headers, want = {}, Counter()
    for row in sorted(lines.collect(), key=lambda r: (r.filename, r.line_no)):
        if row.filename in refused or not row.line:
            continue
        fields = next(csv.reader([row.line]))
        if row.line_no == 1:
            headers[row.filename] = fields
            continue
        trip = dict(zip(headers[row.filename], fields))
        want[row.filename, trip["tpep_pickup_datetime"].replace("0000-00-00 00:00:00", ""),
             float(trip["total_amount"]) if trip.get("total_amount") else None,
             int(float(trip["PULocationID"])) if trip.get("PULocationID") else None] += 1
    got = Counter((r.source_file, str(r.tpep_pickup_datetime or ""), r.total_amount, r.PULocationID)
                  for r in ingest.raw_csv_load_job(spark, tables).collect())
    assert got == want and len(refused) == 3


def test_added_files_count_once_and_like_other_trips(spark, tables, monkeypatch):
    extra = read_trip_lines(read_table(spark, tables, "trip_file_lines"))
    built = warehouse.Warehouse(spark, tables, database="append_test").build()
    january = F.col("source_file") == "yellow_tripdata_2021-01.csv.gz"
    built.add_files(extra.where(january)).add_files(extra).add_files(extra)

    monkeypatch.setattr("tripframe.plans.star.read_trips", lambda spark, folder, service: (
        read_trips(spark, folder, service).unionByName(extra) if service == "yellow" else read_trips(spark, folder, service)))
    want = TripModels(spark, tables).mart_monthly_zone_revenue
    assert Counter(spark_rows(built.frames["mart_monthly_zone_revenue"].select(want.columns))) == Counter(spark_rows(want))


def test_second_build_replaces_the_tables_of_the_first(spark, tables):
    first = warehouse.Warehouse(spark, tables).build()
    second = warehouse.Warehouse(spark, tables).build()
    assert first.location == second.location
    assert second.frames["fact_trip"].count() == trip_models(spark, tables).fact_trip.count()
