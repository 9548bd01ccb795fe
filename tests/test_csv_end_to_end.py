import os
from collections import Counter

from tripframe import session
from tripframe.operators import models, staging
from tripframe.plans import star
from tripframe.sources import csv_files
from tripframe.sources.tables import read_trips, read_zones
from tests.compare import spark_rows


def _write_monthly_csv(spark, tables, service, folder):
    """Write a table's rows as one gzip CSV per source file, as files arrive."""
    frame = read_trips(spark, tables, service).toPandas()
    paths = []
    for name, rows in frame.groupby("source_file"):
        path = os.path.join(folder, name)
        rows.drop(columns=["source_file"]).to_csv(
            path, index=False, compression="gzip", date_format="%Y-%m-%d %H:%M:%S")
        paths.append(path)
    return sorted(paths)


def test_flagship_from_csv_files_equals_flagship_from_tables(spark, tables):
    folder = session.run_dir(spark, "csv-e2e").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    raw = {s: csv_files.read_trip_csv(spark, _write_monthly_csv(spark, tables, s, folder), s)
           for s in ("green", "yellow")}
    zones = models.dim_zone(read_zones(spark, tables))

    def build():
        unioned = staging.union_trips(staging.stage_trips(raw["green"], "green"),
                                      staging.stage_trips(raw["yellow"], "yellow"))
        fact = models.fact_trips(models.key_trips(unioned))
        return Counter(spark_rows(models.monthly_zone_revenue(models.pickup_zone_trips(fact, zones))))

    expected = Counter(spark_rows(star.monthly_zone_revenue_job(spark, tables)))
    first = build()
    assert first == expected
    assert build() == first


def test_year_batch_from_csv_files_matches_the_table_run(spark, tables):
    from tripframe.plans import batches
    from tripframe.sources.tables import read_landing
    folder = session.run_dir(spark, "csv-year").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    raw_csv = csv_files.read_trip_csv(spark, _write_monthly_csv(spark, tables, "yellow", folder), "yellow")
    landing = read_landing(spark, tables)
    from_csv = batches.year_csv_batch(spark, landing, raw_csv, "yellow", 2019,
                                      session.run_dir(spark, "csv-year-out"))
    from_table = batches.year_csv_batch(spark, landing, read_trips(spark, tables, "yellow"), "yellow",
                                        2019, session.run_dir(spark, "table-year-out"))
    columns = ["file_month", "filename", "rows_before", "rows_after", "rows_removed"]
    assert Counter(spark_rows(from_csv.select(columns))) == Counter(spark_rows(from_table.select(columns)))
    assert all(r.uri.endswith(".csv") for r in from_csv.collect())
