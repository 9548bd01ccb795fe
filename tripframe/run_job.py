"""Run one job on a cluster and write its result.

    spark-submit --py-files tripframe.zip tripframe/run_job.py \\
        star.monthly_zone_revenue_job /data/tables /data/marts/monthly_zone_revenue

The first argument names a job as ``<module of tripframe.plans>.<function>``;
the result is written as Parquet (or ``--format csv``), replacing the folder.
A job's own arguments follow as ``--set name=value``:

    ... tripframe/run_job.py ingest.year_clean_job /data/tables /data/green-2019 \\
        --set service=green --set year=2019
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="e.g. star.monthly_zone_revenue_job")
    parser.add_argument("tables_dir", help="folder holding the trip and lookup tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="options",
                        help="an argument of the job, such as year=2019, service=green or first_month=2019-11")
    args = parser.parse_args(argv)
    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tripframe.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tripframe {args.job}").getOrCreate()
    options = dict(option.split("=", 1) for option in args.options)
    result = job(spark, args.tables_dir, **{name: int(value) if value.isdigit() else value for name, value in options.items()})
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
