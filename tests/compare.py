"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("yellow_tripdata", "green_tripdata", "taxi_zones", "payment_types", "landing_files", "zone_deliveries")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("d", decimal.Decimal(v))
    if isinstance(v, float):
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(df, con, sql: str) -> None:
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(con, sql))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
