"""Typed reads of raw monthly trip CSV files (gzip or plain, with a header).

Columns are bound by the header's names, never by position: each file's
header is read, files are grouped by identical headers, each group is read
as text and cast by name, and the groups are combined with ``unionByName``.
Casts are strict whatever the session's ANSI setting: a value that is not a
number fails the read when the column is evaluated. Integers written with a
zero fraction (``1.0``) read as integers. Empty fields are null.
"""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions import lenient_timestamp
from tripframe.schemas import DROPOFF_COLUMN, PICKUP_COLUMN, RAW_SCHEMA

INTEGER_TEXT = r"^\s*[-+]?\d+(\.0*)?\s*$"
NUMBER_TEXT = r"^\s*([-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?|NaN|[-+]?Infinity)\s*$"


class MissingColumnsError(ValueError):
    """A file's header lacks columns the caller requires."""


def file_headers(spark: SparkSession, paths: list[str]) -> dict[str, tuple[str, ...]]:
    """Trimmed column names in the first line of each CSV file, by path, read in one job.

    Every file gets a task of its own, which stops after its first lines. An
    empty file has no columns.
    """
    if not paths:
        return {}

    def first_line(batches):
        for batch in batches:
            yield batch.slice(0, 1)
            return

    lines = spark.read.text(paths).select("_metadata.file_path", "_metadata.file_block_start", "value")
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))  # no two files in one task
    try:
        rows = lines.mapInArrow(first_line, lines.schema).where("file_block_start = 0").collect()
    finally:
        spark.conf.set(cost, before)
    found = {unquote(row.file_path): tuple(name.strip() for name in next(csv.reader([row.value]), [])) for row in rows}
    names = {path.rsplit("/", 1)[-1] for path in found}
    return found | {path: () for path in paths if path.rsplit("/", 1)[-1] not in names}


def _bad(name: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"bad value in {name}: "), text))


def strict_long(text: Column, name: str) -> Column:
    blank = text.isNull() | (F.trim(text) == "")
    good = text.rlike(INTEGER_TEXT)
    return (F.when(blank, F.lit(None).cast("long"))
            .when(good, F.trim(text).cast("decimal(38,9)").cast("long"))
            .otherwise(_bad(name, text).cast("long")))


def strict_double(text: Column, name: str) -> Column:
    blank = text.isNull() | (F.trim(text) == "")
    good = text.rlike(NUMBER_TEXT)
    return (F.when(blank, F.lit(None).cast("double"))
            .when(good, F.trim(text).cast("double"))
            .otherwise(_bad(name, text).cast("double")))


def parse_timestamp(text: Column, name: str, pattern: str, lenient: bool) -> Column:
    blank = text.isNull() | (F.trim(text) == "")
    parsed = lenient_timestamp(F.trim(text), pattern)
    if lenient:
        return F.when(blank, F.lit(None).cast("timestamp")).otherwise(parsed)
    return (F.when(blank, F.lit(None).cast("timestamp"))
            .otherwise(F.coalesce(parsed, _bad(name, text).cast("timestamp"))))


def typed_columns(names: list[str], schema: T.StructType, pattern: str,
                  lenient_times: bool) -> list[Column]:
    """Cast the text columns present in ``names`` by the type ``schema`` gives them;
    columns the schema does not know pass through as text."""
    types = {f.name.lower(): f for f in schema.fields}
    out = []
    for name in names:
        text = F.col(f"`{name}`")
        field = types.get(name.lower())
        if field is None:
            out.append(text.alias(name))
        elif isinstance(field.dataType, T.LongType):
            out.append(strict_long(text, name).alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            out.append(strict_double(text, name).alias(field.name))
        elif isinstance(field.dataType, T.TimestampType):
            out.append(parse_timestamp(text, name, pattern, lenient_times).alias(field.name))
        else:
            out.append(text.alias(field.name))
    return out


def read_trip_csv(spark: SparkSession, paths: list[str], service: str = "yellow",
                  timestamp_pattern: str = "yyyy-MM-dd HH:mm:ss", lenient_times: bool = False,
                  required: list[str] | None = None) -> DataFrame:
    """Raw trips from CSV files with the service's column types and ``source_file``.

    ``required`` columns must appear in every file's header; a file lacking
    any raises ``MissingColumnsError`` naming the file and the sorted missing
    names. Columns absent from a file are null for its rows.
    """
    schema = RAW_SCHEMA[service]
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in file_headers(spark, paths).items():
        if required:
            have = {c.lower() for c in header}
            missing = sorted(c for c in required if c.lower() not in have)
            if missing:
                raise MissingColumnsError(f"{path} lacks columns: {', '.join(missing)}")
        groups.setdefault(header, []).append(path)
    parts = []
    for header, group in groups.items():
        if not header:
            continue
        columns = T.StructType([T.StructField(name, T.StringType()) for name in header])
        text = (spark.read.schema(columns).option("header", True).option("enforceSchema", False)
                .option("mode", "FAILFAST").csv(group))
        typed = text.select(*typed_columns(list(header), schema, timestamp_pattern, lenient_times),
                            F.col("_metadata.file_name").alias("source_file"))
        parts.append(typed)
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    for field in schema.fields:
        if field.name not in out.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def cleaning_required_columns(service: str) -> list[str]:
    """Columns every file must have before it can be cleaned."""
    return ["passenger_count", PICKUP_COLUMN[service], DROPOFF_COLUMN[service]]


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType,
                    null_tokens: tuple[str, ...] = ()) -> DataFrame:
    """A quoted lookup CSV with declared types; a missing file raises.

    Text is kept as written (``N/A`` stays text) unless listed in
    ``null_tokens``.
    """
    df = (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
          .option("mode", "FAILFAST").csv(path))
    for token in null_tokens:
        df = df.select(*[F.when(F.col(f.name) == token, None).otherwise(F.col(f.name)).alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f.name)
                         for f in schema.fields])
    return df
