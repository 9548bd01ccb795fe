"""Schema contracts: compare a DataFrame's columns with declared ones before
publishing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripframe.schemas import struct

DIFFERENCE_SCHEMA = struct(
    "model string, column_name string, problem string, declared_type string, "
    "actual_type string")


class ContractError(ValueError):
    """Raised when a model's columns differ from its declared contract."""


def schema_differences(model: str, actual: T.StructType,
                       declared: T.StructType) -> list[tuple]:
    """Differences between two schemas: missing, extra or type changes.

    Names compare ignoring case, nullability is ignored and order does not
    matter. Only schemas are compared; no data is read.
    """
    have = {f.name.lower(): f for f in actual.fields}
    want = {f.name.lower(): f for f in declared.fields}
    rows = []
    for key, field in want.items():
        if key not in have:
            rows.append((model, field.name, "missing", field.dataType.simpleString(), None))
        elif have[key].dataType != field.dataType:
            rows.append((model, field.name, "type", field.dataType.simpleString(),
                         have[key].dataType.simpleString()))
    for key, field in have.items():
        if key not in want:
            rows.append((model, field.name, "extra", None, field.dataType.simpleString()))
    return rows


def differences_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, DIFFERENCE_SCHEMA)


def enforce_contract(df: DataFrame, model: str, declared: T.StructType) -> DataFrame:
    """Return ``df`` in declared column order, or raise when it breaks the contract."""
    problems = schema_differences(model, df.schema, declared)
    if problems:
        raise ContractError(f"{model} breaks its contract: {problems}")
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[df[by_lower[f.name.lower()]].alias(f.name) for f in declared.fields])
