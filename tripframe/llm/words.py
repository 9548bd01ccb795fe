"""Words of whole texts as column expressions."""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SPACES = " " * len(_SEPARATORS)


def words(text: Column, lower: bool = False) -> Column:
    """The words of a text in order: runs of ASCII letters and digits and of
    all non-ASCII characters. ``lower`` turns A-Z into small letters. A null
    text has no words. Separators become spaces first, because splitting at a
    plain space is several times faster than at a pattern."""
    old, new = (_SEPARATORS + string.ascii_uppercase, _SPACES + string.ascii_lowercase) if lower else (_SEPARATORS, _SPACES)
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), old, new), " "), "")


def short_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows as a table; they travel with the plan, so no Python worker starts for them."""
    if not rows:
        return spark.createDataFrame([], schema)
    fields = [field.split() for field in schema.split(", ")]
    table = pa.table({name: list(column) for (name, _), column in zip(fields, zip(*rows))})
    return spark.createDataFrame(table).select(*[F.col(name).cast(kind) for name, kind in fields])
