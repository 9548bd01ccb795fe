"""Raw monthly trip files that arrive as a table of text lines.

Each file is taken whole or not at all. Columns are found by the names in the
file's own header, so files may order them differently, lack some or have more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.functions import lenient_timestamp
from tripframe.schemas import DROPOFF_COLUMN, PICKUP_COLUMN, RAW_SCHEMA
from tripframe.sources.csv_files import INTEGER_TEXT, NUMBER_TEXT

_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A comma and the field after it; reads a line once from left to right, so it needs every quote to be closed.
_FIELD = r',((?:[^",]++|"[^"]*+")*+)'


def split_fields(line: Column) -> Column:
    """The fields of a CSV line, without the quotes around them."""
    quote = F.lit('"')
    closed = F.length(F.regexp_replace(line, '[^"]+', "")) % 2 == 0
    quoted = F.when(closed, F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))).otherwise(
        F.split(line, _COMMA_OUTSIDE_QUOTES, -1))
    unquoted = F.transform(quoted, lambda field: F.when(
        F.startswith(field, quote) & F.endswith(field, quote) & (F.length(field) > 1),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), quote)).otherwise(field))
    return F.when(F.contains(line, quote), unquoted).otherwise(F.split(line, ",", -1))


def _typed(text: Column, kind: T.DataType) -> Column:
    """The value of a field; null for a time that is not valid."""
    if isinstance(kind, T.LongType):
        return F.trim(text).try_cast("decimal(38,9)").try_cast("long")
    if isinstance(kind, T.DoubleType):
        return F.trim(text).try_cast("double")
    return lenient_timestamp(text) if isinstance(kind, T.TimestampType) else text


def _unread(service: str) -> Column:
    """Names of the numeric columns whose field is not empty and no such number.

    One small expression goes over all columns. Spelled out for each column, the
    check becomes a method too long for the JVM to compile.
    """
    numeric = [(i, f) for i, f in enumerate(_columns(service)) if isinstance(f.dataType, T.NumericType)]
    columns = F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(i).alias("i"), F.lit(isinstance(f.dataType, T.LongType)).alias("whole"))
                        for i, f in numeric])

    def is_unread(column: Column) -> Column:
        text = F.get("fields", F.get("places", column["i"]))
        too_large = (F.length(text) > 18) & _typed(text, T.LongType()).isNull()
        return F.when(column["whole"], ~text.rlike(INTEGER_TEXT) | too_large).otherwise(~text.rlike(NUMBER_TEXT))

    return F.transform(F.filter(columns, is_unread), lambda column: column["name"])


def _columns(service: str) -> list[T.StructField]:
    return [field for field in RAW_SCHEMA[service].fields if field.name != "source_file"]


def _split(lines: DataFrame, service: str) -> DataFrame:
    """Every line with its ``fields``, null where empty, and what its file's header says:
    its ``width``, the required columns that are ``missing`` and the ``places`` of all columns.

    The headers are one short row per file, so they are broadcast. ``explode``
    makes sure that each line is split once: Spark would otherwise move the
    split into every expression that uses one of the fields.
    """
    required = F.array(F.lit(PICKUP_COLUMN[service]), F.lit(DROPOFF_COLUMN[service]))
    headers = (lines.where("line_no = 1 and trim(line) != ''").select("filename", split_fields(F.col("line")).alias("names"))
               .select("filename", F.size("names").alias("width"), F.array_except(required, "names").alias("missing"),
                       F.array(*[F.array_position("names", f.name).cast("int") - 1 for f in _columns(service)]).alias("places")))
    fields = F.transform(split_fields(F.col("line")), lambda field: F.nullif(field, F.lit("")))
    return (lines.where("line_no = 1 or trim(line) != ''").join(F.broadcast(headers), "filename", "left")
            .select("filename", "line_no", "width", "missing", "places", F.explode(F.array(fields)).alias("fields")))


def _in_months(lines: DataFrame, first_month: str | None, last_month: str | None) -> DataFrame:
    month = F.regexp_extract("filename", r"(\d{4}-\d{2})", 1)
    if first_month:
        lines = lines.where(month >= first_month)
    return lines.where(month <= last_month) if last_month else lines


def refused_files(lines: DataFrame, service: str = "yellow", first_month: str | None = None,
                  last_month: str | None = None) -> DataFrame:
    """Files that cannot be loaded (``filename``) and the first ``reason`` in each.

    A file is refused if it has no header, its header lacks a time column, a
    line has more fields than the header, or a number cannot be read.
    """
    is_data = F.col("line_no") != 1
    unread = _unread(service)
    place = F.concat(F.lit("line "), F.col("line_no"))
    problem = (F.when(F.col("width").isNull(), "no header")
               .when(F.size("missing") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing", ", ")))
               .when(is_data & (F.size("fields") > F.col("width")), F.concat(place, F.lit(": more fields than the header")))
               .when(is_data & (F.size(unread) > 0), F.concat(place, F.lit(": unreadable "), F.array_join(unread, ", "))))
    return (_split(_in_months(lines, first_month, last_month), service)
            .select("filename", "line_no", problem.alias("problem")).where("problem is not null")
            .groupBy("filename").agg(F.min_by("problem", "line_no").alias("reason")))


def read_trip_lines(lines: DataFrame, service: str = "yellow", first_month: str | None = None,
                    last_month: str | None = None, refused: DataFrame | None = None) -> DataFrame:
    """Typed raw trips of all files that are sound as a whole, one row per data line.

    ``lines`` has ``filename``, ``line_no`` (1 is the header) and ``line``.
    Months are given as ``YYYY-MM`` and included. Blank lines give no row; an
    empty field, one missing at the end of a line, one whose column the header
    lacks, and a time that is not valid are null. ``refused`` takes what
    :func:`refused_files` has found, which saves reading the lines for it again.
    """
    if refused is None:
        refused = refused_files(lines, service, first_month, last_month)
    sound = _in_months(lines, first_month, last_month).join(F.broadcast(refused.select("filename")), "filename", "left_anti")
    values = [_typed(F.get("fields", F.get("places", F.lit(i))), f.dataType).alias(f.name) for i, f in enumerate(_columns(service))]
    return (_split(sound, service).where("line_no != 1").select(*values, F.col("filename").alias("source_file"))
            .select(*RAW_SCHEMA[service].names))
