"""Data-quality checks that return their failures as DataFrames.

Row-level checks of one model are folded into a single aggregation, so a
model is scanned once however many of its columns are checked. Relationship
checks match keys against size-checked broadcast parents, never shuffling
the checked model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripframe.operators.joins import bounded_broadcast


@dataclass(frozen=True)
class Check:
    """One declared check of one model column.

    ``test`` is not_null, unique, accepted_values, relationships or
    unique_combination. ``values`` lists accepted values; ``parent`` and
    ``field`` name the parent model and its key for relationships;
    ``columns`` lists the grain of a unique combination.
    """

    model: str
    test: str
    column: str
    values: tuple[str, ...] = ()
    parent: str = ""
    field: str = ""
    columns: tuple[str, ...] = ()


def _unpivot(one_row: DataFrame, entries: list[tuple[str, ...]], value_names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``c0, c1, ...`` into one row per entry."""
    structs = [F.struct(*[F.lit(v).alias(f"k{j}") for j, v in enumerate(entry)],
                        F.col(f"c{i}").cast("long").alias("n"))
               for i, entry in enumerate(entries)]
    exploded = one_row.select(F.explode(F.array(*structs)).alias("e"))
    return exploded.select(*[F.col(f"e.k{j}").alias(name) for j, name in enumerate(value_names)],
                           F.col("e.n").alias("failing"))


def row_conditions(df: DataFrame, checks: list[Check], parents: dict[str, DataFrame]) -> tuple[DataFrame, list[Column]]:
    """What makes a row fail each row-level check, and ``df`` with the columns that this needs.

    not_null fails on nulls; accepted_values on non-null values outside the
    list; relationships on non-null keys that equal no parent key. No row is
    added or lost.
    """
    scanned = df
    conditions = []
    for i, check in enumerate(checks):
        col = F.col(check.column)
        if check.test == "not_null":
            conditions.append(col.isNull())
        elif check.test == "accepted_values":
            conditions.append(col.isNotNull() & ~col.isin(list(check.values)))
        elif check.test == "relationships":
            flag = f"_matched_{i}"
            parent = (parents[check.parent].select(F.col(check.field).alias(f"_key_{i}"))
                      .where(F.col(f"_key_{i}").isNotNull()).distinct()
                      .withColumn(flag, F.lit(True)))
            scanned = scanned.join(bounded_broadcast(parent), col == F.col(f"_key_{i}"), "left")
            conditions.append(col.isNotNull() & F.col(flag).isNull())
        else:
            raise ValueError(f"not a row-level check: {check.test}")
    return scanned, conditions


def row_check_failures(df: DataFrame, checks: list[Check],
                       parents: dict[str, DataFrame]) -> DataFrame:
    """Failing row counts of the row-level checks of one model, in one scan:
    ``model, test, column_name, failing``."""
    scanned, conditions = row_conditions(df, checks, parents)
    counts = scanned.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conditions)])
    entries = [(c.model, c.test, c.column) for c in checks]
    return _unpivot(counts, entries, ["model", "test", "column_name"])


def watch(df: DataFrame, checks: list[Check] = ()) -> tuple[DataFrame, Observation]:
    """Count the rows of ``df``, and those that fail not_null and accepted_values
    checks, while something else reads or writes it.

    After that action the observation holds ``rows`` and one count per check, named by
    :func:`counter`. The counts are exact if the action reads ``df`` without a shuffle, as a
    plain write does: Spark then takes each task's counts once even if the task is repeated.
    """
    _, conditions = row_conditions(df, checks, {})
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(bad).alias(counter(check)) for check, bad in zip(checks, conditions)]), seen


def counter(check: Check) -> str:
    return f"{check.test}__{check.column}"


def unique_failures(df: DataFrame, check: Check) -> DataFrame:
    """Number of distinct non-null values held by more than one row."""
    col = F.col(check.column)
    repeated = (df.where(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failing")).select(
        F.lit(check.model).alias("model"), F.lit(check.test).alias("test"),
        F.lit(check.column).alias("column_name"), "failing")


def accepted_value_offenders(df: DataFrame, check: Check) -> DataFrame:
    """Each non-null value outside the accepted list, with its row count."""
    col = F.col(check.column)
    return (df.where(col.isNotNull() & ~col.isin(list(check.values)))
            .groupBy(col.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("failing_rows"))
            .select(F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
                    "value", "failing_rows"))


def duplicate_combinations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` (null matching null) held by more than one row."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def combination_failures(df: DataFrame, check: Check) -> DataFrame:
    return duplicate_combinations(df, list(check.columns)).agg(
        F.count(F.lit(1)).cast("long").alias("failing")).select(
        F.lit(check.model).alias("model"), F.lit(check.test).alias("test"),
        F.lit(check.column).alias("column_name"), "failing")


def run_checks(models: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run declared checks: ``check_id, model, test, column_name, failing, passed``.

    Row-level checks run one scan per model; unique and grain checks run one
    aggregation each.
    """
    parts = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.test in ("not_null", "accepted_values", "relationships"):
            by_model.setdefault(c.model, []).append(c)
        elif c.test == "unique":
            parts.append(unique_failures(models[c.model], c))
        elif c.test == "unique_combination":
            parts.append(combination_failures(models[c.model], c))
    for model, model_checks in by_model.items():
        parts.append(row_check_failures(models[model], model_checks, models))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return number_checks(result, checks)


def number_checks(results: DataFrame, checks: list[Check]) -> DataFrame:
    """Give each result its check's place in the declared order, and whether it passed."""
    rows = [(i + 1, c.model, c.test, c.column) for i, c in enumerate(checks)]
    ids = results.sparkSession.createDataFrame(rows, "check_id long, model string, test string, column_name string")
    return (results.join(F.broadcast(ids), ["model", "test", "column_name"])
            .select("check_id", "model", "test", "column_name", "failing",
                    (F.col("failing") == 0).alias("passed")))
