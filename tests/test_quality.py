import pytest
from pyspark.sql import functions as F

from tripframe.operators import quality
from tripframe.operators.contracts import ContractError, enforce_contract, schema_differences
from tripframe.operators.quality import Check
from tripframe.plans import warehouse, warehouse_sql
from tripframe.schemas import FACT_TRIP_CONTRACT
from tests.compare import assert_same_bag, duck

CASES = [
    (warehouse.not_null_checks_job, warehouse_sql.NOT_NULL_CHECKS_SQL),
    (warehouse.unique_checks_job, warehouse_sql.UNIQUE_CHECKS_SQL),
    (warehouse.accepted_values_checks_job, warehouse_sql.ACCEPTED_VALUES_CHECKS_SQL),
    (warehouse.relationship_checks_job, warehouse_sql.RELATIONSHIP_CHECKS_SQL),
    (warehouse.revenue_grain_check_job, warehouse_sql.REVENUE_GRAIN_CHECK_SQL),
    (warehouse.contract_checked_publish_job, warehouse_sql.CONTRACT_CHECKED_PUBLISH_SQL),
    (warehouse.layer_materialization_job, warehouse_sql.LAYER_MATERIALIZATION_SQL),
    (warehouse.warehouse_build_job, warehouse_sql.WAREHOUSE_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_reference_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)


def test_suite_has_38_checks_and_reports_planted_faults(spark, tables):
    rows = warehouse.quality_suite_job(spark, tables).collect()
    assert len(rows) == 38
    assert sorted(r.check_id for r in rows) == list(range(1, 39))
    by = {(r.model, r.test, r.column_name): r for r in rows}
    # Staging keeps null vendors, so that check fails; the union drops them.
    assert not by[("stg_yellow_tripdata", "not_null", "vendor_id")].passed
    assert by[("fact_trip", "not_null", "vendor_id")].passed
    assert by[("dim_zone", "unique", "location_id")].passed


def test_checks_fail_and_pass_on_small_rows(spark):
    # Small rows made up for the test.
    child = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (None, "a"), (9, "z")],
                                  "k long, v string")
    parent = spark.createDataFrame([(1,), (2,), (3,), (3,)], "k long")
    checks = [Check("child", "not_null", "v"), Check("child", "not_null", "k"),
              Check("child", "accepted_values", "v", values=("a", "b")),
              Check("child", "relationships", "k", parent="parent", field="k"),
              Check("parent", "unique", "k"), Check("child", "unique", "v")]
    got = {(r.model, r.test, r.column_name): r.failing for r in
           quality.run_checks({"child": child, "parent": parent}, checks).collect()}
    assert got[("child", "not_null", "v")] == 1
    assert got[("child", "not_null", "k")] == 1
    assert got[("child", "accepted_values", "v")] == 1
    assert got[("child", "relationships", "k")] == 1
    assert got[("parent", "unique", "k")] == 1
    assert got[("child", "unique", "v")] == 1


def test_contract_refuses_a_changed_schema(spark):
    fact = spark.createDataFrame([], FACT_TRIP_CONTRACT)
    assert schema_differences("fact_trip", fact.schema, FACT_TRIP_CONTRACT) == []
    changed = fact.withColumn("total_amount", F.col("total_amount").cast("double")).drop("trip_id") \
        .withColumn("extra_col", F.lit(1))
    problems = {(r[1], r[2]) for r in schema_differences("fact_trip", changed.schema,
                                                           FACT_TRIP_CONTRACT)}
    assert problems == {("total_amount", "type"), ("trip_id", "missing"), ("extra_col", "extra")}
    with pytest.raises(ContractError):
        enforce_contract(changed, "fact_trip", FACT_TRIP_CONTRACT)


@pytest.mark.parametrize("change, problem", [
    (lambda df: df.withColumn("surplus", F.lit(1)), ("surplus", "extra")),
    (lambda df: df.drop("total_amount"), ("total_amount", "missing")),
    (lambda df: df.withColumn("total_amount", F.lit("x")), ("total_amount", "type")),
])
def test_only_models_that_keep_their_contract_are_published(spark, tables, change, problem):
    from tripframe import session
    from tripframe.plans.star import trip_models
    from tripframe.sinks.releases import Releases
    models = trip_models(spark, tables, enforce_contracts=False)
    folder = session.run_dir(spark, "publish-test")
    good = {"fact_trip": models.fact_trip, "mart_trip_enriched": models.mart_trip_enriched}
    assert warehouse.publish_checked(spark, {"mart_trip_enriched": models.mart_trip_enriched.limit(3)}, folder).count() == 0
    found = warehouse.publish_checked(spark, good | {"mart_trip_enriched": change(models.mart_trip_enriched)}, folder).collect()
    assert [(r.model, r.column_name, r.problem) for r in found] == [("mart_trip_enriched", *problem)]
    assert Releases(spark, f"{folder}/fact_trip").read().columns == FACT_TRIP_CONTRACT.names
    last_good = Releases(spark, f"{folder}/mart_trip_enriched")
    assert last_good.versions() == [0] and last_good.read().count() == 3


def test_a_new_trip_column_shows_up_in_the_fact_as_built(spark, tables):
    from tripframe.operators import models
    from tripframe.plans.star import trip_models
    keyed = trip_models(spark, tables).int_trips_cleaned.withColumn("surplus", F.lit(1))
    assert "surplus" in models.fact_trips(keyed, enforce=False).columns
    with pytest.raises(ContractError):
        models.fact_trips(keyed)


def test_warehouse_build_with_deduplication_keeps_one_row_per_group(spark, tables):
    from pyspark.sql import functions as F
    built = warehouse.Warehouse(spark, tables, deduplicate=True).build()
    keyed = built.frames["int_trips_cleaned"]
    groups = keyed.groupBy("vendor_id", "pickup_datetime", "pickup_location_id", "service_type").count()
    assert groups.where(F.col("count") > 1).count() == 0
    assert keyed.count() == groups.count() == built.frames["fact_trip"].count()
