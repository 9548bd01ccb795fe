import pytest

from tripframe.plans import ingest, ingest_sql
from tests.compare import assert_same_bag, duck

CASES = [
    (ingest.landing_manifest_job, ingest_sql.LANDING_MANIFEST_SQL),
    (ingest.month_range_scan_job, ingest_sql.MONTH_RANGE_SCAN_SQL),
    (ingest.lineage_columns_job, ingest_sql.LINEAGE_COLUMNS_SQL),
    (ingest.january_clean_job, ingest_sql.JANUARY_CLEAN_SQL),
    (ingest.year_clean_job, ingest_sql.YEAR_CLEAN_SQL),
    (ingest.cleaning_audit_job, ingest_sql.CLEANING_AUDIT_SQL),
    (ingest.required_columns_check_job, ingest_sql.REQUIRED_COLUMNS_CHECK_SQL),
    (ingest.output_assertions_job, ingest_sql.OUTPUT_ASSERTIONS_SQL),
    (ingest.batch_completeness_job, ingest_sql.BATCH_COMPLETENESS_SQL),
    (ingest.seed_lookup_scan_job, ingest_sql.SEED_LOOKUP_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_reference_sql(spark, tables, job, sql):
    assert_same_bag(job(spark, tables), duck(tables), sql)
