"""Reports over empty stored tables give the defined empty answers."""

import pytest

from clinicalflow import schemas
from clinicalflow.plans import landing_reports, reports


@pytest.fixture(scope="module")
def empty_root(spark):
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_gender_summary_is_null_without_patients(spark, empty_root):
    assert [tuple(r) for r in reports.gender_summary(spark, empty_root).collect()] == [(None, None, None)]


def test_overview_keeps_gender_rows(spark, empty_root):
    rows = {(r.section, r.label): r["count"] for r in reports.overview_report(spark, empty_root).collect()}
    assert rows == {("gender", "male"): None, ("gender", "female"): None, ("gender", "other"): None}


def test_chart_series_are_empty(spark, empty_root):
    rows = {r.kind: (r.labels, r.counts) for r in reports.top_list_chart_series(spark, empty_root).collect()}
    assert rows == {"conditions": ([], []), "medications": ([], [])}
    pie = reports.cohort_chart_series(spark, empty_root).collect()[0]
    assert (pie.labels, pie.counts, pie.total) == ([], [], 0)


def test_counts_are_zero(spark, empty_root):
    rows = {r.table_name: r.rows for r in reports.table_row_counts(spark, empty_root).collect()}
    assert rows == {"patients": 0, "conditions": 0, "medications": 0, "processed_files": 0, "total": 0}
    assert reports.top_conditions(spark, empty_root).count() == 0
    assert reports.gender_share(spark, empty_root).count() == 0


def test_validation_passes_and_nothing_is_pending(spark, empty_root):
    checks = reports.validate_before_publish(spark, empty_root).collect()
    assert [(c.check_name, c.offenders, c.sample, c.remaining, c.passed) for c in checks] == [
        ("invalid_patient_ids", 0, [], 0, True), ("orphan_conditions", 0, [], 0, True),
        ("orphan_medications", 0, [], 0, True)]
    assert landing_reports.pending_files(spark, empty_root).count() == 0
    assert landing_reports.classify_bundles(spark, empty_root).count() == 0
