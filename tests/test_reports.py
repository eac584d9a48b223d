"""Reports over stored tables agree with DuckDB statements of the same questions."""

import pytest

from clinicalflow.plans import landing_reports, reports
from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = sorted(
    [(reports, name[:-4].lower()) for name in dir(reports)
     if name.endswith("_SQL") and not name.startswith("_")]
    + [(landing_reports, name[:-4].lower()) for name in dir(landing_reports)
       if name.endswith("_SQL") and not name.startswith("_")],
    key=lambda c: c[1])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, data_dir, sf, module, name):
    root = f"{data_dir}/{sf}"
    got = rows_of_spark(getattr(module, name)(spark, root))
    want = rows_of_duck(duck(root), getattr(module, f"{name.upper()}_SQL"))
    assert_same_rows(got, want)


def test_violation_sample_and_validation(spark, data_dir):
    root = f"{data_dir}/odd"
    con = duck(root)
    checks = {r.check_name: r for r in reports.validate_before_publish(spark, root).collect()}
    assert list(checks) == ["invalid_patient_ids", "orphan_conditions", "orphan_medications"]
    invalid = con.execute("SELECT patient_id FROM patients WHERE patient_id IS NULL OR patient_id = '' "
                          "ORDER BY patient_id NULLS FIRST").fetchall()
    row = checks["invalid_patient_ids"]
    assert row.offenders == len(invalid)
    assert row.sample == [r[0] for r in invalid[:5]]
    assert row.remaining == max(len(invalid) - 5, 0)
    assert row.passed is (len(invalid) == 0)
    orphans = con.execute(
        "SELECT DISTINCT patient_id FROM conditions c WHERE NOT EXISTS "
        "(SELECT 1 FROM patients p WHERE p.patient_id = c.patient_id) "
        "ORDER BY patient_id NULLS FIRST").fetchall()
    one = reports.violation_sample_of(spark, root, "orphan_conditions").collect()[0]
    assert one.offenders == len(orphans)
    assert one.sample == [r[0] for r in orphans[:5]]
    with pytest.raises(ValueError):
        reports.violation_sample_of(spark, root, "no_such_check")


def test_chart_series(spark, data_dir):
    root = f"{data_dir}/odd"
    row = reports.cohort_chart_series(spark, root).collect()[0]
    by_gender = dict(rows_of_spark(reports.gender_by_condition(spark, root)))
    assert row.labels[0] is None or None not in by_gender
    assert len(row.labels) == len(row.counts) == len(by_gender)
    assert row.total == sum(by_gender.values())
    assert [g for g in row.labels if g is not None] == sorted(g for g in row.labels if g is not None)
    empty = reports.cohort_chart_series_of(spark, root, "condition", "no such label").collect()[0]
    assert (empty.labels, empty.counts, empty.total) == ([], [], 0)
    with pytest.raises(ValueError):
        reports.cohort_chart_series_of(spark, root, "procedure", "x")
    series = {r.kind: r for r in reports.top_list_chart_series(spark, root).collect()}
    top = reports.top_conditions(spark, root).orderBy("rank").collect()
    assert series["conditions"].labels == [r.condition_text for r in top]
    assert series["conditions"].counts == sorted(series["conditions"].counts, reverse=True)


def test_gender_share_rounding(spark):
    from clinicalflow.functions.text import half_up_pct
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, 3), (1, 8), (2, 3), (1, 1), (5, 200)], "c long, t long")
    got = [r[0] for r in df.select(half_up_pct(F.col("c"), F.col("t"))).collect()]
    assert got == [33.3, 12.5, 66.7, 100.0, 2.5]


def test_gender_by_medication_rejects_other_kinds(spark, data_dir):
    with pytest.raises(ValueError):
        reports.gender_by_medication_of(spark, f"{data_dir}/sf0.001", "condition", "x")


def test_label_variants_laws(spark, data_dir):
    from clinicalflow.operators.variants import normal_form_py
    rows = reports.label_variants(spark, f"{data_dir}/odd").collect()
    assert rows
    for r in rows:
        assert r.normal_form
        assert len(r.variants) >= 2 and r.variants == sorted(r.variants)
        assert {normal_form_py(v) for v in r.variants} == {r.normal_form}
    assert normal_form_py("  Café  AU  lait ") == "café au lait"


def test_merged_top_conditions_adds_up_spellings(spark, data_dir):
    from clinicalflow.operators.variants import normal_form_py
    from compare import duck
    root = f"{data_dir}/odd"
    counts = dict(duck(root).execute(
        "SELECT condition_text, count(*) FROM conditions GROUP BY 1").fetchall())
    groups = {}
    for text, n in counts.items():
        nf = normal_form_py(text) if text is not None else None
        key = ("n", nf) if nf else ("t", text)
        groups.setdefault(key, []).append((text, n))
    expected = []
    for members in groups.values():
        best = sorted(members, key=lambda m: (-m[1], m[0] is not None, (m[0] or "").encode()))[0][0]
        expected.append((best, sum(n for _, n in members), len(members)))
    expected.sort(key=lambda r: (-r[1], r[0] is not None, (r[0] or "").encode()))
    got = [(r.condition_text, r["count"], r.spellings)
           for r in reports.merged_top_conditions(spark, root).orderBy("rank").collect()]
    assert got == expected[:10]
