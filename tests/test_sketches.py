"""Approximate answers stay within their stated error of the exact ones."""

from clinicalflow.plans import reports
from compare import duck


def test_distinct_patients_estimate(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = dict(duck(root).execute(
        "SELECT condition_text, count(DISTINCT patient_id) FROM conditions GROUP BY 1").fetchall())
    est = {r[0]: r[1] for r in reports.approx_patients_per_condition(spark, root).collect()}
    assert set(est) == set(exact)
    for text, n in exact.items():
        if n < 40:
            assert abs(est[text] - n) <= 2, text
        else:
            assert abs(est[text] - n) <= 0.05 * n, text


def test_heavy_labels(spark, data_dir):
    root = f"{data_dir}/odd"
    con = duck(root)
    total = con.execute("SELECT count(*) FROM conditions").fetchone()[0]
    exact = dict(con.execute("SELECT condition_text, count(*) FROM conditions GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in reports.approx_top_conditions(spark, root).collect()}
    for text, n in exact.items():
        if n >= 0.01 * total:
            assert text in got and abs(got[text] - n) <= 0.01 * n
        if n < 0.005 * total:
            assert text not in got
