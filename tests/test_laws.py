"""Relations between query results that must hold on any data."""

import datetime as dt

from pyspark.sql import functions as F

from bundles import golden_tables
from clinicalflow.operators import bundles as B
from clinicalflow.operators import counts
from clinicalflow.plans import ingest, landing_reports, reports
from clinicalflow.plans.ingest import run_ingest
from clinicalflow.sources.store import TableStore


def test_shares_sum_to_one_hundred(spark, data_dir):
    rows = reports.gender_share_all_conditions(spark, f"{data_dir}/odd").collect()
    by_text = {}
    for r in rows:
        by_text.setdefault(r.condition_text, []).append(r)
    for text, group in by_text.items():
        assert abs(sum(r.pct for r in group) - 100.0) <= 0.1 * len(group) + 1e-9, text
        assert sum(r["count"] for r in group) == group[0].total


def test_ingest_summary_adds_up(spark, data_dir):
    s = ingest.ingest_summary(spark, f"{data_dir}/odd").collect()[0]
    assert s.ingested + s.no_patient + s.failed == s.fetched
    assert s.fetched + s.not_fetched == s.pending
    assert s.pending == landing_reports.pending_files(spark, f"{data_dir}/odd").count()


def test_profile_counts_are_consistent(spark, data_dir):
    root = f"{data_dir}/odd"
    entries = landing_reports.explode_entries(spark, root)
    profile = landing_reports.resource_type_profile(spark, root)
    assert profile.agg(F.sum("entries")).collect()[0][0] == entries.count()
    patients = spark.read.parquet(f"{root}/patients.parquet").where(F.col("patient_id").isNotNull())
    unique_ids = patients.count() == patients.select("patient_id").distinct().count()
    for r in reports.patients_per_label(spark, root).collect():
        assert r.distinct_ids <= r.occurrences
        if unique_ids:
            assert r.cohort_patients <= r.distinct_ids


def test_row_ids_laws(spark, data_dir):
    rows = ingest.assign_row_ids(spark, f"{data_dir}/sf0.001").collect()
    for kind in ("condition", "medication"):
        mine = sorted((r.file_name.encode(), r.position, r.id) for r in rows if r.kind == kind)
        ids = [m[2] for m in mine]
        assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_bad_file_changes_no_other_rows(spark, scratch):
    listing, landed = golden_tables(spark)
    t = dt.datetime(2025, 5, 1)
    clean = TableStore(spark, work_dir=f"{scratch}/clean")
    run_ingest(clean, listing, landed, t).collect()
    # A made-up broken bundle whose name sorts first.
    extra_listing = listing.unionByName(spark.createDataFrame(
        [("00.json", "file", "u", 3, t)], listing.schema))
    extra_landed = landed.unionByName(spark.createDataFrame(
        [("00.json", t, bytearray(b'{"entry": [{"resource": {"resourceType": "Patient", "id": "z"}}, 7]}'))],
        landed.schema))
    dirty = TableStore(spark, work_dir=f"{scratch}/dirty")
    out = {r.file_name: r.status for r in run_ingest(dirty, extra_listing, extra_landed, t).collect()}
    assert out["00.json"] == "error"
    for name in ("patients", "conditions", "medications", "processed_files"):
        a = sorted(map(tuple, clean.read(name).collect()), key=str)
        b = sorted(map(tuple, dirty.read(name).collect()), key=str)
        assert a == b, name


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    conditions = spark.read.parquet(f"{data_dir}/odd/conditions.parquet")
    one = counts.top_labels(conditions.coalesce(1), "condition_text").collect()
    many = counts.top_labels(conditions.repartition(13, "patient_id"), "condition_text").collect()
    assert one == many
    landed = spark.read.parquet(f"{data_dir}/sf0.001/bundle_files.parquet")
    a = sorted(map(tuple, B.parse_bundles(landed.coalesce(1)).select("file_name", "fetched_at", "status").collect()))
    b = sorted(map(tuple, B.parse_bundles(landed.repartition(7)).select("file_name", "fetched_at", "status").collect()))
    assert a == b
