"""Publishing core tables and summaries to a target store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicalflow.operators.merge import NullKeyError, upsert_counts
from clinicalflow.plans import publish
from clinicalflow.sources.store import TableStore

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)
T = dt.datetime(2025, 3, 1, 0, 0, 0)


def clean_source(spark, scratch, gender_null=False):
    """A small consistent store (made-up patients and facts)."""
    src = TableStore(spark, work_dir=f"{scratch}/source")
    tables = {
        "patients": spark.createDataFrame(
            [("p1", "male", T0), ("p2", "female", T0), ("p3", None if gender_null else "other", T0)],
            "patient_id string, gender string, data_inclusao timestamp"),
        "conditions": spark.createDataFrame(
            [(10, "p1", "Asthma", T0), (11, "p2", "Asthma", T0), (12, "p2", "Flu", T0)],
            "id bigint, patient_id string, condition_text string, data_inclusao timestamp"),
        "medications": spark.createDataFrame(
            [(5, "p3", "Drug, \"x\"", T0)],
            "id bigint, patient_id string, medication_text string, data_inclusao timestamp"),
        "processed_files": spark.createDataFrame(
            [("a.json", T0), ("b.json", T0)], "file_name string, data_inclusao timestamp"),
    }
    for name, df in tables.items():
        src.write_batch(name, df, "seed")
    src.commit("seed", [(n, "seed", "append") for n in tables])
    return src


def test_publish_copy_then_skip(spark, scratch):
    src = clean_source(spark, scratch)
    target = TableStore(spark, work_dir=f"{scratch}/target")
    status = {r.table_name: (r.exists, r.has_rows) for r in publish.publish_status(target).collect()}
    assert status["all"] == (False, False)
    first = {r.table_name: (r.action, r.rows_copied) for r in publish.publish_tables(src, target, T).collect()}
    assert first == {"patients": ("copied", 3), "conditions": ("copied", 3),
                     "medications": ("copied", 1), "processed_files": ("copied", 2)}
    ids = [r.id for r in target.read("conditions").collect()]
    assert len(set(ids)) == 3 and min(ids) > 0
    assert sorted(r.condition_text for r in target.read("conditions").collect()) == ["Asthma", "Asthma", "Flu"]
    summaries = {(r.summary, r.label): r["count"] for r in publish.summaries_view(target).collect()}
    assert summaries[("conditions", "Asthma")] == 2 and summaries[("gender", "male")] == 1
    second = {r.action for r in publish.publish_tables(src, target, T).collect()}
    assert second == {"skipped"}


def test_publish_blocked_by_validation(spark, scratch, data_dir):
    src = TableStore(spark, base_dir=f"{data_dir}/sf0.001")
    target = TableStore(spark, work_dir=f"{scratch}/target")
    assert {r.action for r in publish.publish_tables(src, target, T).collect()} == {"blocked"}
    assert target.commits() == []
    assert {r.action for r in publish.refresh_publish(src, target).collect()} == {"blocked"}


def test_publish_status_empty_table(spark, scratch):
    src = clean_source(spark, scratch)
    target = TableStore(spark, work_dir=f"{scratch}/target")
    for name in ("patients", "conditions", "processed_files", "medications"):
        df = src.read(name)
        target.write_batch(name, df.limit(0) if name == "medications" else df, "x")
    target.commit("x", [(n, "x", "replace") for n in ("patients", "conditions", "processed_files", "medications")])
    status = {r.table_name: (r.exists, r.has_rows) for r in publish.publish_status(target).collect()}
    assert status["medications"] == (True, False)
    assert status["all"] == (True, False)


def test_refresh_replaces(spark, scratch):
    src = clean_source(spark, scratch)
    target = TableStore(spark, work_dir=f"{scratch}/target")
    publish.publish_tables(src, target, T).collect()
    extra = spark.createDataFrame([("p4", "male", T)], "patient_id string, gender string, data_inclusao timestamp")
    src.write_batch("patients", extra, "more")
    src.commit("more", [("patients", "more", "append")])
    rows = {r.table_name: (r.action, r.rows_copied) for r in publish.refresh_publish(src, target).collect()}
    assert rows["patients"] == ("replaced", 4)
    assert target.read("patients").count() == 4
    assert target.read("conditions").count() == 3


def test_upsert_counts_rule(spark):
    stored = spark.createDataFrame([("a", 5, T0), ("b", 3, T0)], "k string, count bigint, data_inclusao timestamp")
    incoming = spark.createDataFrame([("a", 7), ("c", 4)], "k string, count bigint")
    got = sorted(tuple(r) for r in upsert_counts(stored, incoming, "k", T).collect())
    assert got == [("a", 7, T0), ("b", 3, T0), ("c", 4, T)]


def test_null_gender_blocks_all_summaries(spark, scratch):
    src = clean_source(spark, scratch, gender_null=True)
    target = TableStore(spark, work_dir=f"{scratch}/target")
    with pytest.raises(NullKeyError):
        publish.publish_aggregates(src, target, T)
    assert target.commits() == []
    replaced = publish.replace_summaries(src, target, T).collect()
    genders = {r.label: r["count"] for r in replaced if r.summary == "gender"}
    assert genders == {"male": 1, "female": 1, None: 1}
    assert {r.data_inclusao for r in replaced} == {T}


def test_upsert_twice_equals_once(spark, scratch):
    src = clean_source(spark, scratch)
    target = TableStore(spark, work_dir=f"{scratch}/target")
    once = sorted(tuple(r) for r in publish.publish_aggregates(src, target, T).collect())
    twice = sorted(tuple(r) for r in publish.publish_aggregates(src, target, T).collect())
    assert once == twice


def test_create_tables_makes_empty_tables_once(spark, scratch):
    target = TableStore(spark, work_dir=f"{scratch}/target")
    created = target.create_tables(publish.PUBLISHED)
    assert sorted(created) == sorted(publish.PUBLISHED)
    status = {r.table_name: (r.exists, r.has_rows) for r in publish.publish_status(target).collect()}
    assert status["patients"] == (True, False) and status["all"] == (True, False)
    assert target.create_tables(publish.PUBLISHED) == []


def test_null_gender_leaves_nothing_behind(spark, scratch):
    src = clean_source(spark, scratch, gender_null=True)
    target = TableStore(spark, work_dir=f"{scratch}/target")
    with pytest.raises(NullKeyError):
        publish.publish_tables(src, target, T)
    assert target.commits() == []
    fixed = src.read("patients").na.fill("other", ["gender"]).checkpoint()
    src.write_batch("patients", fixed, "fixed")
    src.commit("fixed", [("patients", "fixed", "replace")])
    assert {r.action for r in publish.publish_tables(src, target, T).collect()} == {"copied"}
    commits = target.commits()
    # Core tables and summaries came together, and a second run writes nothing.
    assert len({c.seq for c in commits}) == 1 and len(commits) == 7
    assert {r.action for r in publish.publish_tables(src, target, T).collect()} == {"skipped"} and target.commits() == commits
