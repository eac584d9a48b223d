"""Setting aside the rows that block publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicalflow.operators import quality
from clinicalflow.plans import publish, repair
from clinicalflow.sources.store import TableStore

T0 = dt.datetime(2025, 1, 1)
CORE = ("patients", "conditions", "medications")


def made_up_store(spark, scratch):
    """Made-up patients and facts: missing, empty and blank ids, orphans, repeated rows."""
    store = TableStore(spark, work_dir=f"{scratch}/store")
    rows = {
        "patients": [("p1", "male", T0), ("p1", "male", T0), (" ", "other", T0), ("", "male", T0), (None, None, T0),
                     (None, None, T0)],
        "conditions": [(1, "p1", "Flu", T0), (1, "p1", "Flu", T0), (2, "", "Flu", T0), (3, None, "Flu", T0),
                       (4, "P1", None, T0), (4, "P1", None, T0), (5, " ", "Flu", T0)],
        "medications": [(1, "gone", "Drug", None), (2, "p1", "Salve", T0)],
    }
    for name, values in rows.items():
        store.write_batch(name, spark.createDataFrame(values, store.base(name).schema), "seed")
    store.commit("seed", [(name, "seed", "append") for name in rows])
    return store


def test_blocking_rows_are_set_aside_and_the_rest_can_be_published(spark, scratch):
    store = made_up_store(spark, scratch)
    got = sorted((tuple(r) for r in repair.repair_before_publish(store).collect()), key=str)
    assert got == sorted([
        ("invalid_patient_ids", None, "", "male", T0),
        ("invalid_patient_ids", None, None, None, T0), ("invalid_patient_ids", None, None, None, T0),
        ("orphan_conditions", 2, "", "Flu", T0), ("orphan_conditions", 3, None, "Flu", T0),
        ("orphan_conditions", 4, "P1", None, T0), ("orphan_conditions", 4, "P1", None, T0),
        ("orphan_medications", 1, "gone", "Drug", None)], key=str)
    assert store.read("set_aside_rows").count() == 8
    assert sorted(tuple(r) for r in store.read("patients").collect()) == [
        (" ", "other", T0), ("p1", "male", T0), ("p1", "male", T0)]
    assert sorted(r.id for r in store.read("conditions").collect()) == [1, 1, 5]
    target = TableStore(spark, work_dir=f"{scratch}/target")
    assert {r.action for r in publish.publish_tables(store, target, T0).collect()} == {"copied"}

    commits = store.commits()
    assert repair.repair_before_publish(store).count() == 0
    assert store.commits() == commits


def test_facts_meet_only_the_ids_of_no_patient(spark, scratch, monkeypatch):
    store = made_up_store(spark, scratch)
    facts = {kind: store.read(f"{kind}s") for kind in ("condition", "medication")}
    orphans = repair.orphan_ids(store.read("patients"), facts)
    assert sorted(r.patient_id for r in orphans.collect()) == ["", "P1", "gone"]
    found = lambda: repair.rows_to_set_aside(store.read("patients"), facts, orphans)
    few = found()
    assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(repair, "BROADCAST_ORPHANS", 0)
    assert sorted(found().collect(), key=str) == sorted(few.collect(), key=str) and few.count() == 8


def test_kept_and_set_aside_rows_add_up(spark, data_dir, scratch):
    store = TableStore(spark, base_dir=f"{data_dir}/odd", work_dir=f"{scratch}/store")
    before = {name: store.read(name).count() for name in CORE}
    gone = {r["check_name"]: r["count"] for r in repair.repair_before_publish(store).groupBy("check_name").count().collect()}
    assert gone
    for name, check in zip(CORE, quality.CHECKS):
        assert store.read(name).count() + gone.get(check, 0) == before[name]
    assert quality.validate_before_publish(*map(store.read, CORE)).where("not passed").count() == 0


def test_a_failed_repair_changes_nothing(spark, scratch, monkeypatch):
    store = made_up_store(spark, scratch)
    monkeypatch.setattr(repair, "_known_ids", lambda patients: patients.select("patient_id").where(F.lit(False)))
    monkeypatch.setattr(repair, "_with_id", lambda patients: patients)
    commits = store.commits()
    with pytest.raises(RuntimeError, match="invalid_patient_ids"):
        repair.repair_before_publish(store)
    assert store.commits() == commits and store.read("set_aside_rows").count() == 0
