"""Months of onset, erasing patients and loading to the published copy, on made-up bundles with every expected row."""

import datetime as dt
import json

import pytest

from bundles import condition, doc, golden_tables, medication, patient
from clinicalflow import schemas
from clinicalflow.operators.bundles import condition_onsets_by_month, parse_bundles
from clinicalflow.plans import publish, release
from clinicalflow.plans.erasure import erase_patients
from clinicalflow.plans.ingest import run_ingest
from clinicalflow.sources.landing import file_manifest, pending_files
from clinicalflow.sources.store import TableStore

T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def landing(spark, files):
    return spark.createDataFrame([(name, T0, bytearray(content)) for name, content in files], schemas.BUNDLE_FILES)


def test_months_of_onset(spark):
    def began(text, onset):
        entry = condition(text)
        entry["resource"]["onsetDateTime"] = onset
        return entry

    files = [("a.json", doc(patient("p1"), began("Flu", "2024-03-31T23:59:59-05:00"), began("Flu", "2024-03"), began("Flu", "2024-13-01"), condition("Flu"))),
             ("b.json", doc(patient("p2"), began("Flu", "2024-03-01"), began("Flu", 202403), began("Gout", {"2024-03": 1}), began("", "2024-03-01"))),
             ("c.json", doc(patient(), began("Gout", "2024-12-01"))),
             ("d.json", doc(began("Gout", "2024-12-01")))]
    assert rows(condition_onsets_by_month(parse_bundles(landing(spark, files)))) == sorted([
        ("Flu", "2024-03", 3, 2), ("Flu", None, 3, 2), ("Gout", None, 1, 1), ("Gout", "2024-12", 1, 0)], key=str)


def test_erased_patients_leave_nothing_behind(spark, scratch):
    files = [("a.json", doc(patient("p1", "male"), condition("Flu"), medication("Drug"))),
             ("b.json", doc(patient("p2", "male"), patient("p1"), patient("p3"), condition("Gout"))),
             ("c.json", doc(patient("p4", "male"), condition("Flu"))),
             ("bad.json", json.dumps({"entry": [patient("p1"), {"resource": None}]}).encode()),
             ("cut.json", b'{"entry": [{"resource": {"resourceType": "Patient", "id": "p1"')]
    store = TableStore(spark, work_dir=scratch)
    store.write_batch("bundle_files", landing(spark, files), "seed")
    store.commit("seed", [("bundle_files", "seed", "append")])
    listing = spark.createDataFrame([(name, "file", None, 1, T0) for name, _ in files], schemas.FILE_LISTING)
    run_ingest(store, listing, store.read("bundle_files"), T0)
    assert {r.file_name for r in store.read("quarantine").collect()} == {"bad.json", "cut.json"}

    ids = spark.createDataFrame([("p1",), ("p1",), ("p3",), ("P4",), (None,)], "patient_id string")
    assert rows(erase_patients(store, ids, T1)) == [("P4", 0, 0, 0, 0), ("p1", 1, 1, 1, 3), ("p3", 0, 0, 0, 1)]
    names = lambda table: sorted(r.file_name for r in store.read(table).collect())
    assert {r.patient_id for r in store.read("patients").collect()} == {"p2", "p4"}
    assert names("bundle_files") == ["c.json", "cut.json"] and names("quarantine") == ["cut.json"] and names("file_facts") == ["c.json"]
    assert names("processed_files") == ["a.json", "b.json", "bad.json", "c.json"]
    assert rows(pending_files(file_manifest(listing), store.read("processed_files"))) == [("cut.json",)]
    assert any("/patients/" in folder for folder in store.unread_folders())

    commits = store.commits()
    assert {r[1:] for r in rows(erase_patients(store, ids, T1))} == {(0, 0, 0, 0)} and store.commits() == commits


def test_load_and_publish(spark, scratch, monkeypatch):
    listing, landed = golden_tables(spark)
    store, target = TableStore(spark, work_dir=f"{scratch}/store"), TableStore(spark, work_dir=f"{scratch}/target")
    seed = {"patients": [("p1", "male", T0), (None, "male", T0)], "conditions": [(1, "p1", "Flu", T0), (2, "gone", "Flu", T0)]}
    for name, values in seed.items():
        store.write_batch(name, spark.createDataFrame(values, schemas.TABLES[name]), "seed")
    store.commit("seed", [(name, "seed", "append") for name in seed])

    def fail(*args):
        raise OSError("no space left")

    with monkeypatch.context() as patched:
        patched.setattr(publish, "_commit_summaries", fail)
        with pytest.raises(OSError):
            release.load_and_publish(store, target, listing, landed, T1)
    assert target.commits() == []
    seen = {r.table_name: tuple(r)[1:] for r in release.load_and_publish(store, target, listing, landed, T1).collect()}
    assert all(loaded == aside == 0 and before == published for before, loaded, aside, published in seen.values())

    fresh = TableStore(spark, work_dir=f"{scratch}/fresh")
    for name, values in seed.items():
        fresh.write_batch(name, spark.createDataFrame(values, schemas.TABLES[name]), "seed")
    fresh.commit("seed", [(name, "seed", "append") for name in seed])
    first = {r.table_name: tuple(r)[1:] for r in release.load_and_publish(fresh, target, listing, landed, T1).collect()}
    assert first["patients"] == (2, 3, 1, 4) and first["conditions"][2] == 1 and first["processed_files"] == (0, 5, 0, 5)
    assert all(published == before + loaded - aside for before, loaded, aside, published in first.values())
    for name, columns in {"patients": ["patient_id", "gender"], "conditions": ["patient_id", "condition_text"], "processed_files": ["file_name"]}.items():
        assert rows(target.read(name).select(*columns)) == rows(fresh.read(name).select(*columns))
    assert target.read("gender_stats").count() == fresh.read("patients").select("gender").distinct().count()
