"""Incremental ingest: golden outcomes, reruns, bounded batches, stops and the stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bundles import FETCHED, golden_tables, doc, patient, condition
from clinicalflow.operators.bundles import explode_facts, parse_bundles, with_only_facts
from clinicalflow.plans.ingest import run_ingest, run_ingest_in_batches, store_row_counts
from clinicalflow.sources.store import TableStore
from clinicalflow.streaming.ingest_stream import run_ingest_stream

T = dt.datetime(2025, 2, 1, 12, 0, 0)


def snapshot(store):
    out = {}
    for name, cols in (("patients", ["patient_id", "gender"]),
                       ("conditions", ["id", "patient_id", "condition_text"]),
                       ("medications", ["id", "patient_id", "medication_text"]),
                       ("processed_files", ["file_name"])):
        rows = [tuple(r) for r in store.read(name).select(*cols).collect()]
        out[name] = sorted(rows, key=lambda r: tuple((v is None, "" if v is None else v) for v in r))
    return out


def test_golden_ingest_and_rerun(spark, scratch):
    listing, landed = golden_tables(spark)
    store = TableStore(spark, work_dir=scratch)
    outcomes = {r.file_name: r for r in run_ingest(store, listing, landed, T).collect()}
    assert len(outcomes) == 11
    statuses = [r.status for r in outcomes.values()]
    assert statuses.count("ok") == 5 and statuses.count("no_patient") == 2
    assert statuses.count("error") == 4
    assert outcomes["05.json"].patient_added is False
    assert outcomes["01.json"].patient_added is True
    assert (outcomes["01.json"].conditions_added, outcomes["01.json"].medications_added) == (3, 1)
    counts = {r.table_name: r.rows for r in store_row_counts(store).collect()}
    assert counts == {"patients": 4, "conditions": 7, "medications": 2, "processed_files": 5}
    tables = snapshot(store)
    assert tables["patients"] == sorted([("p1", "male"), ("p2", "female"), ("p3", "unknown"),
                                         ("p4", None)], key=lambda r: (r[0], r[1] or ""))
    assert [r[0] for r in tables["conditions"]] == list(range(1, 8))
    assert [r[0] for r in tables["medications"]] == [1, 2]
    texts = {}
    for _, _, text in tables["conditions"]:
        texts[text] = texts.get(text, 0) + 1
    assert texts == {"Asthma": 4, "Flu (viral)": 2, " ": 1}
    loads = store.read("patients").select("data_inclusao").distinct().collect()
    assert [r[0] for r in loads] == [T]

    again = run_ingest(store, listing, landed, T).collect()
    assert sorted(r.file_name for r in again) == sorted(
        n for n, r in outcomes.items() if r.status != "ok")
    assert all(r.status != "ok" for r in again)
    assert snapshot(store) == tables


def test_entries_without_a_label_are_left_out_before_rows_are_shuffled(spark):
    parsed = parse_bundles(golden_tables(spark)[1]).cache()
    short = with_only_facts(parsed).cache()
    entries = short.selectExpr("inline(entries)")
    assert entries.columns == ["position", "kind", "raw_label"] and entries.where("kind is null or raw_label is null").count() == 0
    for kind in ("condition", "medication"):
        rows = lambda df: sorted(map(str, explode_facts(df.where("status = 'ok'"), kind, "text").collect()))
        assert rows(short) == rows(parsed) != []


def test_ids_continue_stored_sequence(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    store = TableStore(spark, base_dir=root, work_dir=scratch)
    base_max = store.base("conditions").agg(F.max("id")).collect()[0][0]
    run_ingest(store, store.base("file_listing"), store.base("bundle_files"), T).collect()
    new = store.read("conditions").where(F.col("data_inclusao") == F.lit(T)).orderBy("id").collect()
    assert new and new[0].id == base_max + 1
    assert [r.id for r in new] == list(range(base_max + 1, base_max + 1 + len(new)))
    ids = store.read("conditions").select("id")
    assert ids.count() == ids.distinct().count()


@pytest.mark.parametrize("batch_size", [1, 3])
def test_batches_equal_one_run(spark, scratch, batch_size):
    listing, landed = golden_tables(spark)
    one = TableStore(spark, work_dir=f"{scratch}/one")
    whole = {r.file_name: (r.status, r.patient_id, r.patient_added, r.conditions_added)
             for r in run_ingest(one, listing, landed, T).collect()}
    many = TableStore(spark, work_dir=f"{scratch}/many")
    rows = run_ingest_in_batches(many, listing, landed, T, batch_size).collect()
    batched = {r.file_name: (r.status, r.patient_id, r.patient_added, r.conditions_added)
               for r in rows}
    assert batched == whole
    assert max(r.batch for r in rows) == -(-len(rows) // batch_size)
    assert snapshot(many) == snapshot(one)


@pytest.mark.parametrize("read_ahead", [3, 500])
def test_many_batches_take_few_spark_jobs_and_a_commit_each(spark, scratch, read_ahead):
    listing, landed = golden_tables(spark)
    one = TableStore(spark, work_dir=f"{scratch}/one")
    run_ingest(one, listing, landed, T)
    many, writes = TableStore(spark, work_dir=f"{scratch}/many"), []
    rows = run_ingest_in_batches(many, listing, landed, T, 1, on_write=writes.append, read_ahead=read_ahead).collect()
    assert snapshot(many) == snapshot(one)
    assert len(writes) == len(set(writes)) * -(-len(rows) // read_ahead)
    log = many.commits()
    assert len({c.seq for c in log}) == len({c.run_id for c in log}) == len(rows) == 11
    # Each commit adds the next names to the ledger, so that all earlier ones are complete.
    ledger = [{r.file_name for r in many.read("processed_files", many.commits(until=n)).collect()} for n in range(12)]
    ok = sorted(ledger[-1])
    assert len(ok) == 5 and all(found == set(ok[:len(found)]) for found in ledger) and {len(found) for found in ledger} == set(range(6))


@pytest.mark.parametrize("stop_after", ["quarantine", "patients", "conditions", "medications"])
def test_stopped_run_then_rerun_equals_one_run(spark, scratch, stop_after):
    listing, landed = golden_tables(spark)
    clean = TableStore(spark, work_dir=f"{scratch}/clean")
    run_ingest(clean, listing, landed, T).collect()

    class Stop(Exception):
        pass

    def stop(table):
        if table == stop_after:
            raise Stop()

    store = TableStore(spark, work_dir=f"{scratch}/stopped")
    with pytest.raises(Stop):
        run_ingest(store, listing, landed, T, on_write=stop)
    assert snapshot(store)["conditions"] == []
    run_ingest(store, listing, landed, T).collect()
    assert snapshot(store) == snapshot(clean)
    run_ingest(store, listing, landed, T).collect()
    assert snapshot(store) == snapshot(clean)


def _land_files(spark, folder, rows, index):
    df = spark.createDataFrame(rows, "file_name string, fetched_at timestamp, content binary")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{index}")
    import glob
    import os
    import shutil
    src = glob.glob(f"{folder}/part{index}/*.parquet")[0]
    os.makedirs(f"{folder}/bundle_files.parquet", exist_ok=True)
    shutil.copy(src, f"{folder}/bundle_files.parquet/{index:03d}.parquet")


def test_stream_matches_batch_and_restarts(spark, scratch):
    from clinicalflow.streaming.running import table_stream
    listing, landed = golden_tables(spark)
    batch_store = TableStore(spark, work_dir=f"{scratch}/batch")
    run_ingest(batch_store, listing, landed, T).collect()

    rows = sorted(landed.collect(), key=lambda r: r.file_name)
    folder = f"{scratch}/landing"
    _land_files(spark, folder, rows[:5], 0)
    store = TableStore(spark, work_dir=f"{scratch}/stream")
    checkpoint = f"{scratch}/checkpoint"

    def run():
        return run_ingest_stream(store, listing, table_stream(spark, folder, "bundle_files", 1),
                                 checkpoint, lambda batch_id: T)

    first = run().collect()
    assert len(first) == 5
    _land_files(spark, folder, rows[5:], 1)
    # A later arrival of an ingested name is skipped; a rejected name may be retried.
    late = [("01.json", FETCHED + dt.timedelta(days=1), bytearray(doc(patient("p1"), condition("X")))),
            ("09.json", FETCHED + dt.timedelta(days=1), bytearray(doc(patient("p7", "other"))))]
    _land_files(spark, folder, late, 2)
    final = {(r.file_name, r.fetched_at): r.status for r in run().collect()}
    assert final[("01.json", FETCHED + dt.timedelta(days=1))] == "skipped"
    assert final[("09.json", FETCHED)] == "error"
    assert final[("09.json", FETCHED + dt.timedelta(days=1))] == "ok"
    expected = snapshot(batch_store)
    got = snapshot(store)
    assert got["conditions"] == expected["conditions"]
    assert got["medications"] == expected["medications"]
    assert set(got["patients"]) == set(expected["patients"]) | {("p7", "other")}
    assert set(got["processed_files"]) == set(expected["processed_files"]) | {("09.json",)}
    again = run().collect()
    assert len(again) == len(final)
    assert snapshot(store) == got


def test_compaction_keeps_rows_and_ids(spark, scratch):
    listing, landed = golden_tables(spark)
    store = TableStore(spark, work_dir=scratch)
    run_ingest(store, listing, landed, T).collect()
    before = snapshot(store)
    store.compact(["patients", "conditions", "medications", "processed_files"], partitions=2)
    assert snapshot(store) == before
    assert store.max_id("conditions") == 7
    run_ingest(store, listing, landed, T).collect()
    assert snapshot(store) == before


def test_backlog_batches_equal_one_run_on_landed_data(spark, scratch, data_dir):
    root = f"{data_dir}/sf0.001"
    one = TableStore(spark, base_dir=root, work_dir=f"{scratch}/one")
    whole = {r.file_name: tuple(r)[1:] for r in
             run_ingest(one, one.base("file_listing"), one.base("bundle_files"), T).collect()}
    many = TableStore(spark, base_dir=root, work_dir=f"{scratch}/many")
    rows = run_ingest_in_batches(many, many.base("file_listing"), many.base("bundle_files"), T, 16).collect()
    batched = {r.file_name: (r.status, r.patient_id, r.patient_added, r.conditions_added,
                             r.medications_added) for r in rows}
    assert batched == whole
    assert max(r.batch for r in rows) == -(-len(rows) // 16)
    assert snapshot(many) == snapshot(one)
