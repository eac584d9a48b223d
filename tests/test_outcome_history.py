"""Stored ingest outcomes, replayed micro-batches and large documents, on the made-up bundles."""

import datetime as dt

import pytest

from bundles import golden_tables
from clinicalflow.operators.bundles import parse_bundles
from clinicalflow.plans.ingest import failing_files, run_ingest, stage_batches
from clinicalflow.sources.store import TableStore
from clinicalflow.streaming.ingest_stream import ingest_micro_batch
from test_ingest import snapshot

T1, T2 = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 8)


def test_failures_are_kept_and_reported(spark, scratch):
    listing, landed = golden_tables(spark)
    store = TableStore(spark, work_dir=scratch)
    run_ingest(store, listing, landed.where("file_name <> '07.json'"), T1)
    assert failing_files(store.read("ingest_outcomes"), T1).count() == 0
    for _ in range(2):  # the same run time again changes nothing
        run_ingest(store, listing, landed, T2)
        assert store.read("ingest_outcomes").count() == 11 + 6
        got = {r.file_name: (r.failed_runs, r.first_failed_at, r.outcome, r.all_outcomes)
               for r in failing_files(store.read("ingest_outcomes"), T2).collect()}
        assert got == {
            "06.json": (2, T1, "no_patient", ["no_patient"]), "07.json": (2, T1, "no_patient", ["no_patient", "not_fetched"]),
            "08.json": (2, T1, "label", ["label"]), "09.json": (2, T1, "syntax", ["syntax"]),
            "10.json": (2, T1, "shape", ["shape"]), "11.json": (2, T1, "shape", ["shape"])}


@pytest.mark.parametrize("stop_after", ["patients", "processed_files", "stream_arrivals"])
def test_replayed_micro_batch_loses_nothing(spark, scratch, stop_after):
    listing, landed = golden_tables(spark)
    whole, store = (TableStore(spark, work_dir=f"{scratch}/{x}") for x in ("whole", "stopped"))
    ingest_micro_batch(whole, landed, "q-0", T1, listing)

    def stop(table):
        if table == stop_after:
            raise RuntimeError("stopped on purpose")
    with pytest.raises(RuntimeError):
        ingest_micro_batch(store, landed, "q-0", T1, listing, on_write=stop)
    assert store.commits() == []
    for run in ("q-0", "q-0", "other-0"):  # a replay, a finished batch, and a new checkpoint on the same store
        ingest_micro_batch(store, landed, run, T1, listing)
        assert snapshot(store) == snapshot(whole)
        assert store.read("stream_arrivals").count() == 11


def test_documents_beyond_one_variant_parse_alike(spark):
    # Made-up documents with every kind of root and entry.
    odd = [b"[]", b"3", b'"{"', b" \n{}", b"null", b'{"entry": {"a": 1}}', b'{"entry": {}}', b'{"entry": ""}', b'{"entry": "{}"}', b'{"entry": "["}',
           b'{"entry": null}', b'{"entry": []}', b'{"entry": 1} {}', b'{"entry": [1]}', b'{"entry": NaN}', b'{"entry": 1, "entry": []}', b""]
    landed = golden_tables(spark)[1].unionByName(spark.createDataFrame(
        [(f"odd{n:02}.json", T1, bytearray(x)) for n, x in enumerate(odd)], "file_name string, fetched_at timestamp, content binary"))
    columns = ["file_name", "readable", "entry_count", "has_entry_array", "status", "reason", "owner_id", "patient_count"]
    rows = lambda limit: {r.file_name: r for r in parse_bundles(landed, one_variant_bytes=limit).select(*columns).collect()}
    small, large = rows(1 << 20), rows(-1)
    assert {n: (small[n], large[n]) for n in small if small[n] != large[n]} == {}
    assert small["10.json"].reason == "shape"


def test_a_batch_reads_only_its_own_partition(spark, scratch):
    _, landed = golden_tables(spark)
    batches = spark.createDataFrame([("01.json", 1), ("02.json", 2), ("03.json", 2)], "file_name string, batch long")
    staged = stage_batches(landed, batches, f"{scratch}/landed").where("batch = 2")
    assert {r.file_name for r in staged.collect()} == {"02.json", "03.json"}
    assert "PartitionFilters: [isnotnull(batch" in staged._jdf.queryExecution().executedPlan().toString()


def test_streams_read_tables_of_several_files(spark, scratch, data_dir):
    from clinicalflow.plans import reports
    from clinicalflow.streaming import running
    spark.read.parquet(f"{data_dir}/odd/conditions.parquet").repartition(3).write.parquet(f"{scratch}/conditions.parquet")
    got = running.stream_top_conditions(spark, scratch).orderBy("rank").collect()
    assert got == reports.top_conditions(spark, scratch).orderBy("rank").collect() and len(got) == 10


def test_streams_leave_other_datasets_alone(spark, scratch, data_dir):
    from clinicalflow.plans import reports
    from clinicalflow.streaming import running
    patients = spark.read.parquet(f"{data_dir}/odd/patients.parquet")
    for name in ("patients", "patients_2024", "patients2"):
        patients.write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda df: {(r.gender, r["count"]) for r in df.collect()}
    assert rows(running.stream_gender_counts(spark, scratch)) == rows(reports.gender_counts(spark, scratch))


def test_a_success_at_the_same_time_ends_a_failure(spark):
    history = spark.createDataFrame([("a", T1, "syntax"), ("a", T2, "syntax"), ("a", T2, "ok"), ("b", T1, "shape"), ("b", T2, "label")],
                                    "file_name string, run_at timestamp, outcome string")
    assert [r.file_name for r in failing_files(history, T2).collect()] == ["b"]


def test_missing_table_is_an_error(spark, scratch):
    from clinicalflow.plans import reports
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        reports.top_conditions(spark, f"{scratch}/nowhere").collect()
