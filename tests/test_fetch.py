"""Fetching pending files writes each whole under its own name, and nothing else."""

import datetime as dt
import os

from clinicalflow.plans.fetch import fetch_pending
from clinicalflow.sources.store import TableStore

T0 = dt.datetime(2025, 1, 1)


def test_fetch_writes_whole_files(spark, scratch):
    # Made-up listing: two fetchable names (one with spaces and an accent), one never landed,
    # one already in the ledger, one not a bundle.
    names = ["a b é.json", "plain.json", "missing.json", "done.json", "notes.txt"]
    listing = spark.createDataFrame(
        [(n, "file", f"https://example.invalid/{n}", 1, T0) for n in names],
        "file_name string, entry_type string, url string, size_bytes bigint, listed_at timestamp")
    remote = spark.createDataFrame(
        [("a b é.json", T0, bytearray(b'{"old": 1}')),
         ("a b é.json", T0 + dt.timedelta(hours=1), bytearray(b'{"new": 2}')),
         ("plain.json", T0, bytearray(b"")),
         ("done.json", T0, bytearray(b"{}")),
         ("notes.txt", T0, bytearray(b"x"))],
        "file_name string, fetched_at timestamp, content binary")
    store = TableStore(spark, work_dir=f"{scratch}/store")
    store.write_batch("processed_files", spark.createDataFrame(
        [("done.json", T0)], "file_name string, data_inclusao timestamp"), "l")
    store.commit("l", [("processed_files", "l", "append")])
    landing = f"{scratch}/landing"
    got = {r.file_name: (r.fetched, r.size_bytes)
           for r in fetch_pending(store, listing, remote, landing).collect()}
    assert got == {"a b é.json": (True, 10), "plain.json": (True, 0), "missing.json": (False, None)}
    assert sorted(os.listdir(landing)) == ["a b é.json", "plain.json"]
    assert open(f"{landing}/a b é.json", "rb").read() == b'{"new": 2}'
    again = {r.file_name: (r.fetched, r.size_bytes)
             for r in fetch_pending(store, listing, remote, landing).collect()}
    assert again == got
    assert sorted(os.listdir(landing)) == ["a b é.json", "plain.json"]


def test_fetched_folder_feeds_the_parser(spark, scratch):
    from clinicalflow.operators.bundles import parse_bundles
    from clinicalflow.sources.landing import landed_files
    listing = spark.createDataFrame(
        [("x y.json", "file", "u", 1, T0)],
        "file_name string, entry_type string, url string, size_bytes bigint, listed_at timestamp")
    # Made-up bundle for the test.
    body = b'{"entry": [{"resource": {"resourceType": "Patient", "id": "p1"}}]}'
    remote = spark.createDataFrame([("x y.json", T0, bytearray(body))],
                                   "file_name string, fetched_at timestamp, content binary")
    store = TableStore(spark, work_dir=f"{scratch}/store")
    fetch_pending(store, listing, remote, f"{scratch}/landing").collect()
    rows = parse_bundles(landed_files(spark, f"{scratch}/landing")).collect()
    assert [(r.file_name, r.status, r.owner_id) for r in rows] == [("x y.json", "ok", "p1")]


def test_landing_folder_stream_feeds_the_ingest(spark, scratch):
    from bundles import GOLDEN, golden_tables
    from clinicalflow.sources.landing import landed_files
    from clinicalflow.streaming.ingest_stream import run_ingest_stream
    listing, _ = golden_tables(spark)
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    for name in ("01.json", "02.json", "09.json"):
        with open(f"{folder}/{name}", "wb") as fh:
            fh.write(GOLDEN[name])
    store = TableStore(spark, work_dir=f"{scratch}/store")
    out = run_ingest_stream(store, listing, landed_files(spark, folder, stream=True),
                            f"{scratch}/checkpoint", lambda batch_id: T0)
    got = {r.file_name: r.status for r in out.collect()}
    assert got == {"01.json": "ok", "02.json": "ok", "09.json": "error"}
    with open(f"{folder}/05.json", "wb") as fh:
        fh.write(GOLDEN["05.json"])
    out = run_ingest_stream(store, listing, landed_files(spark, folder, stream=True),
                            f"{scratch}/checkpoint", lambda batch_id: T0)
    assert {r.file_name: r.status for r in out.collect()}["05.json"] == "ok"
    assert store.read("conditions").count() == 5
    assert sorted(r.patient_id for r in store.read("patients").collect()) == ["p1", "p2"]
