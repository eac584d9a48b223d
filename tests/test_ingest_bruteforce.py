"""The ingest job against a file-by-file Python statement of the same rules, on real data."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bundle_rules import OPEN, expected_outcome
from clinicalflow.plans.ingest import run_ingest
from clinicalflow.sources.store import TableStore

T = dt.datetime(2026, 8, 1, 0, 0, 0)


def brute_force(root):
    listing = pq.read_table(f"{root}/file_listing.parquet").to_pylist()
    ledger = {r["file_name"] for r in pq.read_table(f"{root}/processed_files.parquet").to_pylist()}
    landed = pq.read_table(f"{root}/bundle_files.parquet").to_pylist()
    stored = pq.read_table(f"{root}/patients.parquet").to_pylist()
    qualifying = {r["file_name"] for r in listing
                  if r["entry_type"] == "file" and r["file_name"].endswith(".json")}
    pending = sorted((n for n in qualifying if n not in ledger), key=lambda n: n.encode("utf-8"))
    latest, ambiguous = {}, set()
    for r in landed:
        n = r["file_name"]
        if n not in latest or r["fetched_at"] > latest[n]["fetched_at"]:
            latest[n] = r
            ambiguous.discard(n)
        elif r["fetched_at"] == latest[n]["fetched_at"] and r["content"] != latest[n]["content"]:
            ambiguous.add(n)
    known = {r["patient_id"] for r in stored if r["patient_id"] is not None}
    outcomes, facts = {}, {"condition": [], "medication": []}
    for n in pending:
        if n not in latest:
            outcomes[n] = ("not_fetched", None, False, 0, 0)
            continue
        j = expected_outcome(latest[n]["content"])
        if j["status"] != "ok":
            outcomes[n] = (j["status"], None, False, 0, 0)
            continue
        pid = j["owner_id"]
        if pid is OPEN:
            ambiguous.add(n)
            pid = None
        added = pid is None or pid not in known
        if pid is not None:
            known.add(pid)
        kinds = [k for _, k, _ in j["facts"]]
        outcomes[n] = ("ok", pid, added, kinds.count("condition"), kinds.count("medication"))
        for pos, kind, text in j["facts"]:
            facts[kind].append((n, pos, pid, text))
    return outcomes, facts, ambiguous


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ingest_matches_brute_force(spark, data_dir, scratch, sf):
    root = f"{data_dir}/{sf}"
    expected, facts, ambiguous = brute_force(root)
    store = TableStore(spark, base_dir=root, work_dir=scratch)
    got = {r.file_name: (r.status, r.patient_id, r.patient_added, r.conditions_added,
                         r.medications_added)
           for r in run_ingest(store, store.base("file_listing"), store.base("bundle_files"), T).collect()}
    assert set(got) == set(expected)
    for name, row in expected.items():
        if name not in ambiguous:
            assert got[name] == row, name
    for kind, table, text_col in (("condition", "conditions", "condition_text"),
                                  ("medication", "medications", "medication_text")):
        base_max = store.base(table).agg(F.max("id")).collect()[0][0] or 0
        new = store.read(table).where(F.col("data_inclusao") == F.lit(T)).orderBy("id")
        rows = [(r.patient_id, r[text_col]) for r in new.collect()]
        if not any(n in ambiguous for n, *_ in facts[kind]):
            assert rows == [(pid, text) for _, _, pid, text in facts[kind]]
            ids = [r.id for r in new.collect()]
            assert ids == list(range(base_max + 1, base_max + 1 + len(ids)))
    ledger_new = {r.file_name for r in store.read("processed_files")
                  .where(F.col("data_inclusao") == F.lit(T)).collect()}
    assert ledger_new == {n for n, r in expected.items() if r[0] == "ok"}
