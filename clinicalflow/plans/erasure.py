"""Erase patients on request from the stored tables and the landed bundles."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicalflow.operators.bundles import parse_bundles
from clinicalflow.session import configure, current_load_time, ensure_checkpoint_dir
from clinicalflow.sources.landing import join_keys, spread
from clinicalflow.sources.store import TableStore

COUNTED = ("patients", "conditions", "medications")
BY_PATIENT = (*COUNTED, "set_aside_rows")
BY_FILE = ("bundle_files", "quarantine", "file_facts")


def patients_named(landed: DataFrame) -> DataFrame:
    """Every patient id that a readable landed bundle names, with the file: distinct (file_name, patient_id).

    All landings of a file and all its Patient entries count, not only the owner.
    """
    patients = F.filter("entries", lambda e: e["is_patient"] & e["patient_id"].isNotNull())
    named = parse_bundles(spread(landed)).select("file_name", F.transform(patients, lambda e: e["patient_id"]).alias("ids"))
    return named.checkpoint().select("file_name", F.explode("ids").alias("patient_id")).distinct()


def erase_patients(store: TableStore, patient_ids: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Erase the patients in ``patient_ids`` (patient_id) from ``store``; return what was removed for each id.

    Their stored rows go, and every landed file that names one of them, with
    its quarantined copies.  The names of these files enter the ledger, so they
    are never pending again.  All of it becomes visible in one commit.  Ids are
    compared exactly; NULL names nobody.  Without anything to erase nothing is
    written.

    Columns: patient_id, patients_removed, conditions_removed,
    medications_removed (stored rows) and files_removed (distinct names; a file
    with two listed patients counts for both).  Earlier versions of the tables
    stay in storage until the folders of ``store.unread_folders()`` are removed.
    """
    spark, commits, run_id = store.spark, store.commits(), f"erase-{uuid.uuid4().hex}"
    configure(spark)
    ensure_checkpoint_dir(spark)
    ids = patient_ids.select("patient_id").where("patient_id is not null").distinct().checkpoint()
    landed = store.read("bundle_files", commits)
    copies = store.read("quarantine", commits).select(*landed.columns)
    found = [join_keys(patients_named(rows), ids, "patient_id", "left_semi") for rows in (landed, copies)]
    files = reduce(DataFrame.union, found).distinct().checkpoint()
    names = files.select("file_name").distinct().checkpoint()

    removed, entries = [files.groupBy("patient_id").agg(F.count("*").alias("files_removed"))], []
    for table in (*BY_PATIENT, *BY_FILE):
        rows, (keys, on) = store.read(table, commits), (ids, "patient_id") if table in BY_PATIENT else (names, "file_name")
        gone = join_keys(rows, keys, on, "left_semi")
        if table in COUNTED:
            removed.append(gone.groupBy("patient_id").agg(F.count("*").alias(f"{table}_removed")))
        if not gone.isEmpty():
            store.write_batch(table, join_keys(rows, keys, on, "left_anti"), run_id)
            entries.append((table, run_id, "replace"))
    if entries:
        unlisted = names.join(store.read("processed_files", commits), "file_name", "left_anti")
        store.write_batch("processed_files", unlisted.withColumn("data_inclusao", F.lit(load_time or current_load_time())), run_id)
        store.commit(run_id, [*entries, ("processed_files", run_id, "append")])
    report = reduce(lambda left, right: left.join(right, "patient_id", "left"), removed, ids)
    return report.na.fill(0).select("patient_id", *[f"{table}_removed" for table in COUNTED], "files_removed")
