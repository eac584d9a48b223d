"""Take the rows that block publishing out of the stored tables, and keep them apart."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicalflow.operators import quality
from clinicalflow.schemas import FACT_TABLES, TABLES
from clinicalflow.session import configure, ensure_checkpoint_dir, work_root
from clinicalflow.sources.landing import join_keys
from clinicalflow.sources.store import TableStore


# Ids of no patient that are broadcast; if there are more, the facts are shuffled to them.
BROADCAST_ORPHANS = 1_000_000


def orphan_ids(patients: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """The distinct ids, NULL left out, that facts have but no remaining patient has.

    Only ids are shuffled to find them, and the facts then meet these few.
    """
    ids = None
    for rows in facts.values():
        ids = rows.select("patient_id") if ids is None else ids.union(rows.select("patient_id"))
    return ids.where("patient_id IS NOT NULL").distinct().join(_known_ids(patients), "patient_id", "left_anti").checkpoint()


def rows_to_set_aside(patients: DataFrame, facts: dict[str, DataFrame], orphans: DataFrame) -> DataFrame:
    """Every patient row without an id, and every fact row (by kind) without an id or with one of the ``orphans``."""
    out = quality.invalid_patient_ids(patients).select(
        F.lit("invalid_patient_ids").alias("check_name"), F.lit(None).cast("long").alias("id"),
        "patient_id", F.col("gender").alias("value"), "data_inclusao")
    orphans = orphans.withColumn("_orphan", F.lit(True))
    for kind, rows in facts.items():
        table, text = FACT_TABLES[kind]
        gone = join_keys(rows, orphans, "patient_id", "left", BROADCAST_ORPHANS).where("patient_id IS NULL OR _orphan")
        out = out.unionByName(gone.select(
            F.lit(f"orphan_{table}").alias("check_name"), "id", "patient_id",
            F.col(text).alias("value"), "data_inclusao"))
    return out


def rows_taken_out(store: TableStore, table: str, batch: str) -> DataFrame:
    """The rows of one core table in a batch of ``set_aside_rows``, as they were stored."""
    check = dict(zip(("patients", "conditions", "medications"), quality.CHECKS))[table]
    rows, columns = store.read_batch("set_aside_rows", batch).where(F.col("check_name") == F.lit(check)), TABLES[table].names
    return rows.select(*[F.col(c if c in rows.columns else "value").alias(c) for c in columns])


def _with_id(patients: DataFrame) -> DataFrame:
    return patients.where(F.col("patient_id") != F.lit(""))


def _known_ids(patients: DataFrame) -> DataFrame:
    return _with_id(patients).select("patient_id").distinct()


def repair_before_publish(store: TableStore) -> DataFrame:
    """Set the blocking rows of ``store`` aside and return them; the rows kept pass all integrity checks.

    The rows set aside are added to the table ``set_aside_rows`` in the commit
    that replaces the core tables, so readers see all of the repair or none of
    it.  A store without blocking rows is left as it is.
    """
    configure(store.spark)
    ensure_checkpoint_dir(store.spark)
    commits, run_id = store.commits(), f"repair-{uuid.uuid4().hex}"
    patients = store.read("patients", commits)
    facts = {kind: store.read(table, commits) for kind, (table, _) in FACT_TABLES.items()}
    orphans = orphan_ids(patients, facts)
    store.write_batch("set_aside_rows", rows_to_set_aside(patients, facts, orphans), run_id)
    set_aside = store.read_batch("set_aside_rows", run_id)
    if set_aside.isEmpty():
        return set_aside

    kept = {"patients": _with_id(patients)}
    kept |= {FACT_TABLES[kind][0]: join_keys(rows.where("patient_id IS NOT NULL"), orphans, "patient_id", "left_anti", BROADCAST_ORPHANS)
             for kind, rows in facts.items()}
    for name, rows in kept.items():
        store.write_batch(name, rows, run_id)
    checks = quality.validate_before_publish(*[store.read_batch(name, run_id) for name in kept])
    failed = [r["check_name"] for r in checks.where("not passed").collect()]
    if failed:
        raise RuntimeError(f"rows kept still fail {', '.join(failed)}; the stored tables are unchanged")
    store.commit(run_id, [("set_aside_rows", run_id, "append"), *[(name, run_id, "replace") for name in kept]])
    return set_aside


def repair_before_publish_job(spark, root):
    """Repair a copy-on-write store over ``root``; return the rows set aside."""
    return repair_before_publish(TableStore(spark, base_dir=root, work_dir=work_root(spark, "repair_before_publish")))
