"""Incremental ingest of landed bundles into the core tables.

One run:

1. lists qualifying upstream files and drops names already in the ledger;
2. reads and parses the latest landed bytes of the pending names only
   (the parse is checkpointed once and reused by every output);
3. decides each file's outcome (ok / no_patient / error / not_fetched);
4. merges patients (NULL ids always, other ids only when new; the first
   file in order wins), numbers the new fact rows after the stored maximum
   in (file order, entry position), and stamps every row with the load time;
5. writes patients, conditions, medications, the quarantine and finally the
   ledger as batch folders, then commits them together.

A stopped run leaves only uncommitted folders, which readers never see, so
simply running again gives the tables one uninterrupted run would give.
A rerun finds nothing new to add: ingested names are in the ledger, and
rejected names stay pending for a later retry.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clinicalflow.operators.bundles import explode_facts, with_only_facts
from clinicalflow.operators.merge import exclusive_prefix_sums, new_patients
from clinicalflow.session import configure, current_load_time, ensure_checkpoint_dir
from clinicalflow.schemas import TABLES
from clinicalflow.sources.landing import (file_manifest, join_keys, latest_landed, latest_parsed,
                                          pending_files)
from clinicalflow.sources.store import TableStore, read_table

OUTCOME_COLUMNS = ["file_name", "status", "patient_id", "patient_added",
                   "conditions_added", "medications_added"]

# Files of a backlog whose rows are prepared together, before their batches are committed.
FILES_READ_AHEAD = 500_000


@dataclass
class IngestPlan:
    """Lazy pieces of one ingest run, all derived from one checkpointed parse."""

    pending: DataFrame        # file_name
    parsed: DataFrame         # latest parse of each landed pending name
    outcomes: DataFrame       # OUTCOME_COLUMNS
    tables: dict[str, DataFrame]  # the rows to add to each table; patients and facts with their file_name
    rejects: DataFrame        # file_name, fetched_at, reason, content
    history: DataFrame        # file_name, run_at, outcome: what this run adds to the stored history


def merge_ok_files(store: TableStore, ok: DataFrame, load_time: dt.datetime,
                   order_cols: tuple[str, ...] = ("file_name",),
                   commits=None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Rows that ``ok`` files (one parsed row per file) add to the store.

    Returns them by table name, and the names of the files that add a patient.
    Patients: NULL ids always, other ids only if neither stored nor seen in
    an earlier file (by ``order_cols``).  Facts: ids continue after the
    stored maximum, in (file order, entry position).
    """
    commits = store.commits() if commits is None else commits
    ts = F.lit(load_time).cast("timestamp")
    incoming = ok.select("file_name", *[c for c in order_cols if c != "file_name"],
                         F.col("owner_id").alias("patient_id"),
                         F.col("owner_gender").alias("gender"))
    order_col = "file_name" if tuple(order_cols) == ("file_name",) else "_order"
    if order_col == "_order":
        incoming = incoming.withColumn("_order", F.struct(*order_cols))
    added = new_patients(incoming, store.read("patients", commits), order_col)
    added_files = added.select("file_name", F.lit(True).alias("patient_added"))

    # Fact ids: stored maximum + facts in earlier files + rank within the file.
    # Offsets are computed on (order, counts) only, then joined back per file.
    offsets = exclusive_prefix_sums(
        ok.select(*dict.fromkeys(["file_name", *order_cols]), "content_sha256", "conditions_found", "medications_found"),
        list(order_cols), ["conditions_found", "medications_found"])
    numbered = join_keys(ok.select("file_name", "owner_id", "entries"),
                         offsets.select("file_name", "conditions_found_before", "medications_found_before"), "file_name")
    base_cond = F.lit(store.max_id("conditions", commits)).cast("long")
    base_med = F.lit(store.max_id("medications", commits)).cast("long")
    origins = offsets.select(
        "file_name", "content_sha256", (base_cond + F.col("conditions_found_before") + 1).alias("first_condition_id"),
        F.col("conditions_found").alias("conditions"), (base_med + F.col("medications_found_before") + 1).alias("first_medication_id"),
        F.col("medications_found").alias("medications"))

    def facts(kind, text_col, before_col, base):
        rows = explode_facts(
            numbered.select("file_name", "owner_id", "entries", before_col), kind, text_col,
            keep=(before_col,))
        return (rows.select((base + F.col(before_col) + F.col("fact_index") + F.lit(1)).cast("long").alias("id"),
                            "patient_id", text_col, ts.alias("data_inclusao"), "file_name", "position"))

    return {"patients": added.select("patient_id", "gender", "file_name", ts.alias("data_inclusao")),
            "conditions": facts("condition", "condition_text", "conditions_found_before", base_cond),
            "medications": facts("medication", "medication_text", "medications_found_before", base_med),
            "file_facts": origins,
            "processed_files": ok.select("file_name", ts.alias("data_inclusao"))}, added_files


def plan_ingest(store: TableStore, listing: DataFrame, landed: DataFrame,
                load_time: dt.datetime | None = None, names: DataFrame | None = None) -> IngestPlan:
    """Build the lazy outputs of one ingest run over the store's current state.

    ``names`` optionally restricts the run to some pending names (bounded
    batches).  The load time defaults to now.
    """
    spark, load_time = store.spark, load_time or current_load_time()
    configure(spark)
    ensure_checkpoint_dir(spark)
    commits = store.commits()
    ledger_now = store.read("processed_files", commits)
    pending = pending_files(file_manifest(listing), ledger_now)
    if names is not None:
        pending = pending.join(names.select("file_name"), "file_name", "left_semi")
    pending = pending.checkpoint(eager=True)

    parsed = latest_parsed(landed, pending, with_only_facts).checkpoint(eager=True)
    ok = parsed.where(F.col("status") == F.lit("ok"))
    tables, added_files = merge_ok_files(store, ok, load_time, ("file_name",), commits)

    outcomes = (pending.join(parsed.select("file_name", "status", "owner_id",
                                           "conditions_found", "medications_found"),
                             "file_name", "left")
                .join(added_files, "file_name", "left"))
    is_ok = F.col("status") == F.lit("ok")
    outcomes = outcomes.select(
        "file_name",
        F.coalesce(F.col("status"), F.lit("not_fetched")).alias("status"),
        F.when(is_ok, F.col("owner_id")).alias("patient_id"),
        F.coalesce(is_ok & F.col("patient_added"), F.lit(False)).alias("patient_added"),
        F.when(is_ok, F.col("conditions_found")).otherwise(F.lit(0)).cast("long").alias("conditions_added"),
        F.when(is_ok, F.col("medications_found")).otherwise(F.lit(0)).cast("long").alias("medications_added"))

    history = pending.join(parsed.select("file_name", "status", "reason"), "file_name", "left").select(
        "file_name", F.lit(load_time).cast("timestamp").alias("run_at"),
        F.when(F.col("status").isNull(), F.lit("not_fetched"))
         .when(F.col("status") == F.lit("ok"), F.lit("ok")).otherwise(F.col("reason")).alias("outcome"))
    return IngestPlan(
        history=unrecorded(store, history, load_time, commits),
        pending=pending, parsed=parsed, outcomes=outcomes, tables=tables,
        rejects=parsed.where(~is_ok).select("file_name", "fetched_at", "reason", F.col("rejected_content").alias("content")))


def unrecorded(store: TableStore, history: DataFrame, load_time: dt.datetime, commits=None) -> DataFrame:
    """Rows of ``history`` that the stored outcomes lack, so a repeated run time adds nothing twice."""
    same_time = store.read("ingest_outcomes", commits).where(F.col("run_at") == F.lit(load_time).cast("timestamp"))
    return history.join(same_time, ["file_name", "outcome"], "left_anti")


def write_core_batches(store: TableStore, run_id: str, tables: dict[str, DataFrame],
                       on_write: Callable[[str], None] | None = None) -> None:
    """Write the given tables in their order, parents and facts before the ledger; commit them together."""
    entries = []
    for name in tables:
        store.write_batch(name, tables[name], run_id)
        entries.append((name, run_id, "append"))
        if on_write:
            on_write(name)
    store.commit(run_id, entries)


def run_ingest(store: TableStore, listing: DataFrame, landed: DataFrame,
               load_time: dt.datetime | None = None, names: DataFrame | None = None,
               run_id: str | None = None, outcomes_path: str | None = None,
               on_write: Callable[[str], None] | None = None) -> DataFrame:
    """Ingest pending files into ``store`` and return one outcome row per pending name.

    ``on_write`` is called with each table name right after its batch is
    written (before the commit); it lets callers observe progress.  Every
    file's outcome, failures too, is added to the stored ingest outcomes.
    """
    spark = store.spark
    run_id = run_id or uuid.uuid4().hex
    if run_id in store.committed_runs():
        raise ValueError(f"run {run_id} is already committed")
    plan = plan_ingest(store, listing, landed, load_time, names)
    result_path = outcomes_path or f"{store.work_dir}/runs/{run_id}/outcomes"
    plan.outcomes.write.mode("overwrite").parquet(result_path)
    outcomes = spark.read.parquet(result_path)
    ingested = outcomes.where(F.col("status") == F.lit("ok")).limit(1).count() > 0

    tables = plan.tables if ingested else {}
    write_core_batches(store, run_id, {"quarantine": plan.rejects, **tables, "ingest_outcomes": plan.history}, on_write)
    return outcomes.select(*OUTCOME_COLUMNS)


def run_ingest_in_batches(store: TableStore, listing: DataFrame, landed: DataFrame,
                          load_time: dt.datetime | None, batch_size: int,
                          on_write: Callable[[str], None] | None = None,
                          read_ahead: int = FILES_READ_AHEAD) -> DataFrame:
    """Work through the pending backlog in batches of ``batch_size`` names, in name order.

    Each batch has its own folders in the stored tables, and its own commit,
    which is made before the next batch's.  The rows of many batches are
    prepared together, as a Spark job for each batch would take longer than
    its data.  No more than ``FILES_READ_AHEAD`` files are read before their
    batches are committed, so a stopped run loses the work on these at most.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark, load_time = store.spark, load_time or current_load_time()
    configure(spark)
    pending = pending_files(file_manifest(listing), store.read("processed_files"))
    ranked = exclusive_prefix_sums(pending.withColumn("one", F.lit(1)), ["file_name"], ["one"])
    batch = (F.floor(F.col("one_before") / batch_size) + 1).cast("long")
    group = F.floor((batch - 1) / max(1, read_ahead // batch_size)).cast("long")
    run_id = f"backlog-{uuid.uuid4().hex}"
    folder = f"{store.work_dir}/runs/{run_id}"
    ranked.select("file_name", batch.alias("batch"), group.alias("group")).write.parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    last = batches.agg(F.max("group")).collect()[0][0]
    if last is None:
        return spark.createDataFrame([], "file_name string, batch bigint, status string, "
                                     "patient_id string, patient_added boolean, "
                                     "conditions_added bigint, medications_added bigint")
    if last:
        landed = stage_batches(landed, batches.select("file_name", F.col("group").alias("batch")), f"{folder}/landed")
    for g in range(last + 1):
        names = batches.where(F.col("group") == F.lit(g)).select("file_name", "batch")
        own = landed.where(F.col("batch") == F.lit(g)).drop("batch") if last else landed
        plan = plan_ingest(store, listing, own, load_time, names)
        join_keys(plan.outcomes, names, "file_name").write.parquet(f"{folder}/outcomes/group={g}")
        entries: dict[int, list[tuple[str, str, str]]] = {}
        for table, rows in {"quarantine": plan.rejects, **plan.tables, "ingest_outcomes": plan.history}.items():
            written = store.write_batches(table, join_keys(rows, names, "file_name"), f"{run_id}-{g}", "batch")
            for b, path in written.items():
                entries.setdefault(b, []).append((table, path, "append"))
            if on_write:
                on_write(table)
        store.commit_in_turn([(f"{run_id}-{b}", entries[b]) for b in sorted(entries)])
    return spark.read.parquet(f"{folder}/outcomes").select("file_name", "batch", *OUTCOME_COLUMNS[1:])


def stage_batches(landed: DataFrame, batches: DataFrame, path: str) -> DataFrame:
    """Copy the latest landed bytes of the names in ``batches`` into one partition per batch."""
    rows = latest_landed(landed, batches).join(batches, "file_name")
    rows.repartitionByRange("batch", "file_name").write.partitionBy("batch").parquet(path)
    schema = StructType([*TABLES["bundle_files"].fields, StructField("batch", LongType())])
    return landed.sparkSession.read.schema(schema).parquet(path)


# -- jobs over a folder of stored tables ----------------------------------

def _store(spark: SparkSession, root: str, job: str) -> TableStore:
    from clinicalflow.session import work_root
    configure(spark)
    return TableStore(spark, base_dir=root, work_dir=work_root(spark, job))


def _inputs(store: TableStore):
    """The listing and the landed files; a missing one is an error, not an empty table."""
    return tuple(read_table(store.spark, store.base_dir, name) for name in ("file_listing", "bundle_files"))


def ingest_bundles_job(spark, root, load_time=None):
    """Ingest every pending landed bundle into a copy-on-write store over ``root``."""
    store = _store(spark, root, "ingest_bundles")
    listing, landed = _inputs(store)
    return run_ingest(store, listing, landed, load_time)


def ingest_backlog_in_batches_job(spark, root, batch_size=100, load_time=None):
    """Ingest the pending backlog in name-ordered batches of ``batch_size``."""
    store = _store(spark, root, "ingest_backlog")
    listing, landed = _inputs(store)
    return run_ingest_in_batches(store, listing, landed, load_time, batch_size)


def _plan(spark, root, job, load_time=None) -> IngestPlan:
    store = _store(spark, root, job)
    listing, landed = _inputs(store)
    return plan_ingest(store, listing, landed, load_time)


def assign_row_ids(spark, root):
    """Ids the next ingest would give its new condition and medication rows."""
    plan = _plan(spark, root, "assign_row_ids")
    cond = plan.tables["conditions"].select(F.lit("condition").alias("kind"), "id", "file_name", "position")
    med = plan.tables["medications"].select(F.lit("medication").alias("kind"), "id", "file_name", "position")
    return cond.unionByName(med)


def ingest_summary(spark, root):
    """Counts of one ingest run: pending, fetched, not fetched, ingested, no patient, failed."""
    outcomes = _plan(spark, root, "ingest_summary").outcomes

    def n(cond):
        return F.count_if(cond).cast("long")

    s = F.col("status")
    return outcomes.agg(
        F.count(F.lit(1)).alias("pending"),
        n(s != F.lit("not_fetched")).alias("fetched"),
        n(s == F.lit("not_fetched")).alias("not_fetched"),
        n(s == F.lit("ok")).alias("ingested"),
        n(s == F.lit("no_patient")).alias("no_patient"),
        n(s == F.lit("error")).alias("failed"))


def failing_files(history: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Files that failed at ``load_time`` and at an earlier run, and didn't succeed then: how often, since when and why."""
    at_time = history.where(F.col("run_at") == F.lit(load_time).cast("timestamp"))
    history = history.join(at_time.where("outcome = 'ok'").select("file_name"), "file_name", "left_anti")
    failed = history.where(F.col("outcome") != F.lit("ok"))
    now = F.col("run_at") == F.lit(load_time).cast("timestamp")
    return (failed.groupBy("file_name")
            .agg(F.count_distinct("run_at").alias("failed_runs"), F.min("run_at").alias("first_failed_at"),
                 F.max(F.when(now, F.col("outcome"))).alias("outcome"),
                 F.array_sort(F.collect_set("outcome")).alias("all_outcomes"))
            .where(F.col("outcome").isNotNull() & (F.col("failed_runs") > 1)))


def ingest_outcome_history(spark, root, load_time=None):
    """Run an ingest, add its outcomes to the stored history and report the pending files that keep failing."""
    store, load_time = _store(spark, root, "ingest_outcome_history"), load_time or current_load_time()
    run_ingest(store, *_inputs(store), load_time)
    return failing_files(store.read("ingest_outcomes"), load_time)


def insert_new_patients_job(spark, root, load_time=None):
    """Append the pending bundles' new patients to the store; return the inserted rows."""
    store = _store(spark, root, "insert_new_patients")
    listing, landed = _inputs(store)
    plan = plan_ingest(store, listing, landed, load_time)
    run_id = uuid.uuid4().hex
    store.write_batch("patients", plan.tables["patients"], run_id)
    path = f"{store.work_dir}/runs/{run_id}/inserted"
    plan.tables["patients"].write.mode("overwrite").parquet(path)
    store.commit(run_id, [("patients", run_id, "append")])
    return spark.read.parquet(path).select("patient_id", "gender", "file_name", "data_inclusao")


def record_processed_job(spark, root, load_time=None):
    """Append the names of ingestible pending files to the ledger; return the added rows."""
    store = _store(spark, root, "record_processed")
    listing, landed = _inputs(store)
    plan = plan_ingest(store, listing, landed, load_time)
    run_id = uuid.uuid4().hex
    path = f"{store.work_dir}/runs/{run_id}/recorded"
    plan.tables["processed_files"].write.mode("overwrite").parquet(path)
    recorded = spark.read.parquet(path)
    store.write_batch("processed_files", recorded, run_id)
    store.commit(run_id, [("processed_files", run_id, "append")])
    return recorded


def store_row_counts(store: TableStore) -> DataFrame:
    """Rows now in each of the four core tables of ``store``."""
    commits = store.commits()
    parts = [store.read(n, commits).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows")
             for n in ("patients", "conditions", "medications", "processed_files")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
