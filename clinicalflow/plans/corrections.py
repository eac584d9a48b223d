"""Bring stored facts in line with bundles that changed after they were ingested.

The store keeps, for each file, a hash of the bytes its facts come from and the
ids of these facts.  When a later accepted landing has other bytes, the file's
facts are taken out as a whole and those of the new bytes put in, together with
the new origin, in one commit.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicalflow.operators.bundles import parse_bundles, with_fact_counts
from clinicalflow.plans.ingest import merge_ok_files
from clinicalflow.schemas import FACT_TABLES
from clinicalflow.session import configure, current_load_time, ensure_checkpoint_dir
from clinicalflow.sources.landing import join_keys, landings_of
from clinicalflow.sources.store import TableStore

ID_COLUMNS = {"condition": ("first_condition_id", "conditions"), "medication": ("first_medication_id", "medications")}


def changed_files(landed: DataFrame, origins: DataFrame) -> DataFrame:
    """The latest accepted landing, parsed, of each file in ``origins`` whose bytes are others than stored.

    Only the files that landed with other bytes are parsed, with all their
    landings.  Of different bytes landed at one time, those with the higher hash
    count as later.
    """
    known = origins.select("file_name", F.col("content_sha256").alias("_stored"))
    rows = landings_of(landed, lambda meta: meta.join(known, "file_name").where(F.col("content_sha256") != F.col("_stored")))
    parsed = with_fact_counts(parse_bundles(rows)).where("status = 'ok'").checkpoint()
    last = parsed.groupBy("file_name").agg(F.max(F.struct("fetched_at", "content_sha256")).alias("_last"))
    last = last.join(known, "file_name").where(F.col("_last.content_sha256") != F.col("_stored"))
    last = last.select("file_name", "_last.fetched_at", "_last.content_sha256")
    return parsed.join(last, ["file_name", "fetched_at", "content_sha256"], "left_semi").dropDuplicates(["file_name"])


def stored_facts(store: TableStore, kind: str, origins: DataFrame, commits=None) -> DataFrame:
    """The facts of one kind that the files in ``origins`` gave: file_name and the stored columns."""
    first, count = (F.col(c) for c in ID_COLUMNS[kind])
    ids = origins.where(count > 0).select("file_name", F.explode(F.sequence(first, first + count - 1)).alias("id"))
    return join_keys(store.read(FACT_TABLES[kind][0], commits), ids, "id")


def compare_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per file, how many facts (file_name, kind, patient_id, text) are in both, only in ``old`` and only in ``new``.

    Repeated facts pair off one to one.
    """
    both = old.withColumns({"old": F.lit(1), "new": F.lit(0)}).unionByName(new.withColumns({"old": F.lit(0), "new": F.lit(1)}))
    pairs = both.groupBy("file_name", "kind", "patient_id", "text").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    kept = F.least("old", "new")
    return pairs.groupBy("file_name").agg(F.sum(kept).alias("facts_kept"), F.sum(F.col("old") - kept).alias("facts_removed"),
                                          F.sum(F.col("new") - kept).alias("facts_added"))


def apply_changed_bundles(store: TableStore, landed: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Replace the facts of changed files in ``store``; return one row per such file.

    Columns: file_name, patient_id (the owner now), facts_kept, facts_removed
    and facts_added.  All new fact rows get ids of their own, so a kept fact
    has a new id.  New owners are added to the patients.  Facts of other files,
    and of files whose origin isn't known, stay.  Without changed files nothing
    is written.
    """
    configure(store.spark)
    ensure_checkpoint_dir(store.spark)
    commits, run_id = store.commits(), f"changed-{uuid.uuid4().hex}"
    origins = store.read("file_facts", commits)
    changed = changed_files(landed, origins).checkpoint()
    names = changed.select("file_name")
    tables, _ = merge_ok_files(store, changed, load_time or current_load_time(), ("file_name",), commits)
    replaced = origins.join(names, "file_name", "left_semi").checkpoint()
    old, new, written = None, None, {}
    for kind, (table, text) in FACT_TABLES.items():
        columns = ["file_name", F.lit(kind).alias("kind"), "patient_id", F.col(text).alias("text")]
        gone = stored_facts(store, kind, replaced, commits).checkpoint()
        added = tables[table].select(*columns)
        old = gone.select(*columns) if old is None else old.unionByName(gone.select(*columns))
        new = added if new is None else new.unionByName(added)
        kept = join_keys(store.read(table, commits), gone.select("id"), "id", "left_anti")
        written[table] = kept.unionByName(tables[table].select(*kept.columns))
    # Before the tables are replaced, what they are compared with has to be stored.
    report = names.join(changed.select("file_name", F.col("owner_id").alias("patient_id")), "file_name").join(
        compare_facts(old, new), "file_name", "left").na.fill(0, ["facts_kept", "facts_removed", "facts_added"]).select(
        "file_name", "patient_id", "facts_kept", "facts_removed", "facts_added").checkpoint()
    if report.isEmpty():
        return report
    written["file_facts"] = origins.join(names, "file_name", "left_anti").unionByName(tables["file_facts"])
    store.write_batch("patients", tables["patients"], run_id)
    for table, rows in written.items():
        store.write_batch(table, rows, run_id)
    store.commit(run_id, [("patients", run_id, "append"), *[(table, run_id, "replace") for table in written]])
    return report
