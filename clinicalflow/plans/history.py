"""What changed in the stored tables between two commits, and counts kept current from it.

Two versions of a table share most of their batches.  Only the batches that one
of them has alone are read, so after an append the cost is that of the new rows.
A repair rewrites whole tables, but stores the rows that it took out: these are
read instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicalflow.plans.repair import rows_taken_out
from clinicalflow.session import configure
from clinicalflow.sources.store import TableStore

# The column whose value each audited table shows, and the tables with counts per label.
VALUES = {"patients": "gender", "conditions": "condition_text", "medications": "medication_text", "processed_files": "file_name"}
COUNTED = {"conditions": "conditions", "medications": "medications", "gender": "patients"}


def _steps(store: TableStore, table: str, first: int, last: int) -> list[tuple[DataFrame, int]] | None:
    """What each commit after ``first`` up to ``last`` added (1) or took out (-1); None if one of them doesn't tell."""
    commits, steps = store.commits(until=last), []
    set_aside = {c.run_id: c.batch for c in commits if c.table_name == "set_aside_rows" and c.mode == "append"}
    for c in commits:
        if c.table_name == table and c.seq > first:
            if c.mode == "replace" and c.run_id not in set_aside:
                return None
            steps.append((store.read_batch(table, c.batch), 1) if c.mode != "replace" else
                         (rows_taken_out(store, table, set_aside[c.run_id]), -1))
    return steps


def signed_rows(store: TableStore, table: str, before: int, after: int) -> DataFrame | None:
    """Rows added or taken out in between, with ``copies`` 1 or -1; None if both versions have the same batches.

    Where a table was replaced by other means than a repair, these are all rows
    of the batches that only one version has.
    """
    steps = _steps(store, table, *sorted((before, after)))
    if steps is not None:
        found = None
        for rows, sign in steps:
            rows = rows.withColumn("copies", F.lit(sign if before <= after else -sign).cast("long"))
            found = rows if found is None else found.unionByName(rows)
        return found
    old, new = (store.parts(table, store.commits(until=seq)) for seq in (before, after))
    found = None
    for parts, sign in (([p for p in new if p not in old], 1), ([p for p in old if p not in new], -1)):
        if parts:
            rows = store.read_parts(table, parts).withColumn("copies", F.lit(sign).cast("long"))
            found = rows if found is None else found.unionByName(rows)
    return found


def table_changes(store: TableStore, before: int, after: int) -> DataFrame:
    """Rows of the core tables that commits ``before`` and ``after`` hold unequally often.

    Commits are numbered from 1; 0 is the state before any.  Rows are equal if
    all columns are, NULL equal to NULL, so rows that were only rewritten don't
    appear.  ``copies`` tells how many more of them the later ('added') or
    earlier ('removed') state holds.
    """
    configure(store.spark)
    found = store.spark.createDataFrame([], "table_name string, change string, id long, patient_id string, value string, "
                                            "data_inclusao timestamp, copies long")
    for table, value in VALUES.items():
        rows = signed_rows(store, table, before, after)
        if rows is None:
            continue
        columns = [F.lit(table).alias("table_name"), *[(F.col(c) if c in rows.columns else F.lit(None).cast(t)).alias(c)
                                                       for c, t in (("id", "long"), ("patient_id", "string"))],
                   F.col(value).alias("value"), "data_inclusao"]
        net = rows.groupBy(*[c for c in rows.columns if c != "copies"]).agg(F.sum("copies").alias("copies")).where("copies <> 0")
        change = F.when(F.col("copies") > 0, F.lit("added")).otherwise(F.lit("removed"))
        found = found.unionByName(net.select(*columns, change.alias("change"), F.abs("copies").alias("copies")))
    return found


def last_commit(store: TableStore) -> int:
    return max((c.seq for c in store.commits()), default=0)


def refresh_label_counts(store: TableStore) -> DataFrame:
    """Bring the stored counts per condition, medication and gender to the latest commit.

    Returns (summary, label, count, change), with ``change`` since the counts
    were last stored.  Only rows added or removed since then are counted; the
    first time, all rows are.  The three summaries are stored in one commit
    with the number of the commit that they stand for.  NULL is a label like
    any other, and a label without rows has no count.
    """
    configure(store.spark)
    now = last_commit(store)
    stored = store.read("label_counts", store.commits(until=now))
    as_of = stored.agg(F.max("as_of")).first()[0]
    sums = stored.select("summary", "label", "count", F.lit(0).cast("long").alias("change"))
    changed = as_of is None
    for summary, table in COUNTED.items():
        rows = store.read(table, store.commits(until=now)).withColumn("copies", F.lit(1).cast("long")) if as_of is None else \
            signed_rows(store, table, as_of, now)
        if rows is not None:
            changed = True
            sums = sums.unionByName(rows.groupBy(F.col(VALUES[table]).alias("label")).agg(F.sum("copies").alias("count")).select(
                F.lit(summary).alias("summary"), "label", "count", F.col("count").alias("change")))
    sums = sums.groupBy("summary", "label").agg(F.sum("count").alias("count"), F.sum("change").alias("change")).where("count <> 0")
    if not changed:
        return sums
    run_id = f"counts-{uuid.uuid4().hex}"
    path = f"{store.work_dir}/runs/{run_id}/changes"
    sums.write.parquet(path)
    sums = store.spark.read.schema(sums.schema).parquet(path)
    store.write_batch("label_counts", sums.withColumn("as_of", F.lit(now)), run_id)
    store.commit(run_id, [("label_counts", run_id, "replace")])
    return sums
