"""Bring a published copy up to date in one run: load, set blocking rows aside, publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from clinicalflow.operators.quality import CHECKS
from clinicalflow.plans import publish
from clinicalflow.plans.ingest import run_ingest, store_row_counts
from clinicalflow.plans.repair import repair_before_publish
from clinicalflow.sources.store import TableStore


def load_and_publish(store: TableStore, target: TableStore, listing: DataFrame, landed: DataFrame,
                     load_time: dt.datetime | None = None) -> DataFrame:
    """Ingest pending bundles into ``store``, repair it and replace the copy in ``target``.

    Returns for each core table: table_name, rows_before, rows_loaded,
    rows_set_aside and rows_published.  Rejected bundles are quarantined and
    stay pending.  Each step is committed by itself and finds nothing left to do
    when it is repeated, so a run that failed is completed by running again;
    until its last commit the target keeps its tables and summaries.
    """
    counts = lambda: {r["table_name"]: r["rows"] for r in store_row_counts(store).collect()}
    before = counts()
    run_ingest(store, listing, landed, load_time)
    loaded = counts()
    checks = {r["check_name"]: r["count"] for r in repair_before_publish(store).groupBy("check_name").count().collect()}
    set_aside = {table: checks.get(check, 0) for table, check in zip(("patients", "conditions", "medications"), CHECKS)}
    published = publish.replace_all(store, target, load_time)
    rows = [(t, before[t], loaded[t] - before[t], set_aside.get(t, 0), published[t]) for t in publish.PUBLISHED]
    return store.spark.createDataFrame(
        rows, "table_name string, rows_before long, rows_loaded long, rows_set_aside long, rows_published long")
