"""Ingest bundle files as they land, read as a stream.

Each micro-batch is one ingest run keyed by the batch id: arrivals of
listed names are parsed, checked against the ledger as it stands, and the
ok ones are merged and committed like a batch run, with files ordered by
(fetched_at, file_name).  The ledger stays the truth for what is ingested,
so a rejected arrival does not block a later arrival of the same name, and
a batch replayed after a restart finds its commit and does nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.operators.bundles import parse_bundles, with_fact_counts
from clinicalflow.plans.ingest import merge_ok_files, write_core_batches
from clinicalflow.session import configure, current_load_time, ensure_checkpoint_dir, work_root
from clinicalflow.sources.landing import file_manifest, join_keys
from clinicalflow.sources.store import TableStore
from clinicalflow.streaming.running import table_stream

ARRIVAL_ORDER = ("fetched_at", "file_name")


def classify_arrivals(store: TableStore, batch: DataFrame) -> DataFrame:
    """Parse one micro-batch of arrivals and give each its stream status."""
    arrivals = with_fact_counts(parse_bundles(batch)).dropDuplicates(["file_name", "fetched_at"]).checkpoint()
    names = arrivals.select("file_name").distinct()

    def of_batch(table):  # only the batch's own names are looked up, so stored rows aren't shuffled
        return join_keys(store.read(table), names, "file_name", "left_semi")

    arrivals = arrivals.join(of_batch("stream_arrivals").select("file_name", "fetched_at"),
                             ["file_name", "fetched_at"], "left_anti")
    ledger = of_batch("processed_files").select("file_name").distinct().withColumn("in_ledger", F.lit(True))
    arrivals = arrivals.join(ledger, "file_name", "left")
    first_ok = (arrivals.where((F.col("status") == F.lit("ok")) & F.col("in_ledger").isNull())
                .groupBy("file_name").agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_first_ok")))
    order = F.struct(*ARRIVAL_ORDER)
    rated = arrivals.join(first_ok, "file_name", "left")
    status = (F.when(F.col("in_ledger").isNotNull(), F.lit("skipped"))
              .when(F.col("_first_ok").isNotNull() & (order > F.col("_first_ok")), F.lit("skipped"))
              .otherwise(F.col("status")))
    return rated.withColumn("stream_status", status).drop("in_ledger", "_first_ok")


def listed_arrivals(batch: DataFrame, listing: DataFrame) -> DataFrame:
    """Rows of one micro-batch whose names the listing shows as plain '.json' files.

    Only the listing rows of this batch's names are aggregated: the batch's
    names reach the listing scan as a size-checked broadcast, so the whole
    listing is never shuffled per micro-batch.
    """
    names = batch.select("file_name").distinct()
    listed = join_keys(listing, names, "file_name", "left_semi")
    qualifying = file_manifest(listed).select("file_name")
    return join_keys(batch, qualifying, "file_name", "left_semi")


def ingest_micro_batch(store: TableStore, batch: DataFrame, run_id: str,
                       load_time: dt.datetime, listing: DataFrame | None = None,
                       on_write: Callable[[str], None] | None = None) -> None:
    """Ingest one micro-batch of landed rows (file_name, fetched_at, content).

    Its arrivals and what they add are committed together under ``run_id``, so
    a batch that stopped half way is taken anew and a finished one is skipped.

    With ``listing`` given, rows of names not listed as plain '.json' files
    are ignored.
    """
    if run_id in store.committed_runs():
        return
    ensure_checkpoint_dir(store.spark)
    if listing is not None:
        batch = listed_arrivals(batch, listing)
    rated = classify_arrivals(store, batch).checkpoint(eager=True)
    ok = rated.where(F.col("stream_status") == F.lit("ok"))
    tables, _ = merge_ok_files(store, ok, load_time, ARRIVAL_ORDER)
    is_ok = F.col("stream_status") == F.lit("ok")
    outcomes = rated.select(
        "file_name", "fetched_at", F.col("stream_status").alias("status"),
        F.when(is_ok, F.col("owner_id")).alias("patient_id"),
        F.when(is_ok, F.col("conditions_found")).otherwise(F.lit(0)).cast("long").alias("conditions_added"),
        F.when(is_ok, F.col("medications_found")).otherwise(F.lit(0)).cast("long").alias("medications_added"))
    run_at = F.lit(load_time).cast("timestamp").alias("run_at")
    history = rated.where(F.col("stream_status") != F.lit("skipped")).select(
        "file_name", run_at, F.coalesce("reason", F.lit("ok")).alias("outcome")).distinct()
    rejects = rated.where(F.col("stream_status").isin("error", "no_patient")).select(
        "file_name", "fetched_at", "reason", F.col("rejected_content").alias("content"))
    write_core_batches(store, run_id, {"quarantine": rejects, **tables, "stream_arrivals": outcomes, "ingest_outcomes": history}, on_write)


def _query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the streaming query of a checkpoint folder; it stays over restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def run_ingest_stream(store: TableStore, listing: DataFrame, landing_stream: DataFrame,
                      checkpoint: str,
                      load_time: Callable[[int], dt.datetime] = lambda batch_id: current_load_time()
                      ) -> DataFrame:
    """Run the ingest stream until the landed files available now are processed.

    Returns every arrival's outcome so far.
    """
    spark = store.spark
    configure(spark)
    query = (landing_stream.writeStream
             .option("checkpointLocation", checkpoint)
             .foreachBatch(lambda df, batch_id: ingest_micro_batch(
                 store, df, f"stream-{_query_id(spark, checkpoint)}-{batch_id}", load_time(batch_id), listing))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.read("stream_arrivals")


def stream_summary(arrivals: DataFrame) -> DataFrame:
    """Arrivals and distinct files per stream status."""
    return arrivals.groupBy("status").agg(F.count(F.lit(1)).alias("arrivals"),
                                          F.count_distinct("file_name").alias("files"))


def _run(spark: SparkSession, root: str, job: str, load_time: dt.datetime | None) -> DataFrame:
    configure(spark)
    work = work_root(spark, job)
    store = TableStore(spark, base_dir=root, work_dir=f"{work}/store")
    return run_ingest_stream(store, store.base("file_listing"),
                             table_stream(spark, root, "bundle_files"), f"{work}/checkpoint",
                             lambda batch_id: load_time or current_load_time())


def ingest_bundle_stream(spark, root, load_time=None):
    """Ingest the landed bundles as a stream into a copy-on-write store over ``root``."""
    return _run(spark, root, "ingest_bundle_stream", load_time)


def stream_ingest_summary(spark, root, load_time=None):
    """Arrivals and files per outcome of the bundle ingest stream."""
    return stream_summary(_run(spark, root, "stream_ingest_summary", load_time))
