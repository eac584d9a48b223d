"""Watch arriving listings, landings and run outcomes, and report files that need attention.

Both watches keep one small state per file in Spark's checkpointed state store
and write what each micro-batch adds to a folder of its own, so a restart
neither loses nor repeats a report.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clinicalflow.schemas import TABLES
from clinicalflow.session import configure, work_root
from clinicalflow.streaming.running import table_stream

FAILURES = 3


def _run(stream: DataFrame, sink: str, checkpoint: str, mode: str) -> DataFrame:
    """Process what is available now; return all rows that the stream has written so far."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")

    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(write).trigger(availableNow=True).start())
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(sink)


def files_landing_late(listing: DataFrame, landed: DataFrame, ledger: DataFrame, sink: str, checkpoint: str,
                       hours: int = 1) -> DataFrame:
    """Files not yet ingested that had not landed ``hours`` after they were first listed: (file_name, listed_at).

    ``listing`` and ``landed`` are streams, ``ledger`` is a table.  For each
    name the earliest listing and landing are kept.  Both can only get earlier,
    so the least of what was ever written is right in whatever order rows arrive,
    and no row comes too late to count.
    """
    listed = listing.where((F.col("entry_type") == "file") & F.col("file_name").endswith(".json")).select(
        "file_name", "listed_at", F.lit(None).cast("timestamp").alias("landed_at"))
    arrived = landed.where(F.col("file_name").endswith(".json")).select(
        "file_name", F.lit(None).cast("timestamp").alias("listed_at"), F.col("fetched_at").alias("landed_at"))
    earliest = [F.min(c).alias(c) for c in ("listed_at", "landed_at")]
    seen = _run(listed.unionByName(arrived).groupBy("file_name").agg(*earliest), sink, checkpoint, "update")
    deadline = F.col("listed_at") + F.make_interval(hours=F.lit(hours))
    late = seen.groupBy("file_name").agg(*earliest).where(
        F.col("listed_at").isNotNull() & (F.col("landed_at").isNull() | (F.col("landed_at") > deadline)))
    return late.join(ledger.select("file_name"), "file_name", "left_anti").select("file_name", "listed_at")


def _third_failure(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a file's earliest distinct failure times; give its alert when there are enough for the first time."""
    before = list(state.get[0]) if state.exists else []
    if len(before) == FAILURES:
        return
    times = set(before)
    for batch in batches:
        times.update(batch["failed_at"].tolist())
    times = sorted(times)[:FAILURES]
    state.update((times,))
    if len(times) == FAILURES:
        yield pd.DataFrame({"file_name": [key[0]], "first": [times[0]], "last": [times[-1]]})


def repeated_failure_alerts(outcomes: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """One alert per file when its ingest fails for the third time: (file_name, first_failed_at, alerted_at).

    ``outcomes`` is a stream of run outcomes in the order of the runs.  Several
    failures recorded for one run count once; successes in between change nothing.
    """
    failed = outcomes.where("outcome <> 'ok'").select("file_name", F.unix_micros("run_at").alias("failed_at"))
    alerts = failed.groupBy("file_name").applyInPandasWithState(
        _third_failure, "file_name string, first long, last long", "times array<long>", "append", GroupStateTimeout.NoTimeout)
    return _run(alerts, sink, checkpoint, "append").select(
        "file_name", F.timestamp_micros("first").alias("first_failed_at"), F.timestamp_micros("last").alias("alerted_at"))


def files_landing_late_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the listing and the landed files; return the pending files that were an hour late."""
    configure(spark)
    work = work_root(spark, "files_landing_late")
    ledger = spark.read.schema(TABLES["processed_files"]).parquet(f"{root.rstrip('/')}/processed_files.parquet")
    return files_landing_late(table_stream(spark, root, "file_listing"), table_stream(spark, root, "bundle_files"), ledger,
                              f"{work}/seen", f"{work}/checkpoint")


def repeated_failure_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the run outcomes; return the alerts raised."""
    configure(spark)
    work = work_root(spark, "repeated_failure_alerts")
    return repeated_failure_alerts(table_stream(spark, root, "ingest_outcomes"), f"{work}/alerts", f"{work}/checkpoint")
