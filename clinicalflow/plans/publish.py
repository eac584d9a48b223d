"""Publishing the core tables and the summary tables to a target store.

A target is a :class:`TableStore` of its own.  Copies and summary versions
are written as batch folders and made visible by one commit, so readers of
the target see either the previous or the new tables, never a mix, and a
failed job leaves the target unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.operators import counts, quality
from clinicalflow.operators.merge import NullKeyError, require_non_null_keys, upsert_counts
from clinicalflow.schemas import SUMMARY_TABLES
from clinicalflow.session import configure, current_load_time, work_root
from clinicalflow.sources.store import TableStore

LOG = logging.getLogger(__name__)

PUBLISHED = ("patients", "conditions", "medications", "processed_files")


def publish_status(target: TableStore) -> DataFrame:
    """Per core table: exists and has_rows; plus 'all' (namespace and all four with rows).

    At most one row of each table is read.
    """
    spark = target.spark
    commits = target.commits()
    namespace = bool(commits)
    committed = {c.table_name for c in commits}
    rows = []
    for name in PUBLISHED:
        exists = namespace and name in committed
        has_rows = exists and target.read(name, commits).limit(1).count() > 0
        rows.append((name, exists, has_rows))
    rows.append(("all", namespace and all(r[1] for r in rows), all(r[2] for r in rows)))
    return spark.createDataFrame(rows, "table_name string, exists boolean, has_rows boolean")


def is_published(target: TableStore) -> bool:
    return bool(publish_status(target).where("table_name = 'all'").collect()[0]["has_rows"])


def _with_fresh_ids(facts: DataFrame) -> DataFrame:
    """Give fact rows new unique ids from 1, with gaps; they are numbered where they are read."""
    return facts.withColumn("id", F.monotonically_increasing_id() + F.lit(1))


def _write_core(source: TableStore, target: TableStore, run_id: str) -> dict[str, int]:
    """Write the four tables (parents first) as batches that a commit can put in place of the old ones; count their rows."""
    commits = source.commits()
    written = {}
    for name in ("patients", "processed_files", "conditions", "medications"):
        df = source.read(name, commits)
        if name in ("conditions", "medications"):
            df = _with_fresh_ids(df)
        target.write_batch(name, df, run_id)
        written[name] = target.spark.read.parquet(target.batch_path(name, run_id)).count()
    return written


def _action_rows(spark, action: str, written: dict[str, int] | None = None) -> DataFrame:
    rows = [(n, action, int((written or {}).get(n, 0))) for n in PUBLISHED]
    return spark.createDataFrame(rows, "table_name string, action string, rows_copied bigint")


def _validation_failed(source: TableStore) -> bool:
    commits = source.commits()
    checks = quality.validate_before_publish(source.read("patients", commits),
                                             source.read("conditions", commits),
                                             source.read("medications", commits))
    return checks.where(~F.col("passed")).limit(1).count() > 0


def publish_tables(source: TableStore, target: TableStore,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """Copy the core tables unless the target is already published; then publish summaries.

    Order: publish status, validation (any offender blocks), copy with
    parents first, then the summary upsert.  The copies and the summaries become
    visible in one commit, so a failing write or a NULL summary key raises
    and leaves the target as it was.
    """
    spark, run_id = source.spark, uuid.uuid4().hex
    configure(spark)
    if is_published(target):
        return _action_rows(spark, "skipped")
    if _validation_failed(source):
        return _action_rows(spark, "blocked")
    summaries = upserted_summaries(source, target, load_time)
    written = _write_core(source, target, run_id)
    _commit_summaries(target, summaries, run_id, tuple(written))
    return _action_rows(spark, "copied", written)


def refresh_publish(source: TableStore, target: TableStore) -> DataFrame:
    """Replace the target's four tables with the current source tables, even if published."""
    spark = source.spark
    configure(spark)
    if _validation_failed(source):
        return _action_rows(spark, "blocked")
    run_id = uuid.uuid4().hex
    written = _write_core(source, target, run_id)
    target.commit(run_id, [(name, run_id, "replace") for name in written])
    return _action_rows(spark, "replaced", written)


# -- summaries ---------------------------------------------------------------

def _current_values(source: TableStore) -> dict[str, DataFrame]:
    commits = source.commits()
    cond = counts.top_labels(source.read("conditions", commits), "condition_text")
    med = counts.top_labels(source.read("medications", commits), "medication_text")
    gender = counts.gender_counts(source.read("patients", commits))
    return {"conditions": cond.select("condition_text", "count"),
            "medications": med.select("medication_text", "count"),
            "gender": gender}


def _current_summaries(source: TableStore, load_time: dt.datetime | None) -> dict[str, DataFrame]:
    """The current values as whole summary tables, stamped with the load time."""
    ts = F.lit(load_time or current_load_time()).cast("timestamp")
    return {summary: df.withColumn("data_inclusao", ts) for summary, df in _current_values(source).items()}


def summaries_view(target: TableStore) -> DataFrame:
    """The three summary tables of ``target`` as (summary, label, count, data_inclusao)."""
    commits = target.commits()
    parts = [target.read(table, commits).select(F.lit(summary).alias("summary"),
                                                F.col(key).alias("label"), "count", "data_inclusao")
             for summary, (table, key) in SUMMARY_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _commit_summaries(target: TableStore, new_versions: dict[str, DataFrame], run_id: str | None = None,
                      with_tables: tuple[str, ...] = ()) -> None:
    """Write new summary versions and commit them together with tables already written under ``run_id``."""
    run_id = run_id or uuid.uuid4().hex
    entries = [(table, run_id, "replace") for table in with_tables]
    for summary, df in new_versions.items():
        table, _ = SUMMARY_TABLES[summary]
        target.write_batch(table, df, run_id)
        entries.append((table, run_id, "replace"))
    target.commit(run_id, entries)


def upserted_summaries(source: TableStore, target: TableStore, load_time: dt.datetime | None = None,
                       which: tuple[str, ...] = tuple(SUMMARY_TABLES)) -> dict[str, DataFrame]:
    """The chosen summaries of ``target`` with the current values of ``source``; raises ``NullKeyError`` if a new key is NULL."""
    values, load_time = _current_values(source), load_time or current_load_time()
    commits = target.commits()
    for summary in which:
        _, key = SUMMARY_TABLES[summary]
        require_non_null_keys(values[summary], key, f"{summary} summary")
    new_versions = {}
    for summary in which:
        table, key = SUMMARY_TABLES[summary]
        new_versions[summary] = upsert_counts(target.read(table, commits), values[summary], key, load_time)
    return new_versions


def upsert_summaries(source: TableStore, target: TableStore, load_time: dt.datetime | None = None,
                     which: tuple[str, ...] = tuple(SUMMARY_TABLES)) -> None:
    """Upsert the current values into the chosen summaries in one commit, or write nothing if a new key is NULL."""
    _commit_summaries(target, upserted_summaries(source, target, load_time, which))


def publish_aggregates(source: TableStore, target: TableStore,
                       load_time: dt.datetime | None = None) -> DataFrame:
    """Upsert both top-10 lists and the gender counts together; return the summaries after."""
    upsert_summaries(source, target, load_time)
    return summaries_view(target)


def replace_summaries(source: TableStore, target: TableStore,
                      load_time: dt.datetime | None = None) -> DataFrame:
    """Rewrite all three summaries to exactly the current values (NULL gender kept)."""
    _commit_summaries(target, _current_summaries(source, load_time))
    return summaries_view(target)


def replace_all(source: TableStore, target: TableStore, load_time: dt.datetime | None = None) -> dict[str, int]:
    """Replace core tables and summaries of ``target`` in one commit; return the rows of each core table.

    Raises if the source fails an integrity check; the target then stays as it was.
    """
    if _validation_failed(source):
        raise ValueError("the stored tables fail an integrity check; nothing was published")
    run_id = uuid.uuid4().hex
    written = _write_core(source, target, run_id)
    _commit_summaries(target, _current_summaries(source, load_time), run_id, tuple(written))
    return written


# -- jobs over a folder of stored tables --------------------------------------

def _stores(spark: SparkSession, root: str, job: str) -> tuple[TableStore, TableStore]:
    configure(spark)
    source = TableStore(spark, base_dir=root)
    target = TableStore(spark, base_dir=root, work_dir=work_root(spark, job))
    return source, target


def publish_tables_job(spark, root, target_dir=None, load_time=None):
    """Publish the stored tables to ``target_dir`` (a fresh folder by default)."""
    configure(spark)
    source = TableStore(spark, base_dir=root)
    target = TableStore(spark, work_dir=target_dir or work_root(spark, "publish_tables"))
    return publish_tables(source, target, load_time)


def refresh_publish_job(spark, root, target_dir=None):
    """Replace the published copies in ``target_dir`` with the current stored tables."""
    configure(spark)
    source = TableStore(spark, base_dir=root)
    target = TableStore(spark, work_dir=target_dir or work_root(spark, "refresh_publish"))
    return refresh_publish(source, target)


def _guarded(job, source, target, load_time):
    try:
        return job(source, target, load_time)
    except NullKeyError as exc:
        LOG.warning("summary write refused, tables unchanged: %s", exc)
        return summaries_view(target)


def publish_aggregates_job(spark, root, load_time=None):
    """Upsert current top lists and gender counts into the stored summaries (all or none)."""
    source, target = _stores(spark, root, "publish_aggregates")
    return _guarded(publish_aggregates, source, target, load_time)


def replace_summaries_job(spark, root, load_time=None):
    """Rewrite the stored summaries from scratch with the current values."""
    source, target = _stores(spark, root, "replace_summaries")
    return replace_summaries(source, target, load_time)


def _upsert_one(spark, root, summary, load_time):
    source, target = _stores(spark, root, f"upsert_{summary}")
    table, key = SUMMARY_TABLES[summary]
    try:
        upsert_summaries(source, target, load_time, (summary,))
    except NullKeyError as exc:
        LOG.warning("summary write refused, table unchanged: %s", exc)
    return target.read(table).select(key, "count", "data_inclusao")


def upsert_condition_summary_job(spark, root, load_time=None):
    """Upsert the current top-10 conditions into the stored condition summary."""
    return _upsert_one(spark, root, "conditions", load_time)


def upsert_medication_summary_job(spark, root, load_time=None):
    """Upsert the current top-10 medications into the stored medication summary."""
    return _upsert_one(spark, root, "medications", load_time)


def upsert_gender_stats_job(spark, root, load_time=None):
    """Upsert current patient counts per gender into the stored gender summary."""
    return _upsert_one(spark, root, "gender", load_time)
