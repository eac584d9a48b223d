"""Read-only views of the listing, the ledger and the landed bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinicalflow.operators import bundles
from clinicalflow.session import configure, ensure_checkpoint_dir
from clinicalflow.sources import landing
from clinicalflow.sources.store import read_table


def _t(spark, root, name):
    configure(spark)
    return read_table(spark, root, name)


def _pending(spark, root):
    return landing.pending_files(landing.file_manifest(_t(spark, root, "file_listing")),
                                 _t(spark, root, "processed_files"))


def _pending_parsed(spark, root):
    return bundles.with_fact_counts(
        landing.latest_parsed(_t(spark, root, "bundle_files"), _pending(spark, root)))


def file_manifest(spark, root):
    """Distinct names listed upstream as plain '.json' files, with their latest metadata."""
    return landing.file_manifest(_t(spark, root, "file_listing"))


FILE_MANIFEST_SQL = """
SELECT file_name, arg_max(url, listed_at) AS url, arg_max(size_bytes, listed_at) AS size_bytes,
       max(listed_at) AS listed_at
FROM file_listing WHERE entry_type = 'file' AND suffix(file_name, '.json') GROUP BY file_name
"""


def pending_files(spark, root):
    """Qualifying listed names not yet in the ingest ledger."""
    return _pending(spark, root)


PENDING_FILES_SQL = """
SELECT DISTINCT file_name FROM file_listing
WHERE entry_type = 'file' AND suffix(file_name, '.json')
  AND file_name NOT IN (SELECT file_name FROM processed_files WHERE file_name IS NOT NULL)
"""


def read_bundles(spark, root):
    """Per distinct landed row: SHA-256, whether it is one JSON object, and its entry count."""
    landed = landing.landed_with_hash(landing.spread(_t(spark, root, "bundle_files")))
    return bundles.read_bundles(bundles.parse_bundles(landed))


def file_sha256(spark, root):
    """Per distinct landed row: SHA-256 of its bytes and their length."""
    landed = _t(spark, root, "bundle_files")
    return (landed.select("file_name", "fetched_at", F.sha2("content", 256).alias("sha256"),
                          F.length("content").cast("long").alias("size_bytes"))
            .dropDuplicates(["file_name", "fetched_at", "sha256"]))


FILE_SHA256_SQL = """
SELECT DISTINCT file_name, fetched_at, sha256(content) AS sha256, octet_length(content) AS size_bytes
FROM bundle_files
"""


def _kept_parsed(spark, root):
    """The parsed pending bundles, computed once: a filter on them would otherwise repeat the parse per column."""
    ensure_checkpoint_dir(spark)
    return _pending_parsed(spark, root).drop("rejected_content").checkpoint()


def _latest_all(spark, root):
    return landing.latest_parsed(_t(spark, root, "bundle_files"))


def _entry_types(spark, root):
    return landing.latest_parsed(_t(spark, root, "bundle_files"), parse=bundles.parse_entry_types)


def classify_bundles(spark, root):
    """Outcome (ok / no_patient / error) of each pending landed bundle."""
    return bundles.classify_bundles(_pending_parsed(spark, root))


def quarantine_rejects(spark, root):
    """Set aside pending landed bundles that cannot be ingested, with the first reason that applies.

    The rejected files' bytes and reasons are copied to a fresh quarantine
    folder under the shared checkpoint folder; the ledger is not touched, so
    they stay pending for a later retry.
    """
    from clinicalflow.session import work_root
    folder = work_root(spark, "quarantine_rejects")
    rejected = _pending_parsed(spark, root).where(F.col("status") != F.lit("ok"))
    (rejected.select("file_name", "fetched_at", "reason", "size_bytes",
                     F.col("rejected_content").alias("content"))
        .write.mode("overwrite").parquet(f"{folder}/files"))
    return spark.read.parquet(f"{folder}/files").select("file_name", "fetched_at", "reason",
                                                        "size_bytes")


def explode_entries(spark, root):
    """One row per entry of every readable landed bundle, with its resource type."""
    return bundles.explode_entries(_entry_types(spark, root))


def resource_type_profile(spark, root):
    """Entries, files and largest per-file count per resource type in landed bundles."""
    return bundles.resource_type_profile(bundles.explode_entries(_entry_types(spark, root)))


def clean_labels(spark, root):
    """Each raw condition/medication label in landed bundles, cleaned, and whether it is kept."""
    return bundles.clean_labels(_latest_all(spark, root))


def extract_patients(spark, root):
    """Owner (first Patient) of each ingestible pending bundle."""
    return bundles.extract_patients(_kept_parsed(spark, root))


def extract_conditions(spark, root):
    """Cleaned condition rows of each ingestible pending bundle."""
    return bundles.extract_conditions(_kept_parsed(spark, root))


def condition_onsets_by_month(spark, root):
    """When conditions began: cases and patients per condition and month, from every file's latest landing."""
    ensure_checkpoint_dir(spark)
    parsed = _latest_all(spark, root).select("status", "owner_id", "entries")
    return bundles.condition_onsets_by_month(parsed.checkpoint())


def extract_medications(spark, root):
    """Cleaned medication rows of each ingestible pending bundle."""
    return bundles.extract_medications(_kept_parsed(spark, root))


def multi_patient_bundles(spark, root):
    """Ingestible pending bundles with more than one Patient."""
    return bundles.multi_patient_bundles(_kept_parsed(spark, root))


def patient_gender_conflicts(spark, root):
    """Patients whose pending bundles state a gender other than the one that will be kept."""
    incoming = bundles.extract_patients(_kept_parsed(spark, root)).where(F.col("patient_id").isNotNull())
    stated = incoming.groupBy("patient_id").agg(
        F.min_by(F.struct("gender"), "file_name").alias("first"), F.collect_set(F.struct("gender")).alias("genders"),
        F.count("*").alias("files"))
    stored = _t(spark, root, "patients").groupBy("patient_id").agg(F.first(F.struct("gender")).alias("stored"))
    kept = stated.join(stored, "patient_id", "left").withColumn("kept_gender", F.coalesce("stored", "first")["gender"])
    others = F.filter("genders", lambda g: ~g["gender"].eqNullSafe(F.col("kept_gender")))
    return (kept.withColumn("others", F.sort_array(others)).where(F.size("others") > 0)
            .select("patient_id", "kept_gender", F.transform("others", lambda g: g["gender"]).alias("stated_genders"), "files"))


def duplicate_bundle_content(spark, root):
    """Groups of two or more names whose latest landed bytes are identical.

    Bytes are hashed where they are scanned; only (name, time, hash, size)
    rows are shuffled to pick each name's latest landing.
    """
    landed = _t(spark, root, "bundle_files")
    latest = (landed.select("file_name", "fetched_at", F.sha2("content", 256).alias("sha256"),
                            F.length("content").cast("long").alias("size_bytes"))
              .groupBy("file_name")
              .agg(F.max_by(F.struct("sha256", "size_bytes"), F.struct("fetched_at", "sha256")).alias("v"))
              .select("file_name", "v.sha256", "v.size_bytes"))
    return (latest.groupBy("sha256", "size_bytes")
            .agg(F.array_sort(F.collect_list("file_name")).alias("file_names"),
                 F.count(F.lit(1)).alias("files"))
            .where(F.col("files") >= 2)
            .select("sha256", "file_names", "files", "size_bytes"))


def changed_upstream_files(spark, root):
    """Names landed more than once with different bytes, and whether the ledger holds them."""
    landed = _t(spark, root, "bundle_files")
    per_name = (landed.select("file_name", "fetched_at", F.sha2("content", 256).alias("h"))
                .groupBy("file_name")
                .agg(F.count_distinct("h").alias("versions"),
                     F.min("fetched_at").alias("first_fetched"),
                     F.max("fetched_at").alias("last_fetched"))
                .where(F.col("versions") >= 2))
    ledger = _t(spark, root, "processed_files").select("file_name").distinct() \
        .withColumn("in_ledger", F.lit(True))
    return (per_name.join(ledger, "file_name", "left")
            .select("file_name", "versions", "first_fetched", "last_fetched",
                    F.coalesce(F.col("in_ledger"), F.lit(False)).alias("in_ledger")))


CHANGED_UPSTREAM_FILES_SQL = """
SELECT b.file_name, count(DISTINCT sha256(content)) AS versions, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched,
       b.file_name IN (SELECT file_name FROM processed_files WHERE file_name IS NOT NULL) AS in_ledger
FROM bundle_files b GROUP BY b.file_name HAVING count(DISTINCT sha256(content)) >= 2
"""
