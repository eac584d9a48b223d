"""The upstream listing, the ingest ledger and the landed bundle bytes.

Content is the largest data by far, so every step that only needs names or
times reads metadata columns (Parquet column pruning keeps ``content`` out of
the scan), and bytes are read only for the names a job actually needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicalflow.operators.bundles import parse_bundles

# Largest key set joined by broadcast; beyond it a shuffle join is used.
BROADCAST_KEY_ROWS = 250_000


def file_manifest(listing: DataFrame) -> DataFrame:
    """One row per distinct name listed as a plain file ending in '.json' (case-sensitive).

    url and size_bytes come from the latest qualifying listing row.
    """
    files = listing.where((F.col("entry_type") == F.lit("file"))
                          & F.col("file_name").endswith(".json"))
    latest = F.max_by(F.struct("url", "size_bytes"), "listed_at")
    return (files.groupBy("file_name")
            .agg(latest.alias("m"), F.max("listed_at").alias("listed_at"))
            .select("file_name", F.col("m.url").alias("url"),
                    F.col("m.size_bytes").alias("size_bytes"), "listed_at"))


def pending_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Qualifying names not in the ledger, compared byte for byte."""
    return (manifest.select("file_name")
            .join(ledger.select("file_name"), "file_name", "left_anti"))


def join_keys(big: DataFrame, keys: DataFrame, on, how: str = "inner",
              max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Join ``big`` to a key set, broadcasting the keys only when their count is small.

    The key count is checked with one action on the (small, metadata-only)
    key plan; above the bound the join shuffles both sides instead.
    """
    if keys.count() <= max_broadcast_rows:
        return big.join(F.broadcast(keys), on, how)
    return big.join(keys, on, how)


def latest_landed_keys(bundle_files: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """(file_name, fetched_at) of the latest landing of each name, from metadata only."""
    meta = bundle_files.select("file_name", "fetched_at")
    if names is not None:
        meta = meta.join(names.select("file_name"), "file_name", "left_semi")
    return meta.groupBy("file_name").agg(F.max("fetched_at").alias("fetched_at"))


ROW_ID = ["_row_file", "_row_index"]


def _with_row_ids(bundle_files: DataFrame) -> DataFrame | None:
    """Add each row's physical identity (Parquet file and row number), if the source has one."""
    try:
        return bundle_files.withColumns({
            "_row_file": F.col("_metadata.file_path"),
            "_row_index": F.col("_metadata.row_index")})
    except AnalysisException:
        return None


def spread(df: DataFrame, min_partitions: int | None = None, fan_out: int = 8) -> DataFrame:
    """Spread a scan with few partitions over more tasks before CPU-heavy parsing.

    Large inputs already have many scan splits and pass through untouched;
    a small file with few row groups would otherwise be parsed by one or
    two tasks.  The target is the cluster's parallelism (or
    ``min_partitions``), but never more than ``fan_out`` times the scan's
    own partitions, so a tiny input on a big cluster stays a few tasks.
    Apply it to a plain scan: counting a scan's partitions only lists files.
    """
    spark = df.sparkSession
    current = df.rdd.getNumPartitions()
    target = min(min_partitions or spark.sparkContext.defaultParallelism, current * fan_out)
    if current < target:
        return df.repartition(target)
    return df


def _latest_rows(meta: DataFrame, names: DataFrame | None) -> DataFrame:
    """The row identity of each name's latest landing (optionally only of ``names``)."""
    if names is not None:
        meta = meta.join(names.select("file_name"), "file_name", "left_semi")
    pick = F.max_by(F.struct(*ROW_ID), F.struct("fetched_at", *ROW_ID))
    return (meta.groupBy("file_name").agg(pick.alias("_k"))
            .select(*[F.col(f"_k.{c}").alias(c) for c in ROW_ID]))


def _only_files_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Limit a scan to the Parquet files that hold ``chosen`` rows; the list has one path per file."""
    files = [r[0] for r in chosen.select("_row_file").distinct().collect()]
    return rows.where(F.col("_row_file").isin(files))


def landings_of(bundle_files: DataFrame, choose: Callable[[DataFrame], DataFrame],
                max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """All landed rows of the few files that ``choose`` picks, spread for parsing.

    ``choose`` gets every landing's file_name, fetched_at and content_sha256 and
    returns the wanted file names.  They are broadcast unless they are many, so
    that the bytes of the other files are neither shuffled nor sorted.
    """
    meta = landed_with_hash(bundle_files).select("file_name", "fetched_at", "content_sha256")
    names = choose(meta).select("file_name").distinct().checkpoint()
    return join_keys(bundle_files, names, "file_name", "left_semi", max_broadcast_rows).repartition(
        bundle_files.sparkSession.sparkContext.defaultParallelism)


def latest_landed(bundle_files: DataFrame, names: DataFrame | None = None,
                  max_broadcast_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Exactly one landed row per name (optionally only ``names``): its latest landing.

    The choice is made on metadata alone: each row's physical identity
    (Parquet file and row number) competes by (fetched_at, identity), so
    rows repeated at the same time resolve deterministically and no bytes
    are shuffled to drop them.  Bytes are then selected by identity with a
    size-checked broadcast join.  Sources without row identities fall back
    to a join on (file_name, fetched_at) plus a de-duplication.
    """
    rows = _with_row_ids(bundle_files)
    if rows is None:
        keys = latest_landed_keys(bundle_files, names)
        joined = join_keys(spread(bundle_files), keys, ["file_name", "fetched_at"], "inner",
                           max_broadcast_rows)
        return joined.dropDuplicates(["file_name"])
    chosen = _latest_rows(rows.select("file_name", "fetched_at", *ROW_ID), names)
    return join_keys(_only_files_of(rows, chosen), chosen, ROW_ID, "left_semi", max_broadcast_rows).drop(*ROW_ID)


def latest_parsed(bundle_files: DataFrame, names: DataFrame | None = None,
                  shorten: Callable[[DataFrame], DataFrame] = lambda parsed: parsed,
                  parse: Callable[[DataFrame], DataFrame] = parse_bundles) -> DataFrame:
    """Parse the latest landed bytes of each name (optionally only of ``names``).

    Only Parquet files with a wanted row are read.  Their rows are parsed in
    the task that reads them, and the small parse result, not the bytes, is
    then joined to the wanted rows.  ``shorten`` can make it smaller before,
    and another ``parse`` can read less of each bundle.
    """
    rows = _with_row_ids(bundle_files)
    if rows is None:
        return shorten(parse(latest_landed(bundle_files, names)))
    chosen = _latest_rows(rows.select("file_name", "fetched_at", *ROW_ID), names)
    parsed = shorten(parse(spread(_only_files_of(rows, chosen))))
    return parsed.join(chosen, ROW_ID, "left_semi").drop(*ROW_ID)


def landed_with_hash(bundle_files: DataFrame) -> DataFrame:
    """Every landed row with the lower-case hex SHA-256 of its bytes."""
    return bundle_files.withColumn("content_sha256", F.sha2(F.col("content"), 256))


def landed_files(spark, folder: str, stream: bool = False) -> DataFrame:
    """Landed bundle files of a folder as (file_name, fetched_at, content).

    Plain files ending in '.json' (case-sensitive, not recursive) are read
    with Spark's ``binaryFile`` source; the modification time stands for the
    landing time and the name is the last segment of the path, as written.  Spark
    file sources skip names starting with '_' or '.', so such files must be
    landed through a table instead.  With ``stream=True`` the folder is read
    as a file stream that picks up new files as they land.
    """
    from clinicalflow.schemas import TABLES
    reader = spark.readStream if stream else spark.read
    reader = reader.format("binaryFile").option("pathGlobFilter", "*.json")
    if stream:
        reader = reader.schema("path string, modificationTime timestamp, length long, content binary")
    files = reader.load(folder)
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return files.select(name.alias("file_name"),
                        F.col("modificationTime").alias("fetched_at"), "content") \
        .select([F.col(f.name).cast(f.dataType) for f in TABLES["bundle_files"].fields])
