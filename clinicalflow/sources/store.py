"""Stored tables with all-or-nothing appends on plain Parquet.

A store has an optional read-only *base* folder holding one Parquet dataset
per table (``<base>/<table>.parquet``) and a writable *work* folder.  Jobs
write each table's new rows as a batch folder (``<work>/<table>/batch=<id>``)
and then add one row per written batch to a small commit log
(``<work>/commit_log``).  Readers only see batches that a commit names, so a
job that stops half way leaves nothing visible; rerunning it with the same
batch id overwrites its partial folders and commits them.

A commit entry either appends its batch to the table or replaces the whole
table with it, which gives versioned rewrites (summaries, refreshes) that
readers see entirely or not at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from clinicalflow import schemas

COMMIT_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("run_id", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("batch", StringType(), False),
    StructField("mode", StringType(), False),
])


@dataclass(frozen=True)
class CommitEntry:
    seq: int
    run_id: str
    table_name: str
    batch: str
    mode: str


def _read_parquet_or_none(spark: SparkSession, path: str, schema: StructType | None = None):
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


class TableStore:
    """Read and atomically extend the stored tables."""

    def __init__(self, spark: SparkSession, base_dir: str | None = None,
                 work_dir: str | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        self.work_dir = work_dir.rstrip("/") if work_dir else None

    # -- reading ---------------------------------------------------------
    def base(self, name: str) -> DataFrame:
        """The table as it was before any committed batch (empty if absent)."""
        schema = schemas.TABLES[name]
        df = None
        if self.base_dir:
            df = _read_parquet_or_none(self.spark, f"{self.base_dir}/{name}.parquet")
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    def commits(self, until: int | None = None) -> list[CommitEntry]:
        """Committed entries in commit order (the log is tiny: one row per table per job).

        ``until`` leaves out later commits: reading with these entries gives
        the tables as they were then (0: before any commit).
        """
        if not self.work_dir:
            return []
        log = _read_parquet_or_none(self.spark, f"{self.work_dir}/commit_log", COMMIT_SCHEMA)
        if log is None:
            return []
        rows = log.orderBy("seq", "table_name").collect()
        return [CommitEntry(r.seq, r.run_id, r.table_name, r.batch, r.mode) for r in rows
                if until is None or r.seq <= until]

    def batch_path(self, name: str, batch: str) -> str:
        return f"{self.work_dir}/{name}/batch={batch}"

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """One written batch of a table, committed or not."""
        return self.spark.read.schema(schemas.TABLES[name]).parquet(self.batch_path(name, batch))

    def parts(self, name: str, commits: list[CommitEntry] | None = None) -> list[str | None]:
        """The batches that make up the table: those since the last replace, or None for the base and all."""
        batches: list[str | None] = [None]
        for c in self.commits() if commits is None else commits:
            if c.table_name == name:
                batches = [c.batch] if c.mode == "replace" else [*batches, c.batch]
        return batches

    def read_parts(self, name: str, parts: list[str | None]) -> DataFrame:
        """The rows of some of a table's ``parts``."""
        paths = [self.batch_path(name, batch) for batch in parts if batch is not None]
        written = self.spark.read.schema(schemas.TABLES[name]).parquet(*paths) if paths else None
        if None not in parts:
            return written if paths else self.spark.createDataFrame([], schemas.TABLES[name])
        return self.base(name).unionByName(written) if paths else self.base(name)

    def read(self, name: str, commits: list[CommitEntry] | None = None) -> DataFrame:
        """The current table: base plus committed appends since the last replace."""
        return self.read_parts(name, self.parts(name, commits))

    def max_id(self, name: str, commits: list[CommitEntry] | None = None) -> int:
        """Largest ``id`` that a fact table has ever given, without scanning the whole table.

        Ids grow with load order, so the newest batch of a table that has rows
        holds its maximum.  Rows may have been taken out since, so the batches
        that were replaced count as well, and so does the base table, whose
        maximum is computed once and kept in the work folder (it is
        read-only).
        """
        entries = [c for c in (self.commits() if commits is None else commits)
                   if c.table_name == name]
        highest, found = self._base_max_id(name), False
        for entry in reversed(entries):
            if not found:
                top = self.read_batch(name, entry.batch).agg(F.max("id")).first()[0]
                highest, found = max(highest, top or 0), top is not None
            # What a replaced version held before it is found in its own newest batch.
            found = found and entry.mode != "replace"
        return int(highest)

    def _base_max_id(self, name: str) -> int:
        cache = f"{self.work_dir}/stats/{name}_base_max_id" if self.work_dir else None
        if cache:
            cached = _read_parquet_or_none(self.spark, cache)
            if cached is not None:
                return int(cached.collect()[0][0])
        top = self.base(name).agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).collect()[0][0]
        if cache:
            self.spark.createDataFrame([(int(top),)], "max_id long").coalesce(1) \
                .write.mode("overwrite").parquet(cache)
        return int(top)

    def unread_folders(self) -> list[str]:
        """Folders that may hold rows the current tables no longer have.

        Earlier versions of a table stay readable until their folders are
        removed.  Whoever has to destroy data for good removes these.
        """
        commits, folders = self.commits(), [f"{self.work_dir}/runs"]
        for name in sorted({c.table_name for c in commits}):
            parts = self.parts(name, commits)
            folders += [self.batch_path(name, c.batch) for c in commits if c.table_name == name and c.batch not in parts]
            if self.base_dir and None not in parts:
                folders.append(f"{self.base_dir}/{name}.parquet")
        return folders

    def committed_runs(self) -> set[str]:
        return {c.run_id for c in self.commits()}

    # -- writing ---------------------------------------------------------
    def _require_work(self):
        if not self.work_dir:
            raise ValueError("this store has no work folder to write to")

    def write_batch(self, name: str, df: DataFrame, batch: str) -> None:
        """Write ``df`` as batch ``batch`` of ``name``; invisible until committed."""
        self._require_work()
        schema = schemas.TABLES[name]
        (df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
           .write.mode("overwrite").parquet(self.batch_path(name, batch)))

    def write_batches(self, name: str, df: DataFrame, batch: str, by: str) -> dict[int, str]:
        """Write ``df`` as one batch for each value of its whole-number column ``by``; returns their names by value."""
        self._require_work()
        schema, path = schemas.TABLES[name], self.batch_path(name, batch)
        rows = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields] + [F.col(by).cast("long").alias("part")])
        rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
        written = self.spark.read.schema(StructType([*schema.fields, StructField("part", LongType())])).parquet(path)
        return {r.part: f"{batch}/part={r.part}" for r in written.select("part").distinct().collect()}

    def compact(self, names, partitions: int | None = None) -> None:
        """Rewrite each named table as one replacing batch, committed together.

        After many appends a table is the base plus many small batch
        folders; compaction turns them into one set of evenly sized files.
        Readers see the old or the new layout, never a mix.
        """
        import uuid
        self._require_work()
        run_id = f"compact-{uuid.uuid4().hex}"
        commits = self.commits()
        for name in names:
            df = self.read(name, commits)
            if partitions:
                df = df.repartition(partitions)
            self.write_batch(name, df, run_id)
        self.commit(run_id, [(name, run_id, "replace") for name in names])

    def create_tables(self, names, run_id: str | None = None) -> list[str]:
        """Create the named tables, empty, where neither the base nor a commit has them.

        Returns the names created; existing tables are left alone.
        """
        import uuid
        self._require_work()
        commits = self.commits()
        have = {c.table_name for c in commits}
        missing = [n for n in names if n not in have and
                   (not self.base_dir or
                    _read_parquet_or_none(self.spark, f"{self.base_dir}/{n}.parquet") is None)]
        if missing:
            run_id = run_id or f"create-{uuid.uuid4().hex}"
            for n in missing:
                self.write_batch(n, self.spark.createDataFrame([], schemas.TABLES[n]), run_id)
            self.commit(run_id, [(n, run_id, "append") for n in missing])
        return missing

    def commit(self, run_id: str, entries: list[tuple[str, str, str]]) -> None:
        """Make the listed (table, batch, mode) writes visible together.

        The commit is a single one-file append to the log, so it is either
        wholly present or absent.  Committing a run id twice is a no-op.
        """
        self.commit_in_turn([(run_id, entries)])

    def commit_in_turn(self, runs: list[tuple[str, list[tuple[str, str, str]]]]) -> None:
        """Commit several runs, each by itself and before the next; the log is read once."""
        self._require_work()
        existing = self.commits()
        seq, done = max((c.seq for c in existing), default=0), {c.run_id for c in existing}
        for run_id, entries in runs:
            if run_id in done or not entries:
                continue
            seq += 1
            # Rows of literals need no Python worker, which would take longer than the commit.
            rows = [F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip((seq, run_id, *entry), COMMIT_SCHEMA)])
                    for entry in entries]
            self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows))).write.mode("append").parquet(f"{self.work_dir}/commit_log")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table from a folder of ``<name>.parquet`` datasets; a missing one is an error."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType) for f in schemas.TABLES[name].fields])
