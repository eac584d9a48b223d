"""Fetch pending upstream files into the landing area, one whole file per name.

The remote store is any DataFrame of (file_name, fetched_at, content); for
each pending name its latest bytes are written under the landing folder.
Executors write each file to a hidden temporary name first and then rename
it into place, so a failed fetch leaves no partial file under the real name
and a rerun simply rewrites the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.session import configure, work_root
from clinicalflow.sources.landing import file_manifest, latest_landed, pending_files
from clinicalflow.sources.store import TableStore

WRITTEN_SCHEMA = "file_name string, size_bytes bigint"


def _file_writer(landing_dir: str):
    """Build the per-partition writer; built here so it ships to executors by value."""
    def write_batches(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs
        fs, base = pafs.FileSystem.from_uri(landing_dir)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            names = batch.column("file_name").to_pylist()
            contents = batch.column("content").to_pylist()
            done_names, sizes = [], []
            for name, content in zip(names, contents):
                if not name or "/" in name or name in (".", ".."):
                    continue
                tmp = f"{base}/.fetching-{uuid.uuid4().hex}"
                try:
                    with fs.open_output_stream(tmp) as out:
                        out.write(content)
                    fs.move(tmp, f"{base}/{name}")
                except OSError:
                    try:
                        fs.delete_file(tmp)
                    except OSError:
                        pass
                    continue
                done_names.append(name)
                sizes.append(len(content))
            yield pa.RecordBatch.from_arrays([pa.array(done_names, pa.string()),
                                              pa.array(sizes, pa.int64())],
                                             names=["file_name", "size_bytes"])
    return write_batches


def fetch_pending(store: TableStore, listing: DataFrame, remote: DataFrame,
                  landing_dir: str) -> DataFrame:
    """Write the latest remote bytes of every pending name; one result row per pending name."""
    spark = store.spark
    pending = pending_files(file_manifest(listing), store.read("processed_files"))
    rows = latest_landed(remote, pending).select("file_name", "content")
    written = rows.mapInArrow(_file_writer(landing_dir), WRITTEN_SCHEMA)
    result = (pending.join(written.dropDuplicates(["file_name"]), "file_name", "left")
              .select("file_name", F.col("size_bytes").isNotNull().alias("fetched"), "size_bytes"))
    path = f"{store.work_dir}/runs/fetch-{uuid.uuid4().hex}/fetched"
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fetch_pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every pending listed file from the landed copies into a fresh landing folder."""
    configure(spark)
    work = work_root(spark, "fetch_pending_files")
    store = TableStore(spark, base_dir=root, work_dir=work)
    return fetch_pending(store, store.base("file_listing"), store.base("bundle_files"),
                         f"{work}/landing")
