"""Reports kept current while rows keep arriving.

Counts live in Spark's checkpointed state store (one entry per label or
gender), so a restart resumes from the checkpoint without recounting rows.
After each micro-batch the current report is published as a snapshot
folder ``<sink>/batch=<id>``; the latest snapshot is the current report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.operators import counts
from clinicalflow.schemas import TABLES
from clinicalflow.session import configure, work_root


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` that land in ``folder``.

    ``<name>.parquet`` may be a file or a folder of part files; the pattern in
    its name lets the file source take either.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _publisher(sink: str, shape):
    def publish(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id:012d}")
    return publish


def latest_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The most recent published snapshot under ``sink``."""
    snaps = spark.read.parquet(sink)
    last = snaps.select(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == last).drop("batch")


def run_running_counts(stream: DataFrame, key: str, sink: str, checkpoint: str, shape) -> None:
    """Maintain per-``key`` row counts over ``stream`` and publish ``shape(counts)`` each batch."""
    running = stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    query = (running.writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(_publisher(sink, shape))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def top_from_counts(text_col: str, k: int = counts.TOP_K):
    def shape(current: DataFrame) -> DataFrame:
        from pyspark.sql import Window
        order = [F.col("count").desc(), F.col(text_col).asc_nulls_first()]
        top = current.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          text_col, "count")
    return shape


def stream_top_labels(spark: SparkSession, folder: str, table: str, text_col: str,
                      sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the running top-10 of ``text_col`` over ``table`` files in ``folder``; return the latest list."""
    configure(spark)
    run_running_counts(table_stream(spark, folder, table, max_files_per_trigger), text_col,
                       sink, checkpoint, top_from_counts(text_col))
    return latest_snapshot(spark, sink).select("rank", text_col, "count")


def stream_gender_counts_into(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run running patient counts per gender; return the latest counts."""
    configure(spark)
    run_running_counts(table_stream(spark, folder, "patients", max_files_per_trigger), "gender",
                       sink, checkpoint, lambda current: current)
    return latest_snapshot(spark, sink).select("gender", "count")


def _work(spark, job):
    work = work_root(spark, job)
    return f"{work}/snapshots", f"{work}/checkpoint"


def stream_top_conditions(spark, root):
    """Stream the stored conditions and keep the top-10 list current; return the final list."""
    sink, ckpt = _work(spark, "stream_top_conditions")
    return stream_top_labels(spark, root, "conditions", "condition_text", sink, ckpt)


def stream_top_medications(spark, root):
    """Stream the stored medications and keep the top-10 list current; return the final list."""
    sink, ckpt = _work(spark, "stream_top_medications")
    return stream_top_labels(spark, root, "medications", "medication_text", sink, ckpt)


def stream_gender_counts(spark, root):
    """Stream the stored patients and keep counts per gender current; return the final counts."""
    sink, ckpt = _work(spark, "stream_gender_counts")
    return stream_gender_counts_into(spark, root, sink, ckpt)
