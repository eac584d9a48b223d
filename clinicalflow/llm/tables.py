"""Helpers that the corpus operators share: stored steps and row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.session import work_root


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later uses read the files instead of computing the step again, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = work_root(spark, step)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], group: Column | None = None, name: str = "row_number",
             rows_per_bucket: int = 4_000) -> DataFrame:
    """Number rows from 0 without gaps, in an arbitrary but reproducible order (within ``group``).

    Rows are dealt to buckets by a hash of ``order``, whose values must tell
    rows apart (rows equal in all of them are interchangeable).  Each bucket
    is numbered by itself and starts after the rows of the earlier buckets,
    so no task sees more than about ``rows_per_bucket`` rows, however large
    a group is.  Only row counts per group and bucket are combined.
    """
    group = F.lit(0) if group is None else group
    buckets = max(1, df.count() // rows_per_bucket)
    rows = df.withColumns({"_group": group, "_hash": F.xxhash64(*order)})
    rows = rows.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    counts = rows.groupBy("_group", "_bucket").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("_group").alias("_g"), F.col("_bucket").alias("_b"),
                           F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_bucket").orderBy("_hash", *order)
    placed = rows.withColumn("_place", F.row_number().over(within) - 1)
    joined = placed.join(starts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")))
    return joined.withColumn(name, F.col("_start") + F.col("_place")).select(*df.columns, name)
