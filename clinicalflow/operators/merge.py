"""Merging incoming rows into stored tables: key checks, upserts and row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicalflow.session import ensure_checkpoint_dir


def exclusive_prefix_sums(df: DataFrame, order_cols: list[str], value_cols: list[str],
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``<value>_before``: the sum of ``value`` over all rows ordered before each row.

    Distributed: rows are range-partitioned on the order columns and the
    layout is checkpointed (so partition numbers survive task retries);
    each partition then sums its rows locally, and only one total per
    partition is combined across partitions.  No step puts all rows in one
    task.  The order columns must identify rows uniquely.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy("_part").agg(*[F.sum(v).alias(v) for v in value_cols])
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = totals.select(
        "_part", *[F.coalesce(F.sum(v).over(earlier_parts), F.lit(0)).alias(f"_p_{v}")
                   for v in value_cols])
    earlier_rows = (Window.partitionBy("_part").orderBy(*order_cols)
                    .rowsBetween(Window.unboundedPreceding, -1))
    out = ranged
    for v in value_cols:
        out = out.withColumn(f"_r_{v}", F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)))
    # One row per partition: a bounded broadcast.
    out = out.join(F.broadcast(part_offsets), "_part")
    for v in value_cols:
        out = out.withColumn(f"{v}_before", (F.col(f"_p_{v}") + F.col(f"_r_{v}")).cast("long"))
    return out.drop("_part", *[f"_p_{v}" for v in value_cols], *[f"_r_{v}" for v in value_cols])


def first_per_key(rows: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """For each non-null key, the values of the row with the smallest ``order_col``.

    An aggregation (``min_by``) rather than a window, so a key shared by a
    third of all rows is combined map-side instead of sorted in one task.
    """
    pick = F.min_by(F.struct(order_col, *value_cols), order_col)
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(pick.alias("_f"))
            .select(key, *[F.col(f"_f.{c}").alias(c) for c in [order_col, *value_cols]]))


def new_patients(incoming: DataFrame, stored: DataFrame, order_col: str = "file_name") -> DataFrame:
    """Incoming patient rows to insert: NULL ids always, other ids only if new.

    For a non-null id not yet stored, the first incoming row by
    ``order_col`` wins.  ``incoming`` has patient_id, gender and the order
    column (plus file_name).
    """
    cols = ["gender"] + (["file_name"] if order_col != "file_name" else [])
    firsts = first_per_key(incoming, "patient_id", order_col, cols)
    # The stored ids are met by the few incoming ones, so they needn't be sorted or made distinct.
    known = stored.select("patient_id").join(firsts.select("patient_id"), "patient_id", "left_semi")
    fresh = firsts.join(known, "patient_id", "left_anti")
    nulls = incoming.where(F.col("patient_id").isNull())
    keep = ["patient_id", "gender", "file_name"] + ([order_col] if order_col != "file_name" else [])
    return fresh.select(*keep).unionByName(nulls.select(*keep))


class NullKeyError(ValueError):
    """A summary key is NULL, which the summary tables cannot hold."""


def upsert_counts(stored: DataFrame, incoming: DataFrame, key: str, load_time) -> DataFrame:
    """New version of a (key, count, data_inclusao) summary.

    Stored keys also incoming take the new count and keep their load time;
    new keys get ``load_time``; other stored rows stay as they are.
    """
    inc = incoming.select(F.col(key).alias("_k"), F.col("count").alias("_count"))
    merged = stored.join(inc, stored[key] == inc["_k"], "full_outer")
    return merged.select(
        F.coalesce(F.col(key), F.col("_k")).alias(key),
        F.coalesce(F.col("_count"), F.col("count")).cast("long").alias("count"),
        F.when(F.col(key).isNotNull(), F.col("data_inclusao"))
         .otherwise(F.lit(load_time).cast("timestamp")).alias("data_inclusao"))


def require_non_null_keys(incoming: DataFrame, key: str, what: str) -> None:
    """Raise ``NullKeyError`` if ``incoming`` has a NULL ``key`` (one bounded action)."""
    if incoming.where(F.col(key).isNull()).limit(1).count() > 0:
        raise NullKeyError(f"{what}: a NULL {key} cannot be stored as a summary key")
