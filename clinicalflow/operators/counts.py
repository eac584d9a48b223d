"""Label occurrence counts, top-k lists and gender tallies.

Every aggregation here is a ``groupBy`` that Spark splits into a map-side
partial aggregate and a final one, so a hot label or gender (a tenth of all
rows or more) is combined before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_K = 10


def label_counts(facts: DataFrame, text_col: str) -> DataFrame:
    """Occurrences of each exact text (NULL its own group); every row counts."""
    return facts.groupBy(text_col).agg(F.count(F.lit(1)).alias("count"))


def _top_order(text_col: str):
    return [F.col("count").desc(), F.col(text_col).asc_nulls_first()]


def top_labels(facts: DataFrame, text_col: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent texts: count descending, ties by text ascending, NULL first.

    Planned as a bounded top-k (``TakeOrderedAndProject``); the rank window
    then runs over at most k rows.
    """
    top = label_counts(facts, text_col).orderBy(*_top_order(text_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(*_top_order(text_col))).cast("int")
    return top.select(rank.alias("rank"), text_col, "count")


def top_labels_by_gender(facts: DataFrame, patients: DataFrame, text_col: str,
                         k: int = TOP_K) -> DataFrame:
    """Per patient gender, the k most frequent texts among that gender's patients' rows.

    Facts are first reduced to (patient_id, text, rows) so repeated facts and
    busy patients shrink before the join; the per-gender limit is applied
    map-side by Spark's window group limit before the final shuffle.
    """
    per_patient = (facts.where(F.col("patient_id").isNotNull())
                   .groupBy("patient_id", text_col).agg(F.count(F.lit(1)).alias("n")))
    owners = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "gender")
    counts = (per_patient.join(owners, "patient_id")
              .groupBy("gender", text_col).agg(F.sum("n").cast("long").alias("count")))
    w = Window.partitionBy("gender").orderBy(*_top_order(text_col))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("gender", "rank", text_col, "count"))


def gender_counts(patients: DataFrame) -> DataFrame:
    """Stored patient rows per exact gender value, NULL its own group."""
    return patients.groupBy("gender").agg(F.count(F.lit(1)).alias("count"))


def gender_summary(patients: DataFrame) -> DataFrame:
    """One row: male, female and other counts; all NULL when there are no patients."""
    g = F.col("gender")

    def tally(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return patients.agg(
        tally(g == F.lit("male")).alias("male"),
        tally(g == F.lit("female")).alias("female"),
        tally(g.isNotNull() & ~g.isin("male", "female")).alias("other"))


def overview_report(conditions: DataFrame, medications: DataFrame,
                    patients: DataFrame, k: int = TOP_K) -> DataFrame:
    """Dashboard rows: both top-k lists and the male/female/other counts, by section."""
    cond = top_labels(conditions, "condition_text", k).select(
        F.lit("conditions").alias("section"), "rank",
        F.col("condition_text").alias("label"), "count")
    med = top_labels(medications, "medication_text", k).select(
        F.lit("medications").alias("section"), "rank",
        F.col("medication_text").alias("label"), "count")
    summary = gender_summary(patients)
    gender = summary.select(F.explode(F.array(
        F.struct(F.lit("male").alias("label"), F.col("male").alias("count")),
        F.struct(F.lit("female").alias("label"), F.col("female").alias("count")),
        F.struct(F.lit("other").alias("label"), F.col("other").alias("count")))).alias("g")
    ).select(F.lit("gender").alias("section"), F.lit(None).cast("int").alias("rank"),
             F.col("g.label").alias("label"), F.col("g.count").alias("count"))
    return cond.unionByName(med).unionByName(gender)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table plus a 'total' row, in one pass over each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return (unioned.rollup("table_name").agg(F.sum("rows").cast("long").alias("rows"))
            .select(F.coalesce(F.col("table_name"), F.lit("total")).alias("table_name"), "rows"))


def daily_load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and UTC load date (NULL load time its own group)."""
    parts = [df.select(F.lit(name).alias("table_name"),
                       F.to_date(F.col("data_inclusao")).alias("load_date"))
             for name, df in tables.items()]
    unioned = parts[0]
    for part in parts[1:]:
        unioned = unioned.unionByName(part)
    return unioned.groupBy("table_name", "load_date").agg(F.count(F.lit(1)).alias("rows"))


def ingest_batches(ledger: DataFrame) -> DataFrame:
    """Ledger entries per minute-of-load label, with first and last record times."""
    from clinicalflow.functions.text import batch_label
    return (ledger.groupBy(batch_label(F.col("data_inclusao")).alias("batch_label"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.min("data_inclusao").alias("first_recorded"),
                 F.max("data_inclusao").alias("last_recorded")))


def ingest_sessions(ledger: DataFrame, minutes: int = 30) -> DataFrame:
    """Ledger entries per ingest run: a new run begins more than ``minutes`` after the entry before.

    Entries within one slot of that length always belong together, so slots
    are summed up first; only their bounds, which grow with the time span and
    not with the ledger, are put in order.  Entries without a time are left out.
    """
    from clinicalflow.functions.text import batch_label
    at = F.unix_micros("data_inclusao")
    length = minutes * 60_000_000
    slots = ledger.where("data_inclusao is not null").groupBy(F.floor(at / length).alias("slot")).agg(
        F.min("data_inclusao").alias("started_at"), F.max("data_inclusao").alias("ended_at"), F.count("*").alias("files"))
    order = Window.orderBy("slot")
    gap = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    runs = slots.withColumn("new", (gap > length).cast("int")).withColumn("run", F.sum(F.coalesce("new", F.lit(0))).over(order))
    return runs.groupBy("run").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("files").alias("files")).select(
        batch_label(F.col("started_at")).alias("batch_label"), "started_at", "ended_at", "files")
