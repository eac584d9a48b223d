"""Drill-downs: the patients holding a label, and their gender breakdown.

Top lists count rows; drill-downs count patients.  A cohort is the set of
stored patient rows whose id equals the patient_id of at least one fact row
with the label (exact comparison, NULL ids never match).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicalflow.functions.text import half_up_pct
from clinicalflow.schemas import FACT_TABLES

KINDS = tuple(FACT_TABLES)


def check_kind(kind: str) -> str:
    if kind not in FACT_TABLES:
        raise ValueError(f"unknown label kind {kind!r}; expected one of {KINDS}")
    return kind


def cohort(patients: DataFrame, facts: DataFrame, text_col: str, value: str) -> DataFrame:
    """Patient rows with at least one fact whose text equals ``value`` exactly.

    The filter is pushed into the fact scan; matching ids are de-duplicated
    (partial aggregation) before the semi-join, so a patient with many
    matching rows costs one key in the shuffle.
    """
    ids = (facts.where(F.col(text_col) == F.lit(value))
           .select("patient_id").where(F.col("patient_id").isNotNull()).distinct())
    return patients.join(ids, "patient_id", "left_semi")


def gender_by_label(patients: DataFrame, facts: DataFrame, text_col: str, value: str) -> DataFrame:
    """Cohort patients per exact gender value, NULL its own group."""
    return (cohort(patients, facts, text_col, value)
            .groupBy("gender").agg(F.count(F.lit(1)).alias("count")))


def with_share(counts: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Add the group total and each row's half-up percentage to one decimal."""
    w = Window.partitionBy(*partition_cols) if partition_cols else Window.partitionBy()
    return (counts.withColumn("total", F.sum("count").over(w).cast("long"))
            .withColumn("pct", half_up_pct(F.col("count"), F.col("total"))))


def gender_share(patients: DataFrame, facts: DataFrame, text_col: str, value: str) -> DataFrame:
    """Gender breakdown of one label's cohort with total and percentage (a handful of rows)."""
    return with_share(gender_by_label(patients, facts, text_col, value), [])


def gender_share_all(patients: DataFrame, facts: DataFrame, text_col: str) -> DataFrame:
    """The gender drill-down for every non-null text at once.

    Facts shrink to distinct (text, patient_id) pairs before joining the
    patients, so the join carries one row per patient and label.
    """
    pairs = (facts.where(F.col(text_col).isNotNull() & F.col("patient_id").isNotNull())
             .select(text_col, "patient_id").distinct())
    owners = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "gender")
    counts = (pairs.join(owners, "patient_id")
              .groupBy(text_col, "gender").agg(F.count(F.lit(1)).alias("count")))
    return with_share(counts, [text_col]).select(text_col, "gender", "count", "total", "pct")


def cohort_chart_series(gender_counts: DataFrame) -> DataFrame:
    """One row: gender labels (binary order, NULL first), aligned counts and their total."""
    series = F.sort_array(F.collect_list(F.struct(F.col("gender"), F.col("count"))))
    return (gender_counts.agg(series.alias("s"), F.sum("count").alias("total"))
            .select(F.transform("s", lambda x: x["gender"]).alias("labels"),
                    F.transform("s", lambda x: x["count"]).alias("counts"),
                    F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))


def top_list_chart_series(top: DataFrame, kind: str, text_col: str) -> DataFrame:
    """One row: a top list's labels and counts in rank order (empty arrays for no rows)."""
    series = F.sort_array(F.collect_list(F.struct("rank", text_col, "count")))
    return (top.agg(series.alias("s"))
            .select(F.lit(kind).alias("kind"),
                    F.transform("s", lambda x: x[text_col]).alias("labels"),
                    F.transform("s", lambda x: x["count"]).alias("counts")))


class Has:
    """Patients with a label, to be combined: ``Has("condition", a) & ~Has("medication", b)``.

    Labels combine with ``&`` (and), ``|`` (or) and ``~`` (not).
    """

    def __init__(self, kind: str, text: str | None):
        self.labels = [(check_kind(kind), text)]
        self.holds = lambda flags: flags[kind, text]

    def _with(self, others: list[Has], holds) -> Has:
        out = object.__new__(Has)
        out.labels, out.holds = list(dict.fromkeys(label for part in (self, *others) for label in part.labels)), holds
        return out

    def __and__(self, other: Has) -> Has:
        return self._with([other], lambda flags: self.holds(flags) & other.holds(flags))

    def __or__(self, other: Has) -> Has:
        return self._with([other], lambda flags: self.holds(flags) | other.holds(flags))

    def __invert__(self) -> Has:
        return self._with([], lambda flags: ~self.holds(flags))


def cohort_by_expression(patients: DataFrame, facts: dict[str, DataFrame], wanted: Has) -> DataFrame:
    """Patient rows for which the expression ``wanted`` is true; ``facts`` holds the fact tables by kind.

    Only facts with one of the expression's labels are read.  They become one
    row per patient that tells which of them it has, so the patients are joined
    once, however long the expression is.  Patients without an id have no
    label, and nobody has a label without text.
    """
    marked = None
    for kind, rows in facts.items():
        text = F.col(FACT_TABLES[kind][1])
        texts = [t for k, t in wanted.labels if k == kind and t is not None]
        if texts:
            rows = rows.where(text.isin(texts) & F.col("patient_id").isNotNull()).select(
                F.col("patient_id").alias("_id"), F.lit(kind).alias("kind"), text.alias("text"))
            marked = rows if marked is None else marked.unionByName(rows)
    if marked is None:
        return patients.where(wanted.holds({label: F.lit(False) for label in wanted.labels}))
    names = {label: f"_has{i}" for i, label in enumerate(wanted.labels)}
    has = [F.coalesce(F.bool_or((F.col("kind") == kind) & (F.col("text") == F.lit(text))), F.lit(False)).alias(names[kind, text])
           for kind, text in wanted.labels]
    found = patients.join(marked.groupBy("_id").agg(*has), F.col("patient_id") == F.col("_id"), "left")
    flags = {label: F.coalesce(F.col(name), F.lit(False)) for label, name in names.items()}
    return found.where(wanted.holds(flags)).select(*patients.columns)
