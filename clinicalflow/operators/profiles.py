"""Per-patient and per-label profiles of the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _facts_per_patient(facts: DataFrame, text_col: str, rows_name: str, distinct_name: str):
    return (facts.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias(rows_name),
                 F.count_distinct(F.col(text_col)).alias(distinct_name)))


def patient_fact_profile(patients: DataFrame, conditions: DataFrame,
                         medications: DataFrame) -> DataFrame:
    """Per stored patient (non-null id): fact rows and distinct texts of each kind."""
    cond = _facts_per_patient(conditions, "condition_text", "conditions", "distinct_conditions")
    med = _facts_per_patient(medications, "medication_text", "medications", "distinct_medications")
    base = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "gender")
    out = base.join(cond, "patient_id", "left").join(med, "patient_id", "left")
    return out.select(
        "patient_id", "gender",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("conditions", "medications", "distinct_conditions", "distinct_medications")])


def patients_without_facts(patients: DataFrame, conditions: DataFrame,
                           medications: DataFrame) -> DataFrame:
    """Stored patients (non-null id) with no condition and no medication row."""
    used = (conditions.select("patient_id").unionByName(medications.select("patient_id"))
            .where(F.col("patient_id").isNotNull()).distinct())
    return (patients.where(F.col("patient_id").isNotNull())
            .join(used, "patient_id", "left_anti"))


def patients_per_label(patients: DataFrame, facts: DataFrame, kind: str, text_col: str) -> DataFrame:
    """Occurrences, distinct patient ids and cohort patients of every exact text.

    Facts are first reduced to (text, patient_id, rows); each pair then looks
    up how many stored patient rows carry that id.
    """
    pairs = facts.groupBy(text_col, "patient_id").agg(F.count(F.lit(1)).alias("n"))
    stored = (patients.where(F.col("patient_id").isNotNull())
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("stored")))
    return (pairs.join(stored, "patient_id", "left")
            .groupBy(text_col)
            .agg(F.sum("n").cast("long").alias("occurrences"),
                 F.count("patient_id").alias("distinct_ids"),
                 F.coalesce(F.sum("stored"), F.lit(0)).cast("long").alias("cohort_patients"))
            .select(F.lit(kind).alias("kind"), F.col(text_col).alias("label"),
                    "occurrences", "distinct_ids", "cohort_patients"))


def condition_medication_pairs(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Patients holding both texts, for every co-occurring condition and medication text.

    Both sides are de-duplicated to (patient_id, text) first, so a patient's
    contribution is bounded by its distinct texts; adaptive skew-join
    handling splits patients with many texts across tasks.
    """
    cond = (conditions.where(F.col("patient_id").isNotNull() & F.col("condition_text").isNotNull())
            .select("patient_id", "condition_text").distinct())
    med = (medications.where(F.col("patient_id").isNotNull() & F.col("medication_text").isNotNull())
           .select("patient_id", "medication_text").distinct())
    return (cond.join(med, "patient_id")
            .groupBy("condition_text", "medication_text")
            .agg(F.count(F.lit(1)).alias("patients")))
