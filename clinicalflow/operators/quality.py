"""Integrity checks run before publishing, and data-quality reports.

The three checks mirror the keys a relational target enforces: patient ids
must be present, and every fact must point at a stored patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = ("invalid_patient_ids", "orphan_conditions", "orphan_medications")
SAMPLE_SIZE = 5


def invalid_patient_ids(patients: DataFrame) -> DataFrame:
    """Patient rows whose id is NULL or exactly ''; an all-space id passes."""
    pid = F.col("patient_id")
    return patients.where(pid.isNull() | (pid == F.lit("")))


def orphan_ids(facts: DataFrame, patients: DataFrame) -> DataFrame:
    """Distinct fact patient_ids matching no stored patient, with their row counts.

    NULL never matches, so it is one orphan when present.  Facts are reduced
    to one row per id (map-side partial aggregation) before the anti-join.
    """
    per_id = facts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("rows"))
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return per_id.join(known, "patient_id", "left_anti")


def offenders(check: str, patients: DataFrame, conditions: DataFrame,
              medications: DataFrame) -> DataFrame:
    """Offending patient ids of one check, one row per offender."""
    if check == "invalid_patient_ids":
        return invalid_patient_ids(patients).select("patient_id")
    if check == "orphan_conditions":
        return orphan_ids(conditions, patients).select("patient_id")
    if check == "orphan_medications":
        return orphan_ids(medications, patients).select("patient_id")
    raise ValueError(f"unknown check {check!r}; expected one of {CHECKS}")


def violation_sample(check: str, patients: DataFrame, conditions: DataFrame,
                     medications: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """One row: number of offenders, the first ``size`` ids (binary order, NULL first), the rest.

    Only ``size`` ids ever reach one task: the sample is a bounded top-k and
    the count a scalar subquery.
    """
    found = offenders(check, patients, conditions, medications)
    total = found.select(F.count(F.lit(1))).scalar()
    sample = (found.orderBy(F.col("patient_id").asc_nulls_first()).limit(size)
              .agg(F.sort_array(F.collect_list(F.struct("patient_id"))).alias("s")))
    return sample.select(
        F.lit(check).alias("check_name"),
        total.cast("long").alias("offenders"),
        F.transform("s", lambda x: x["patient_id"]).alias("sample"),
        F.greatest(total - F.lit(size), F.lit(0)).cast("long").alias("remaining"))


def validate_before_publish(patients: DataFrame, conditions: DataFrame,
                            medications: DataFrame) -> DataFrame:
    """All three checks in order, each with its offenders, sample and pass flag."""
    rows = [violation_sample(c, patients, conditions, medications)
            .withColumn("order", F.lit(i)) for i, c in enumerate(CHECKS)]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return (out.withColumn("passed", F.col("offenders") == F.lit(0))
            .orderBy("order").drop("order"))


def duplicate_facts(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Facts repeated for the same patient and text (NULLs group together)."""
    facts = (conditions.select(F.lit("condition").alias("kind"), "id", "patient_id",
                               F.col("condition_text").alias("label"), "data_inclusao")
             .unionByName(medications.select(F.lit("medication").alias("kind"), "id", "patient_id",
                                             F.col("medication_text").alias("label"),
                                             "data_inclusao")))
    return (facts.groupBy("kind", "patient_id", "label")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"),
                 F.max("id").alias("last_id"), F.min("data_inclusao").alias("first_load"),
                 F.max("data_inclusao").alias("last_load"))
            .where(F.col("copies") > 1))
