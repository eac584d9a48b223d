"""Read-only reports over the stored tables.

Drill-downs without a value are about the most common label of the stored data;
the parameterised functions take any value.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.operators import cohorts, counts, patterns, profiles, quality, sketches, variants
from clinicalflow.schemas import FACT_TABLES
from clinicalflow.session import configure, ensure_checkpoint_dir, work_root
from clinicalflow.sources.store import TableStore, read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, root, n) for n in names]


# -- occurrences and top lists -------------------------------------------

def condition_counts(spark, root):
    """Occurrences of each stored condition text."""
    (conditions,) = _tables(spark, root, "conditions")
    return counts.label_counts(conditions, "condition_text")


CONDITION_COUNTS_SQL = """
SELECT condition_text, count(*) AS count FROM conditions GROUP BY condition_text
"""


def medication_counts(spark, root):
    """Occurrences of each stored medication text."""
    (medications,) = _tables(spark, root, "medications")
    return counts.label_counts(medications, "medication_text")


MEDICATION_COUNTS_SQL = """
SELECT medication_text, count(*) AS count FROM medications GROUP BY medication_text
"""


def top_conditions(spark, root):
    """The 10 most frequent condition texts by occurrences."""
    (conditions,) = _tables(spark, root, "conditions")
    return counts.top_labels(conditions, "condition_text")


TOP_CONDITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, condition_text ASC NULLS FIRST) AS INTEGER) AS rank,
       condition_text, count
FROM (SELECT condition_text, count(*) AS count FROM conditions GROUP BY condition_text)
ORDER BY count DESC, condition_text ASC NULLS FIRST LIMIT 10
"""


def top_medications(spark, root):
    """The 10 most frequent medication texts by occurrences."""
    (medications,) = _tables(spark, root, "medications")
    return counts.top_labels(medications, "medication_text")


TOP_MEDICATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, medication_text ASC NULLS FIRST) AS INTEGER) AS rank,
       medication_text, count
FROM (SELECT medication_text, count(*) AS count FROM medications GROUP BY medication_text)
ORDER BY count DESC, medication_text ASC NULLS FIRST LIMIT 10
"""


def top_conditions_by_gender(spark, root):
    """The 10 most frequent condition texts among each gender's patients."""
    patients, conditions = _tables(spark, root, "patients", "conditions")
    return counts.top_labels_by_gender(conditions, patients, "condition_text")


TOP_CONDITIONS_BY_GENDER_SQL = """
SELECT gender, rank, condition_text, count FROM (
  SELECT gender, condition_text, count,
         CAST(row_number() OVER (PARTITION BY gender ORDER BY count DESC, condition_text ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT p.gender, c.condition_text, count(*) AS count
        FROM conditions c JOIN patients p ON c.patient_id = p.patient_id
        GROUP BY p.gender, c.condition_text))
WHERE rank <= 10
"""


def top_medications_by_gender(spark, root):
    """The 10 most frequent medication texts among each gender's patients."""
    patients, medications = _tables(spark, root, "patients", "medications")
    return counts.top_labels_by_gender(medications, patients, "medication_text")


TOP_MEDICATIONS_BY_GENDER_SQL = """
SELECT gender, rank, medication_text, count FROM (
  SELECT gender, medication_text, count,
         CAST(row_number() OVER (PARTITION BY gender ORDER BY count DESC, medication_text ASC NULLS FIRST) AS INTEGER) AS rank
  FROM (SELECT p.gender, m.medication_text, count(*) AS count
        FROM medications m JOIN patients p ON m.patient_id = p.patient_id
        GROUP BY p.gender, m.medication_text))
WHERE rank <= 10
"""


def top_list_chart_series(spark, root):
    """Bar-chart series (labels and counts in rank order) for both top-10 lists."""
    conditions, medications = _tables(spark, root, "conditions", "medications")
    cond = cohorts.top_list_chart_series(counts.top_labels(conditions, "condition_text"),
                                         "conditions", "condition_text")
    med = cohorts.top_list_chart_series(counts.top_labels(medications, "medication_text"),
                                        "medications", "medication_text")
    return cond.unionByName(med)


# -- genders -------------------------------------------------------------

def gender_counts(spark, root):
    """Stored patient rows per exact gender value, NULL its own group."""
    (patients,) = _tables(spark, root, "patients")
    return counts.gender_counts(patients)


GENDER_COUNTS_SQL = "SELECT gender, count(*) AS count FROM patients GROUP BY gender"


def gender_summary(spark, root):
    """One row with the numbers of male, female and other patients."""
    (patients,) = _tables(spark, root, "patients")
    return counts.gender_summary(patients)


GENDER_SUMMARY_SQL = """
SELECT CAST(sum(CASE WHEN gender = 'male' THEN 1 ELSE 0 END) AS BIGINT) AS male,
       CAST(sum(CASE WHEN gender = 'female' THEN 1 ELSE 0 END) AS BIGINT) AS female,
       CAST(sum(CASE WHEN gender IS NOT NULL AND gender NOT IN ('male', 'female') THEN 1 ELSE 0 END) AS BIGINT) AS other
FROM patients
"""


def overview_report(spark, root):
    """The dashboard in one result: both top-10 lists and the gender summary."""
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    return counts.overview_report(conditions, medications, patients)


OVERVIEW_REPORT_SQL = f"""
SELECT 'conditions' AS section, rank, condition_text AS label, count FROM ({TOP_CONDITIONS_SQL})
UNION ALL
SELECT 'medications', rank, medication_text, count FROM ({TOP_MEDICATIONS_SQL})
UNION ALL
SELECT 'gender', CAST(NULL AS INTEGER), 'male', male FROM ({GENDER_SUMMARY_SQL})
UNION ALL
SELECT 'gender', CAST(NULL AS INTEGER), 'female', female FROM ({GENDER_SUMMARY_SQL})
UNION ALL
SELECT 'gender', CAST(NULL AS INTEGER), 'other', other FROM ({GENDER_SUMMARY_SQL})
"""


# -- cohorts and drill-downs ---------------------------------------------

def most_common(spark, root, kind):
    """The non-null label of ``kind`` with the most rows (ties: the first in binary order); None without any."""
    table, text_col = FACT_TABLES[kind]
    (facts,) = _tables(spark, root, table)
    labels = counts.label_counts(facts.where(F.col(text_col).isNotNull()), text_col)
    top = labels.orderBy(F.desc("count"), text_col).first()
    return top[text_col] if top else None


MOST_COMMON_CONDITION = """SELECT condition_text FROM conditions WHERE condition_text IS NOT NULL
    GROUP BY condition_text ORDER BY count(*) DESC, condition_text LIMIT 1"""
MOST_COMMON_MEDICATION = """SELECT medication_text FROM medications WHERE medication_text IS NOT NULL
    GROUP BY medication_text ORDER BY count(*) DESC, medication_text LIMIT 1"""


def condition_cohort_of(spark, root, value):
    patients, conditions = _tables(spark, root, "patients", "conditions")
    return cohorts.cohort(patients, conditions, "condition_text", value)


def condition_cohort(spark, root):
    """Patients with at least one stored condition equal to the most common condition."""
    return condition_cohort_of(spark, root, most_common(spark, root, "condition"))


CONDITION_COHORT_SQL = f"""
SELECT * FROM patients WHERE patient_id IN
  (SELECT patient_id FROM conditions WHERE condition_text = ({MOST_COMMON_CONDITION}))
"""


def medication_cohort_of(spark, root, value):
    patients, medications = _tables(spark, root, "patients", "medications")
    return cohorts.cohort(patients, medications, "medication_text", value)


def medication_cohort(spark, root):
    """Patients with at least one stored medication equal to the most common medication."""
    return medication_cohort_of(spark, root, most_common(spark, root, "medication"))


MEDICATION_COHORT_SQL = f"""
SELECT * FROM patients WHERE patient_id IN
  (SELECT patient_id FROM medications WHERE medication_text = ({MOST_COMMON_MEDICATION}))
"""


def gender_by_label_of(spark, root, kind, value):
    """Patients per gender among those holding ``value`` of ``kind`` ('condition' or 'medication')."""
    cohorts.check_kind(kind)
    table, text_col = ("conditions", "condition_text") if kind == "condition" else \
        ("medications", "medication_text")
    patients, facts = _tables(spark, root, "patients", table)
    return cohorts.gender_by_label(patients, facts, text_col, value)


def gender_by_condition(spark, root):
    """Patients per gender among those having the most common condition."""
    return gender_by_label_of(spark, root, "condition", most_common(spark, root, "condition"))


GENDER_BY_CONDITION_SQL = f"SELECT gender, count(*) AS count FROM ({CONDITION_COHORT_SQL}) GROUP BY gender"


def gender_by_medication_of(spark, root, kind, value):
    """As gender_by_label_of, but only for kind 'medication'; any other kind is an error."""
    if kind != "medication":
        raise ValueError(f"gender_by_medication only answers kind 'medication', not {kind!r}")
    return gender_by_label_of(spark, root, kind, value)


def gender_by_medication(spark, root):
    """Patients per gender among those having the most common medication."""
    return gender_by_medication_of(spark, root, "medication", most_common(spark, root, "medication"))


GENDER_BY_MEDICATION_SQL = f"SELECT gender, count(*) AS count FROM ({MEDICATION_COHORT_SQL}) GROUP BY gender"


def gender_share_of(spark, root, kind, value):
    """Gender breakdown of one label's cohort, with the cohort total and half-up percentages."""
    cohorts.check_kind(kind)
    table, text_col = ("conditions", "condition_text") if kind == "condition" else \
        ("medications", "medication_text")
    patients, facts = _tables(spark, root, "patients", table)
    return cohorts.gender_share(patients, facts, text_col, value)


def gender_share(spark, root):
    """Gender breakdown, total and percentage for the most common condition."""
    return gender_share_of(spark, root, "condition", most_common(spark, root, "condition"))


GENDER_SHARE_SQL = f"""
SELECT gender, count, total,
       CAST(floor((2000 * count + total) / (2 * total)) / 10 AS DOUBLE) AS pct
FROM (SELECT gender, count, sum(count) OVER () AS total FROM ({GENDER_BY_CONDITION_SQL}))
"""


def gender_share_all_conditions(spark, root):
    """Gender drill-down (count, total, percentage) for every stored condition text."""
    patients, conditions = _tables(spark, root, "patients", "conditions")
    return cohorts.gender_share_all(patients, conditions, "condition_text")


def _share_all_sql(table: str, text_col: str) -> str:
    return f"""
SELECT {text_col}, gender, count, total,
       CAST(floor((2000 * count + total) / (2 * total)) / 10 AS DOUBLE) AS pct
FROM (SELECT {text_col}, gender, count, sum(count) OVER (PARTITION BY {text_col}) AS total
      FROM (SELECT t.{text_col}, p.gender, count(*) AS count
            FROM (SELECT DISTINCT {text_col}, patient_id FROM {table}
                  WHERE {text_col} IS NOT NULL AND patient_id IS NOT NULL) t
            JOIN patients p ON p.patient_id = t.patient_id
            GROUP BY t.{text_col}, p.gender))
"""


GENDER_SHARE_ALL_CONDITIONS_SQL = _share_all_sql("conditions", "condition_text")


def gender_share_all_medications(spark, root):
    """Gender drill-down (count, total, percentage) for every stored medication text."""
    patients, medications = _tables(spark, root, "patients", "medications")
    return cohorts.gender_share_all(patients, medications, "medication_text")


GENDER_SHARE_ALL_MEDICATIONS_SQL = _share_all_sql("medications", "medication_text")


def cohort_chart_series_of(spark, root, kind, value):
    """Pie-chart series of one label's cohort: gender labels, counts and total in one row."""
    return cohorts.cohort_chart_series(gender_by_label_of(spark, root, kind, value))


def cohort_chart_series(spark, root):
    """Pie-chart series for the most common condition."""
    return cohort_chart_series_of(spark, root, "condition", most_common(spark, root, "condition"))


# -- integrity -----------------------------------------------------------

def invalid_patient_ids(spark, root):
    """Stored patient rows whose id is NULL or empty; blank ids pass."""
    (patients,) = _tables(spark, root, "patients")
    return quality.invalid_patient_ids(patients)


INVALID_PATIENT_IDS_SQL = "SELECT * FROM patients WHERE patient_id IS NULL OR patient_id = ''"


def orphan_conditions(spark, root):
    """Distinct condition patient_ids with no stored patient; NULL is one orphan."""
    patients, conditions = _tables(spark, root, "patients", "conditions")
    return quality.orphan_ids(conditions, patients)


def _orphans_sql(table: str) -> str:
    return f"""
SELECT patient_id, count(*) AS rows FROM {table} f
WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = f.patient_id)
GROUP BY patient_id
"""


ORPHAN_CONDITIONS_SQL = _orphans_sql("conditions")


def orphan_medications(spark, root):
    """Distinct medication patient_ids with no stored patient; NULL is one orphan."""
    patients, medications = _tables(spark, root, "patients", "medications")
    return quality.orphan_ids(medications, patients)


ORPHAN_MEDICATIONS_SQL = _orphans_sql("medications")


def violation_sample_of(spark, root, check):
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    return quality.violation_sample(check, patients, conditions, medications)


def violation_sample(spark, root):
    """Offender count, first five ids and the rest for the orphan-conditions check."""
    return violation_sample_of(spark, root, "orphan_conditions")


def validate_before_publish(spark, root):
    """The three integrity checks with offenders, samples and pass flags."""
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    return quality.validate_before_publish(patients, conditions, medications)


def duplicate_facts(spark, root):
    """Facts repeated for one patient and text, as left by files loaded twice."""
    conditions, medications = _tables(spark, root, "conditions", "medications")
    return quality.duplicate_facts(conditions, medications)


DUPLICATE_FACTS_SQL = """
SELECT kind, patient_id, label, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(data_inclusao) AS first_load, max(data_inclusao) AS last_load
FROM (SELECT 'condition' AS kind, id, patient_id, condition_text AS label, data_inclusao FROM conditions
      UNION ALL
      SELECT 'medication', id, patient_id, medication_text, data_inclusao FROM medications)
GROUP BY kind, patient_id, label HAVING count(*) > 1
"""


def label_variants(spark, root):
    """Stored texts differing only in case, white space or Unicode form."""
    conditions, medications = _tables(spark, root, "conditions", "medications")
    return variants.label_variants(conditions, medications)


def label_merge_map(spark, root):
    """Store which label each text merges into, and rank the merged top-10 labels of both kinds from it."""
    path = f"{work_root(spark, 'label_merge_map')}/mapping"
    variants.label_merge_map(*_tables(spark, root, "conditions", "medications")).write.parquet(path)
    mapping = spark.read.parquet(path)
    merged = mapping.groupBy("kind", "canonical").agg(F.sum("occurrences").alias("merged_count"))
    top = variants.merged_top_labels(mapping).select("kind", "canonical", "merged_rank")
    same = lambda other: (F.col("m.kind") == F.col(f"{other}.kind")) & F.col("m.canonical").eqNullSafe(F.col(f"{other}.canonical"))
    return (mapping.alias("m").join(merged.alias("g"), same("g")).join(top.alias("t"), same("t"), "left")
            .select("m.kind", "m.label", "m.canonical", "m.occurrences", "g.merged_count", "t.merged_rank"))


def near_duplicate_labels(spark, root):
    """Groups of texts naming one concept in different wording, with a canonical spelling."""
    conditions, medications = _tables(spark, root, "conditions", "medications")
    return variants.near_duplicate_labels(conditions, medications)


def merged_top_conditions(spark, root):
    """The 10 most frequent conditions after merging case, space and Unicode spelling variants."""
    (conditions,) = _tables(spark, root, "conditions")
    merged = variants.merged_label_counts(conditions, "condition_text")
    order = [F.col("count").desc(), F.col("condition_text").asc_nulls_first()]
    top = merged.orderBy(*order).limit(counts.TOP_K)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "condition_text", "count", "spellings")


# -- table-level counts --------------------------------------------------

def _core(spark, root):
    names = ("patients", "conditions", "medications", "processed_files")
    return dict(zip(names, _tables(spark, root, *names)))


def table_row_counts(spark, root):
    """Rows in each of the four core tables and their total."""
    return counts.table_row_counts(_core(spark, root))


TABLE_ROW_COUNTS_SQL = """
SELECT 'patients' AS table_name, count(*) AS rows FROM patients
UNION ALL SELECT 'conditions', count(*) FROM conditions
UNION ALL SELECT 'medications', count(*) FROM medications
UNION ALL SELECT 'processed_files', count(*) FROM processed_files
UNION ALL SELECT 'total', (SELECT count(*) FROM patients) + (SELECT count(*) FROM conditions)
  + (SELECT count(*) FROM medications) + (SELECT count(*) FROM processed_files)
"""


def daily_load_counts(spark, root):
    """Rows loaded per UTC day into each core table."""
    return counts.daily_load_counts(_core(spark, root))


DAILY_LOAD_COUNTS_SQL = """
SELECT table_name, load_date, count(*) AS rows FROM (
  SELECT 'patients' AS table_name, CAST(timezone('UTC', data_inclusao) AS DATE) AS load_date FROM patients
  UNION ALL SELECT 'conditions', CAST(timezone('UTC', data_inclusao) AS DATE) FROM conditions
  UNION ALL SELECT 'medications', CAST(timezone('UTC', data_inclusao) AS DATE) FROM medications
  UNION ALL SELECT 'processed_files', CAST(timezone('UTC', data_inclusao) AS DATE) FROM processed_files)
GROUP BY table_name, load_date
"""


def ingest_batches(spark, root):
    """Ledger entries per minute-of-load label (data_process_yyyyMMdd_HsHH-mm)."""
    (ledger,) = _tables(spark, root, "processed_files")
    return counts.ingest_batches(ledger)


INGEST_BATCHES_SQL = """
SELECT strftime(timezone('UTC', data_inclusao), 'data_process_%Y%m%d_Hs%H-%M') AS batch_label,
       count(*) AS files, min(data_inclusao) AS first_recorded, max(data_inclusao) AS last_recorded
FROM processed_files GROUP BY 1
"""


# -- profiles --------------------------------------------------------------

def patient_fact_profile(spark, root):
    """Per stored patient: fact rows and distinct texts of each kind."""
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    return profiles.patient_fact_profile(patients, conditions, medications)


PATIENT_FACT_PROFILE_SQL = """
SELECT p.patient_id, p.gender,
  (SELECT count(*) FROM conditions c WHERE c.patient_id = p.patient_id) AS conditions,
  (SELECT count(*) FROM medications m WHERE m.patient_id = p.patient_id) AS medications,
  (SELECT count(DISTINCT condition_text) FROM conditions c WHERE c.patient_id = p.patient_id) AS distinct_conditions,
  (SELECT count(DISTINCT medication_text) FROM medications m WHERE m.patient_id = p.patient_id) AS distinct_medications
FROM patients p WHERE p.patient_id IS NOT NULL
"""


def patients_without_facts(spark, root):
    """Stored patients with neither a condition nor a medication row."""
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    return profiles.patients_without_facts(patients, conditions, medications)


PATIENTS_WITHOUT_FACTS_SQL = """
SELECT * FROM patients p WHERE p.patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM conditions c WHERE c.patient_id = p.patient_id)
  AND NOT EXISTS (SELECT 1 FROM medications m WHERE m.patient_id = p.patient_id)
"""


def patients_per_label(spark, root):
    """Per text: occurrences, distinct patient ids and stored cohort patients."""
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    return (profiles.patients_per_label(patients, conditions, "condition", "condition_text")
            .unionByName(profiles.patients_per_label(patients, medications, "medication",
                                                     "medication_text")))


def _per_label_sql(kind: str, table: str, text_col: str) -> str:
    return f"""
SELECT '{kind}' AS kind, f.{text_col} AS label, sum(f.n) AS occurrences, count(f.patient_id) AS distinct_ids,
       coalesce(sum(s.stored), 0) AS cohort_patients
FROM (SELECT {text_col}, patient_id, count(*) AS n FROM {table} GROUP BY {text_col}, patient_id) f
LEFT JOIN (SELECT patient_id, count(*) AS stored FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id) s
  ON s.patient_id = f.patient_id
GROUP BY f.{text_col}
"""


PATIENTS_PER_LABEL_SQL = (_per_label_sql("condition", "conditions", "condition_text")
                          + " UNION ALL "
                          + _per_label_sql("medication", "medications", "medication_text"))


def condition_medication_pairs(spark, root):
    """For each condition text and medication text, the patients holding both."""
    conditions, medications = _tables(spark, root, "conditions", "medications")
    return profiles.condition_medication_pairs(conditions, medications)


CONDITION_MEDICATION_PAIRS_SQL = """
SELECT c.condition_text, m.medication_text, count(DISTINCT c.patient_id) AS patients
FROM (SELECT DISTINCT patient_id, condition_text FROM conditions
      WHERE patient_id IS NOT NULL AND condition_text IS NOT NULL) c
JOIN (SELECT DISTINCT patient_id, medication_text FROM medications
      WHERE patient_id IS NOT NULL AND medication_text IS NOT NULL) m ON c.patient_id = m.patient_id
GROUP BY c.condition_text, m.medication_text
"""


# -- sketches ---------------------------------------------------------------

def approx_patients_per_condition(spark, root):
    """Estimated distinct patients per condition text (HyperLogLog++)."""
    (conditions,) = _tables(spark, root, "conditions")
    return sketches.approx_patients_per_label(conditions, "condition_text")


def approx_patients_per_medication(spark, root):
    """Estimated distinct patients per medication text (HyperLogLog++)."""
    (medications,) = _tables(spark, root, "medications")
    return sketches.approx_patients_per_label(medications, "medication_text")


def approx_top_conditions(spark, root):
    """Condition texts holding at least 1% of condition rows, with estimated counts (one pass)."""
    (conditions,) = _tables(spark, root, "conditions")
    return sketches.heavy_labels(conditions, "condition_text", 0.01)


# -- summaries ---------------------------------------------------------------

def stale_summary_labels(spark, root):
    """Published summary labels that have left the current top 10, with stored and current counts.

    Upserting keeps such rows with their old counts; this report shows how
    far they have drifted so a replace can be scheduled.
    """
    parts = []
    for summary, table, facts_table, text_col in (
            ("conditions", "aggregated_conditions", "conditions", "condition_text"),
            ("medications", "aggregated_medications", "medications", "medication_text")):
        stored, facts = _tables(spark, root, table, facts_table)
        top = counts.top_labels(facts, text_col).select(text_col)
        current = counts.label_counts(facts.where(F.col(text_col).isNotNull()), text_col)
        stale = stored.join(top, text_col, "left_anti").join(current.withColumnRenamed(
            "count", "current_count"), text_col, "left")
        parts.append(stale.select(
            F.lit(summary).alias("summary"), F.col(text_col).alias("label"),
            F.col("count").alias("stored_count"),
            F.coalesce(F.col("current_count"), F.lit(0)).cast("long").alias("current_count"),
            "data_inclusao"))
    return parts[0].unionByName(parts[1])


def _stale_sql(summary: str, table: str, facts: str, text_col: str, top_sql: str) -> str:
    return f"""
SELECT '{summary}' AS summary, s.{text_col} AS label, s.count AS stored_count,
       coalesce((SELECT count(*) FROM {facts} f WHERE f.{text_col} = s.{text_col}), 0) AS current_count,
       s.data_inclusao
FROM {table} s
WHERE s.{text_col} NOT IN (SELECT {text_col} FROM ({top_sql}) WHERE {text_col} IS NOT NULL)
"""


STALE_SUMMARY_LABELS_SQL = (
    _stale_sql("conditions", "aggregated_conditions", "conditions", "condition_text", TOP_CONDITIONS_SQL)
    + " UNION ALL "
    + _stale_sql("medications", "aggregated_medications", "medications", "medication_text",
                 TOP_MEDICATIONS_SQL))


# -- runs, periods and patterns --------------------------------------------

def ingest_sessions(spark, root):
    """Ledger entries grouped into the ingest runs that wrote them."""
    (ledger,) = _tables(spark, root, "processed_files")
    return counts.ingest_sessions(ledger)


INGEST_SESSIONS_SQL = """
SELECT 'data_process_' || strftime(min(data_inclusao), '%Y%m%d_Hs%H-%M') AS batch_label,
       min(data_inclusao) AS started_at, max(data_inclusao) AS ended_at, count(*) AS files
FROM (SELECT data_inclusao, sum(new) OVER (ORDER BY data_inclusao) AS run
      FROM (SELECT data_inclusao, CASE WHEN data_inclusao - lag(data_inclusao) OVER (ORDER BY data_inclusao)
                                            > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
            FROM processed_files WHERE data_inclusao IS NOT NULL))
GROUP BY run
"""


def store_daily_patients(store: TableStore) -> None:
    """Store one sketch of distinct patients per label and load date, for ``patients_in_period``."""
    facts = [sketches.daily_patient_sketches(store.read(table), kind, text) for kind, (table, text) in FACT_TABLES.items()]
    run_id = f"daily-{uuid.uuid4().hex}"
    store.write_batch("daily_patients", facts[0].unionByName(facts[1]), run_id)
    store.commit(run_id, [("daily_patients", run_id, "replace")])


def patients_in_period(spark, root, first=dt.date(2025, 1, 1), last=dt.date(2025, 12, 31)):
    """Estimated distinct patients per condition and medication between two load dates, from stored daily sketches."""
    configure(spark)
    store = TableStore(spark, base_dir=root, work_dir=work_root(spark, "patients_in_period"))
    store_daily_patients(store)
    return sketches.patients_in_period(store.read("daily_patients"), first, last)


def cohort_by_expression(spark, root, wanted=None):
    """Patients for whom an expression of labels is true.

    By default: those with the most common condition and the most common
    medication, but not the second most common condition.
    """
    patients, conditions, medications = _tables(spark, root, "patients", "conditions", "medications")
    if wanted is None:
        # A missing label is one that nobody has.
        first, second = ([r["condition_text"] for r in counts.top_labels(conditions, "condition_text", 2).orderBy("rank").collect()] + [None] * 2)[:2]
        drug = ([r["medication_text"] for r in counts.top_labels(medications, "medication_text", 1).collect()] + [None])[0]
        wanted = cohorts.Has("condition", first) & cohorts.Has("medication", drug) & ~cohorts.Has("condition", second)
    return cohorts.cohort_by_expression(patients, {"condition": conditions, "medication": medications}, wanted)


COHORT_BY_EXPRESSION_SQL = """
WITH top AS (SELECT condition_text AS text, row_number() OVER (ORDER BY count(*) DESC, condition_text NULLS FIRST) AS rank
             FROM conditions GROUP BY condition_text),
     drug AS (SELECT medication_text AS text FROM medications GROUP BY medication_text
              ORDER BY count(*) DESC, medication_text NULLS FIRST LIMIT 1)
SELECT patient_id, gender, data_inclusao FROM patients p
WHERE EXISTS (SELECT 1 FROM conditions c, top WHERE c.patient_id = p.patient_id AND c.condition_text = top.text AND rank = 1)
  AND EXISTS (SELECT 1 FROM medications m, drug WHERE m.patient_id = p.patient_id AND m.medication_text = drug.text)
  AND NOT EXISTS (SELECT 1 FROM conditions c, top WHERE c.patient_id = p.patient_id AND c.condition_text = top.text AND rank = 2)
"""


def conditions_occurring_together(spark, root):
    """Groups of conditions that at least a tenth of all patients have together."""
    (conditions,) = _tables(spark, root, "conditions")
    ensure_checkpoint_dir(spark)
    return patterns.conditions_occurring_together(conditions)
