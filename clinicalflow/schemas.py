"""Fixed schemas of the stored tables and the landing inputs (never inferred)."""

from pyspark.sql.types import (BinaryType, DateType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FILE_LISTING = _schema(("file_name", StringType()), ("entry_type", StringType()),
                       ("url", StringType()), ("size_bytes", LongType()),
                       ("listed_at", TimestampType()))
BUNDLE_FILES = _schema(("file_name", StringType()), ("fetched_at", TimestampType()),
                       ("content", BinaryType()))
PROCESSED_FILES = _schema(("file_name", StringType()), ("data_inclusao", TimestampType()))
PATIENTS = _schema(("patient_id", StringType()), ("gender", StringType()),
                   ("data_inclusao", TimestampType()))
CONDITIONS = _schema(("id", LongType()), ("patient_id", StringType()),
                     ("condition_text", StringType()), ("data_inclusao", TimestampType()))
MEDICATIONS = _schema(("id", LongType()), ("patient_id", StringType()),
                      ("medication_text", StringType()), ("data_inclusao", TimestampType()))
AGGREGATED_CONDITIONS = _schema(("condition_text", StringType()), ("count", LongType()),
                                ("data_inclusao", TimestampType()))
AGGREGATED_MEDICATIONS = _schema(("medication_text", StringType()), ("count", LongType()),
                                 ("data_inclusao", TimestampType()))
# What each ingest run did with each file, and what the ingest stream did with each arrival.
INGEST_OUTCOMES = _schema(("file_name", StringType()), ("run_at", TimestampType()), ("outcome", StringType()))
STREAM_ARRIVALS = _schema(("file_name", StringType()), ("fetched_at", TimestampType()), ("status", StringType()),
                          ("patient_id", StringType()), ("conditions_added", LongType()),
                          ("medications_added", LongType()))
# Rows of the core tables that were taken out because they failed an integrity check.
SET_ASIDE_ROWS = _schema(("check_name", StringType()), ("id", LongType()), ("patient_id", StringType()),
                         ("value", StringType()), ("data_inclusao", TimestampType()))
# Landed files that could not be ingested, with the first reason that applied.
QUARANTINE = _schema(("file_name", StringType()), ("fetched_at", TimestampType()), ("reason", StringType()),
                     ("content", BinaryType()))
# Which bytes of a file the stored facts come from, and the ids of those facts: as many from the first one on.
FILE_FACTS = _schema(("file_name", StringType()), ("content_sha256", StringType()),
                     ("first_condition_id", LongType()), ("conditions", LongType()),
                     ("first_medication_id", LongType()), ("medications", LongType()))
# Rows per label of the stored tables, and the commit up to which they are counted.
LABEL_COUNTS = _schema(("summary", StringType()), ("label", StringType()), ("count", LongType()), ("as_of", LongType()))
# One distinct-patients sketch per kind, text and load date.
DAILY_PATIENTS = _schema(("kind", StringType()), ("label", StringType()), ("load_date", DateType()), ("sketch", BinaryType()))
GENDER_STATS = _schema(("gender", StringType()), ("count", LongType()),
                       ("data_inclusao", TimestampType()))

TABLES = {
    "file_listing": FILE_LISTING,
    "bundle_files": BUNDLE_FILES,
    "processed_files": PROCESSED_FILES,
    "patients": PATIENTS,
    "conditions": CONDITIONS,
    "medications": MEDICATIONS,
    "aggregated_conditions": AGGREGATED_CONDITIONS,
    "aggregated_medications": AGGREGATED_MEDICATIONS,
    "gender_stats": GENDER_STATS,
    "ingest_outcomes": INGEST_OUTCOMES,
    "stream_arrivals": STREAM_ARRIVALS,
    "set_aside_rows": SET_ASIDE_ROWS,
    "quarantine": QUARANTINE,
    "file_facts": FILE_FACTS,
    "label_counts": LABEL_COUNTS,
    "daily_patients": DAILY_PATIENTS,
}

# The four core tables, parents first.
CORE_TABLES = ("patients", "processed_files", "conditions", "medications")

# Fact tables and their text column, by kind.
FACT_TABLES = {"condition": ("conditions", "condition_text"),
               "medication": ("medications", "medication_text")}

# Summary tables and their key column.
SUMMARY_TABLES = {"conditions": ("aggregated_conditions", "condition_text"),
                  "medications": ("aggregated_medications", "medication_text"),
                  "gender": ("gender_stats", "gender")}
