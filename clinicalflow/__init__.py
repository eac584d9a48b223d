"""clinicalflow: FHIR bundle ingestion and clinical reporting on Apache Spark.

Bundles (one JSON document per patient file) are listed, fetched, parsed and
loaded incrementally into patient, condition and medication tables; the
tables are validated, published and summarised with DataFrame jobs.

Subpackages:

* ``functions``  - column expressions (label cleaning, CSV flattening, ...).
* ``sources``    - table access, the upstream listing and the landing area.
* ``operators``  - DataFrame transforms: bundle parsing, counts, cohorts,
  integrity checks, merges and sketches.
* ``plans``      - end-to-end jobs that read and write stored tables:
  ingest, publish, export.
* ``streaming``  - Structured Streaming versions of ingest and the reports.
"""

from clinicalflow.session import configure, get_session, work_root

__all__ = ["configure", "get_session", "work_root"]
