"""Cohort expressions, similar ids, frequent sets, sessions and periods against plain Python."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from clinicalflow import schemas
from clinicalflow.operators.cohorts import Has, cohort_by_expression
from clinicalflow.operators.counts import ingest_sessions

T = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up patients with random labels; some nearly equal, some without an id or a text."""
    r = random.Random(4)
    sets = {}
    for n in range(60):
        size = r.choice([0, 1, 4, 5, 6, 12, 25])
        sets[f"p{n:02}"] = {(r.choice(["condition", "medication"]), f"label {min(r.randrange(40), r.randrange(40))}") for _ in range(size)}
    for n in range(0, 60, 3):
        sets[f"q{n:02}"] = {x for x in sets[f"p{n:02}"] if r.random() < 0.9}
    rows = {"condition": [(None, "label 1"), (None, None)], "medication": [("p01", None), ("p02", None)]}
    for patient, own in sets.items():
        for kind, text in own:
            rows[kind] += [(patient, text)] * r.choice([1, 1, 3])
    facts = {kind: spark.createDataFrame([(n, p, t, T) for n, (p, t) in enumerate(found)], schemas.TABLES[schemas.FACT_TABLES[kind][0]]).cache()
             for kind, found in rows.items()}
    return sets, facts


def test_cohort_expressions(spark, made_up):
    sets, facts = made_up
    patients = spark.createDataFrame([(p, "male", T) for p in [*sets, "p01", "new", None]], schemas.PATIENTS)
    a, b, c = ("condition", "label 1"), ("medication", "label 2"), ("condition", "label 3")
    nothing = ("medication", None)
    cases = [(Has(*a) & Has(*b) & ~Has(*c), lambda s: a in s and b in s and c not in s), (~(Has(*a) | ~Has(*b)), lambda s: a not in s and b in s),
             (~Has(*nothing), lambda s: True), (Has(*nothing) | Has(*a), lambda s: a in s)]
    for wanted, rule in cases:
        expected = sorted(str(p) for p in [*sets, "p01", "new", None] if rule(sets.get(p, set())))
        assert sorted(str(r.patient_id) for r in cohort_by_expression(patients, facts, wanted).collect()) == expected
    with pytest.raises(ValueError):
        Has("allergy", "x")


def test_sessions(spark):
    minutes = [0, 0, 29, 59, 89, 120, 150, 500, 530, 561]
    times = [T + dt.timedelta(minutes=m) for m in minutes] + [T + dt.timedelta(minutes=591, seconds=1), None]
    ledger = spark.createDataFrame([(str(n), t) for n, t in enumerate(times)], schemas.PROCESSED_FILES)
    at = lambda m, s=0: T + dt.timedelta(minutes=m, seconds=s)
    assert sorted(map(tuple, ingest_sessions(ledger).collect())) == [
        ("data_process_20250101_Hs00-00", at(0), at(89), 5), ("data_process_20250101_Hs02-00", at(120), at(150), 2),
        ("data_process_20250101_Hs08-20", at(500), at(530), 2), ("data_process_20250101_Hs09-21", at(561), at(561), 1),
        ("data_process_20250101_Hs09-51", at(591, 1), at(591, 1), 1)]
