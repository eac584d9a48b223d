"""Small hand-written bundles covering each rule of the loader.

All bundles, ids and labels here are made up for the tests.
"""

import datetime as dt
import json

LISTED = dt.datetime(2025, 1, 1, 0, 0, 0)
FETCHED = dt.datetime(2025, 1, 1, 0, 5, 0)


def patient(pid=None, gender=None, **extra):
    res = {"resourceType": "Patient"}
    if pid is not None:
        res["id"] = pid
    if gender is not None:
        res["gender"] = gender
    res.update(extra)
    return {"resource": res}


def condition(text=..., code=...):
    res = {"resourceType": "Condition"}
    if code is not ...:
        res["code"] = code
    elif text is not ...:
        res["code"] = {"text": text}
    return {"resource": res}


def medication(text=...):
    res = {"resourceType": "MedicationRequest"}
    if text is not ...:
        res["medicationCodeableConcept"] = {"text": text}
    return {"resource": res}


def doc(*entries):
    return json.dumps({"resourceType": "Bundle", "entry": list(entries)}).encode()


GOLDEN = {
    "01.json": doc(patient("p1", "male"), condition("Asthma"), condition("Asthma"),
                   condition("Flu [viral]"), medication("Drug 5 MG/ML"),
                   {"resource": {"resourceType": "Observation"}}),
    "02.json": doc(condition("Asthma"), patient("p2", "female"), patient("p9", "male"),
                   medication("A\\B")),
    "03.json": json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": "p3"}},
                                     condition(""), {"resource": {"resourceType": "Condition"}},
                                     condition(" "), {}]}).encode(),
    "04.json": json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": "p4",
                                                   "gender": None}},
                                     condition("Asthma")]}).encode(),
    "05.json": doc(patient("p1", "female"), condition("Flu (viral)")),
    "06.json": json.dumps({"entry": [{"resource": {"resourceType": "Condition",
                                                   "code": {"text": None}}}]}).encode(),
    "07.json": b"{}",
    "08.json": json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": "p5"}},
                                     condition("Asthma"),
                                     {"resource": {"resourceType": "Condition",
                                                   "code": {"text": None}}}]}).encode(),
    "09.json": b'{"entry": [{"resource": {"resourceType": "Patient", "id": "p7"',
    "10.json": b'[{"entry": []}]',
    "11.json": json.dumps({"entry": [{"resource": {"resourceType": "Patient", "id": "p6"}},
                                     {"resource": None}]}).encode(),
}

NOT_LISTED = {"notes.txt": b"not a bundle", "UPPER.JSON": doc(patient("p8", "male"))}


def golden_tables(spark):
    """(listing, landed) DataFrames for the golden bundles."""
    files = {**GOLDEN, **NOT_LISTED}
    listing = spark.createDataFrame(
        [(name, "file", f"https://example.invalid/{name}", len(content), LISTED)
         for name, content in files.items()],
        "file_name string, entry_type string, url string, size_bytes bigint, listed_at timestamp")
    landed = spark.createDataFrame(
        [(name, FETCHED, bytearray(content)) for name, content in files.items()],
        "file_name string, fetched_at timestamp, content binary")
    return listing, landed
