"""Plain-Python statement of how one bundle file is classified, for tests only.

It mirrors the rules the Spark parser implements so the two can be compared
row by row on real and hand-made bytes.
"""

from __future__ import annotations

import json


# A value the loader's rules leave open (a non-string id or gender).
OPEN = object()


def same_owner(got, expected) -> bool:
    """Owner (id, gender) equality where open values match anything."""
    return all(e is OPEN or g == e for g, e in zip(got, expected))


def _label(holder_present, holder):
    """(text or None, malformed?) for a code-like object."""
    if not holder_present:
        return None, False
    if not isinstance(holder, dict):
        return None, True
    if "text" not in holder:
        return None, False
    text = holder["text"]
    if not isinstance(text, str):
        return None, True
    return text, False


def expected_outcome(content: bytes) -> dict:
    out = {"readable": False, "entry_count": None, "status": "error", "reason": None,
           "owner_id": None, "owner_gender": None, "entries": None}
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        out["reason"] = "encoding"
        return out
    if text.startswith("﻿"):
        out["reason"] = "encoding"
        return out
    try:
        doc = json.loads(text)
    except ValueError:
        out["reason"] = "syntax"
        return out
    if not isinstance(doc, dict):
        out["reason"] = "shape"
        return out
    out["readable"] = True
    entry = doc.get("entry", [])
    if "entry" not in doc:
        out["entry_count"] = 0
    elif isinstance(entry, list):
        out["entry_count"] = len(entry)
    if isinstance(entry, list):
        entries = entry
        out["entries"] = []
    elif entry == "" or entry == {}:
        entries = []
    else:
        out["reason"] = "shape"
        return out
    rows = []
    shape_bad = False
    for pos, e in enumerate(entries):
        if not isinstance(e, dict):
            shape_bad = True
            rows.append((pos, None, None, None, None, False))
            continue
        if "resource" in e and not isinstance(e["resource"], dict):
            shape_bad = True
            rows.append((pos, None, None, None, None, False))
            continue
        res = e.get("resource", {})
        rtype = res.get("resourceType")
        rtype = rtype if isinstance(rtype, str) else None
        kind = raw = None
        bad = False
        pid = gender = None
        if rtype == "Condition":
            kind = "condition"
            raw, bad = _label("code" in res, res.get("code"))
        elif rtype == "MedicationRequest":
            kind = "medication"
            raw, bad = _label("medicationCodeableConcept" in res, res.get("medicationCodeableConcept"))
        elif rtype == "Patient":
            pid = res.get("id")
            if not (pid is None or isinstance(pid, str)):
                pid = OPEN
            gender = res.get("gender", "unknown")
            if not (gender is None or isinstance(gender, str)):
                gender = OPEN
        rows.append((pos, rtype, kind, raw, (pid, gender), bad))
    if out["entries"] is not None:
        out["entries"] = [(r[0], r[1]) for r in rows]
    if shape_bad:
        out["reason"] = "shape"
        return out
    patients = [r for r in rows if r[1] == "Patient"]
    if patients and any(r[5] for r in rows):
        out["reason"] = "label"
        return out
    if not patients:
        out["status"] = out["reason"] = "no_patient"
        return out
    out["status"] = "ok"
    out["owner_id"], out["owner_gender"] = patients[0][4]
    out["facts"] = [(r[0], r[2], r[3].replace("/", "-").replace("\\", "-").replace("[", "(").replace("]", ")"))
                    for r in rows if r[2] and r[3] is not None
                    and r[3].replace("/", "-").replace("\\", "-").replace("[", "(").replace("]", ")") != ""]
    out["patient_count"] = len(patients)
    return out
