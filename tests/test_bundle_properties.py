"""Generated bundles: the Spark parser agrees with the plain-Python rules on every one.

All documents are made up by the generator for the test.
"""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bundle_rules import expected_outcome, same_owner
from clinicalflow.functions.text import clean_text
from clinicalflow.operators.bundles import explode_facts, parse_bundles

ABSENT = object()

texts = st.one_of(st.text(max_size=8), st.sampled_from(["", " ", "a/b", "[x]", "a\\b", "Ásthma", "é"]))
odd_values = st.one_of(st.none(), st.integers(-3, 3), st.booleans(), st.just([]), st.just({}), texts)


def optional(strategy):
    return st.one_of(st.just(ABSENT), strategy)


holder = st.one_of(odd_values, st.fixed_dictionaries({}, optional={"text": st.one_of(texts, odd_values)}))

resource = st.fixed_dictionaries(
    {},
    optional={
        "resourceType": st.one_of(st.sampled_from(["Patient", "Condition", "MedicationRequest",
                                                   "Observation", "patient"]), odd_values),
        "id": st.one_of(texts, odd_values),
        "gender": st.one_of(texts, st.none()),
        "code": holder,
        "medicationCodeableConcept": holder,
    })

entry = st.one_of(
    st.fixed_dictionaries({"resource": resource}),
    st.fixed_dictionaries({"resource": odd_values}),
    st.just({}),
    odd_values)

root = st.one_of(
    st.fixed_dictionaries({"entry": st.lists(entry, max_size=6)}),
    st.fixed_dictionaries({"entry": st.lists(st.fixed_dictionaries({"resource": resource}), max_size=6)}),
    st.fixed_dictionaries({"entry": odd_values}),
    st.just({}),
    st.lists(st.integers(), max_size=2))


@st.composite
def documents(draw):
    doc = draw(root)
    body = json.dumps(doc, ensure_ascii=draw(st.booleans()))
    tweak = draw(st.sampled_from(["none"] * 8 + ["trailing", "bom", "truncate", "space", "nan"]))
    if tweak == "trailing":
        body += draw(st.sampled_from([" x", "}", "]", ",{}", "\n\n"]))
    elif tweak == "truncate" and len(body) > 2:
        body = body[: len(body) // 2]
    elif tweak == "space":
        body = "  \n" + body + "\t"
    elif tweak == "nan" and body.startswith("{") and body != "{}":
        body = '{"n": NaN, ' + body[1:]
    data = body.encode("utf-8")
    if tweak == "bom":
        data = b"\xef\xbb\xbf" + data
    return data


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.data_too_large])
@given(st.lists(documents(), min_size=50, max_size=120))
def test_parser_agrees_with_rules(spark, docs):
    df = spark.createDataFrame([(f"f{i}.json", bytearray(d)) for i, d in enumerate(docs)],
                               "file_name string, content binary")
    parsed = parse_bundles(df).cache()
    got = {r.file_name: r for r in parsed.collect()}
    facts = {}
    ok = parsed.where("status = 'ok'")
    for kind in ("condition", "medication"):
        for r in explode_facts(ok, kind, "text").collect():
            facts.setdefault(r.file_name, set()).add((r.position, r.text))
    parsed.unpersist()
    for i, d in enumerate(docs):
        name = f"f{i}.json"
        want, have = expected_outcome(d), got[name]
        assert (have.readable, have.status, have.reason) == (want["readable"], want["status"],
                                                             want["reason"]), d
        if want["readable"]:
            assert have.entry_count == want["entry_count"], d
        if want["status"] == "ok":
            assert same_owner((have.owner_id, have.owner_gender), (want["owner_id"], want["owner_gender"])), d
            assert facts.get(name, set()) == {(p, t) for p, _, t in want["facts"]}, d


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_cleaning_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(clean_text(df.t).alias("once")).select("once", clean_text("once").alias("twice")).collect()
    for r in rows:
        assert r.once == r.twice
        assert not set("/\\[]") & set(r.once)
