"""Grouping of label spellings and heavy labels, on made-up labels."""

import pytest
from clinicalflow.operators.variants import concept_key_py, label_merge_map, merged_top_labels, near_duplicate_labels


@pytest.mark.parametrize("a, b", [
    ("Drug 2.5 MG", "Drug 5.2 MG"), ("Drug 5 MG 10 ML", "Drug 10 MG 5 ML"), ("Drug 5 MG", "Drug 5 ML"), ("Drug 1", "Drug 11")])
def test_other_doses_are_other_concepts(a, b):
    assert concept_key_py(a) != concept_key_py(b)


@pytest.mark.parametrize("a, b", [
    ("Acute Bronchitis (disorder)", "bronchitis, acute - disorder"), ("Drug 2.5 MG Tablet", "tablet Drug 2,5mg"), ("Caf\u00e9", "CAFE\u0301")])
def test_other_wording_is_the_same_concept(a, b):
    assert concept_key_py(a) == concept_key_py(b)


def facts(spark, kind, texts):
    return spark.createDataFrame([(t,) for t in texts], f"{kind}_text string")


def test_near_duplicates_list_spellings(spark):
    conditions = facts(spark, "condition", ["Flu, acute", "acute flu", "acute flu", "Cold", None, ""])
    got = near_duplicate_labels(conditions, facts(spark, "medication", ["Acute flu"])).collect()
    assert [(r.kind, r.variants, r.canonical, r.occurrences) for r in got] == [("condition", ["Flu, acute", "acute flu"], "acute flu", 3)]


def test_merge_map_and_top_labels(spark):
    conditions = facts(spark, "condition", ["Flu", "flu ", "FLU", "FLU", None, None, "", " ", "Cold", "Cold", "Cold"])
    mapping = label_merge_map(conditions, facts(spark, "medication", ["flu"]))
    got = {(r.kind, r.label): (r.canonical, r.occurrences) for r in mapping.collect()}
    assert got == {("condition", "Flu"): ("FLU", 1), ("condition", "flu "): ("FLU", 1), ("condition", "FLU"): ("FLU", 2),
                   ("condition", None): (None, 2), ("condition", ""): ("", 1), ("condition", " "): ("", 1),
                   ("condition", "Cold"): ("Cold", 3), ("medication", "flu"): ("flu", 1)}
    top = {(r.kind, r.merged_rank): (r.canonical, r.merged_count) for r in merged_top_labels(mapping, 3).collect()}
    assert top == {("condition", 1): ("FLU", 4), ("condition", 2): ("Cold", 3), ("condition", 3): (None, 2), ("medication", 1): ("flu", 1)}
