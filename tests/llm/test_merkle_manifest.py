"""Merkle manifests against a plain tree in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clinicalflow.llm import merkle_manifest
from clinicalflow.llm.merkle_manifest import folded, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    proofs, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for node in run:
                for i in groups[node]:
                    proofs[i] += [leaves[other] for other in run if other != node]
        leaves, groups = [digest(*[leaves[i] for i in run]) for run in runs], [[i for n in run for i in groups[n]] for run in runs]
    return leaves[0], proofs


def plain_manifest(rows):
    sources, found = {}, []
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        own = sorted(sources[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append((own, *plain_tree([leaf(r) for r in own])))
    root, upper = plain_tree([subroot for _, subroot, _ in trees])
    for (own, subroot, proofs), above in zip(trees, upper):
        found += [(r[0], leaf(r), subroot, root, "".join(proof + above)) for r, proof in zip(own, proofs)]
    return sorted(found, key=str)


@pytest.mark.parametrize("levels", [1, 2, 5])
def test_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    sizes = {None: 2, "": 1, "a": 3, "b": 4, "é": 28, "z": 83, "B": 10}
    rows = [(i * 11 % 997, source, "en", i, f"text {i}\n") for source, size in sizes.items() for i in range(size)]
    rows += [(None, "a", None, None, None), (5, "b", "en", 1, "same"), (5, "b", "en", 1, "same"), (5, "b", "en", 1, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA + ", root int, path int")
    found = manifest(docs).cache()
    proof = F.array_join(F.transform("path", lambda s: s["siblings"]), "")
    got = found.select("doc_id", "leaf", "subroot", "root", proof).collect()
    assert sorted(map(tuple, got), key=str) == plain_manifest(rows)
    # A leaf folds to the root, and no other leaf does in its place.
    path = F.col("path")
    assert found.where(folded(F.col("leaf"), path) != F.col("root")).count() == 0
    assert found.where(folded(F.sha2("leaf", 256), path) == F.col("root")).count() == 0


def test_small_datasets(spark):
    one = spark.createDataFrame([(1, None, None, None, None)], SCHEMA)
    row = manifest(one).first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None, None, None)) and row.path == []
    assert manifest(one.limit(0)).count() == 0
