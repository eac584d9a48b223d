"""Ranked search against a plain version in Python integers."""

import math
import random
import re
from collections import Counter

import numpy as np

from clinicalflow.llm import ranked_search
from clinicalflow.llm.ranked_search import search, tile_scores

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_terms = len(held), sum(t.total() for _, t in held)
    holders = Counter(term for _, t in held for term in t)
    rows = []
    for item, text in items:
        scores = []
        for doc, words in held:
            m = 75 + 25 * words.total() * n_docs // n_terms
            score = 0
            for term, times in Counter(terms(text)).items():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += times * weight * (1_000_000_000 * words[term] // (1000 * words[term] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def made_up(r, size):
    return "".join(r.choice(["cat", "Dog", "élan", "É", "x1", "42", "zebra", "owl"]) + r.choice([" ", "-", "\n", "  "]) for _ in range(size))


def test_equals_plain_search(spark, monkeypatch):
    r = random.Random(5)
    docs = [(i * 7 % 101, made_up(r, r.choice([0, 1, 3, 3, 40]))) for i in range(100)]
    docs += [(200 + i, "cat cat dog") for i in range(30)] + [(300, None), (301, "-- !"), (302, "cat " * 30_000)]
    items = [(1, "cat, DOG"), (2, "élan É cat cat cat"), (3, "nowhere"), (4, ""), (5, "Zebra " * 3000 + "owl"), (6, "dog")]
    for tile in (7, 512):
        monkeypatch.setattr(ranked_search, "TILE_DOCS", tile)
        found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                       spark.createDataFrame(items, "item_id long, text string"), k=20)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 20)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(3, "owl", 1), (3, "owl", 1), (None, "owl", 1), (4, None, 1)], "doc_id long, text string, rank int")
    items = spark.createDataFrame([(1, "owl", 0), (1, "owl", 0), (None, "owl", 0), (2, None, 0)], "item_id long, text string, score int")
    found = [(r.item_id, r["rank"], r.doc_id) for r in search(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(i, n, d) for i in (1, None) for n, d in ((1, None), (2, 3), (3, 3))], key=str)
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0


def test_large_weights_stay_exact():
    r = random.Random(2)
    weights = np.array([[r.choice([0, 1, 30_000, 10 ** 11]) for _ in range(5000)] for _ in range(3)], np.int64)
    impacts = np.array([[r.randrange(999_999) for _ in range(5000)] for _ in range(2)], np.int64)
    weights[:, 40:] %= 10 ** 10
    expected = [[sum(a * b for a, b in zip(x, y)) for y in impacts.tolist()] for x in weights.tolist()]
    assert tile_scores(weights, impacts).tolist() == expected
