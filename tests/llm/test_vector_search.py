import math
import random

from clinicalflow.llm.vector_search import top_k, whole_vectors


def test_equals_brute_force(spark):
    r = random.Random(1)
    centres = [[r.gauss(0, 1) for _ in range(24)] for _ in range(4)]
    rows = [(i, [x + r.gauss(0, 0.3) for x in r.choice(centres)]) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(15)]  # ties
    rows += [(2000, None), (2100, [None] * 24), (2200, [math.nan] * 24), (2300, [math.inf] * 24), (2400, [])]
    vectors = whole_vectors(spark.createDataFrame([(*x, 1) for x in rows], "vec_id long, embedding array<float>, length int"))
    whole = {i: v for i, v in vectors.collect() if v}
    assert len(whole) == 715
    got = {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in top_k(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    want = {}
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert got == want


def test_few_or_no_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.0, 1.0]), (2, [1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert [tuple(x) for x in top_k(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 512 * 1024)]
    assert top_k(vectors.limit(0), vectors).count() == 0
