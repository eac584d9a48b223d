"""Passage removal against a plain reading of the rule."""

import random

from clinicalflow.llm.repeated_passages import remove_repeated_passages


def expected(rows, window):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for p in range(len(words) - window + 1):
            key = tuple(words[p:p + window])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for p in range(len(words) - window + 1):
            if first[tuple(words[p:p + window])] < i:
                gone.update(range(p, p + window))
        out.append((i, len(words), len(gone), b" ".join(w for p, w in enumerate(words) if p not in gone).decode()))
    return sorted(out)


def made_up_rows(seed=5):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["é", "ü,", "A b"]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [text(n) for n in (49, 50, 51, 80, 300)]
    rows = [(i, text(r.randrange(0, 80)) + r.choice([" ", "\n", "\t "]) + r.choice(shared) + " " + text(r.randrange(0, 60)))
            for i in range(60)]
    rows += [(100 + i, shared[4] if i % 2 else shared[4].replace("w7 ", "w8 ", i)) for i in range(20)]
    same = text(400)
    rows += [(200 + i, same) for i in range(10)] + [(300, None), (301, ""), (302, " \n"), (303, "the " * 200), (304, "the " * 90)]
    r.shuffle(rows)
    return rows


def test_equals_plain_rule(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, phrase string, shard int")
    for window in (50, 20):
        got = sorted(map(tuple, remove_repeated_passages(docs.repartition(5), window).collect()))
        assert got == expected(rows, window)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = {(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, 0), (None, 60)}
