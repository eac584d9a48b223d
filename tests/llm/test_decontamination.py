import random

import numpy as np

from clinicalflow.llm.decontamination import closest, find_benchmark_items, without_benchmark_items

WORDS = ["the", "of", "and", "to", "in"] * 20 + [f"word{i}" for i in range(400)]


def plain_closest(item, words):
    row = [0] * (len(words) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(words, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min((e, j) for j, e in enumerate(row))


def test_edit_distance_equals_plain_table():
    r = random.Random(4)
    for _ in range(200):
        item, words = ([r.randrange(6) for _ in range(r.randrange(1, n))] for n in (80, 60))
        assert closest(np.array(item), np.array(words)) == plain_closest(item, words)


def edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        at = r.randrange(len(words))
        words[at:at + r.choice([0, 1, 1])] = r.choice([[], ["new"], [r.choice(WORDS)]])
    return words


def test_finds_copies_with_edits_and_leaves_the_rest(spark):
    r = random.Random(9)
    text = lambda n: [r.choice(WORDS) for _ in range(n)]
    items = {i: text(r.randrange(14, 70)) for i in range(60)}
    docs, leaks = [], set()
    for i in range(600):
        words = text(r.randrange(0, 300))
        if i % 2:
            item = r.randrange(60)
            at = r.randrange(len(words) + 1)
            words[at:at] = edited(r, items[item], r.randrange(0, len(items[item]) // 8 + 1))
            leaks.add((i, item))
        docs.append((i, " ".join(words).capitalize().replace(" of ", ", OF\n")))
    benchmark = spark.createDataFrame([(i, " ".join(w), 1) for i, w in items.items()] + [(90, None, 1), (91, "the of", 1), (92, "", 1)],
                                      "item_id long, text string, doc_id int")
    docs = spark.createDataFrame([(*d, 7) for d in docs + [(900, None), (901, ""), (902, "the of")]], "doc_id long, text string, item_id int")
    found = {(x.doc_id, x.item_id) for x in find_benchmark_items(docs, benchmark).collect()}
    assert found <= leaks and len(found) >= 0.97 * len(leaks)
    assert without_benchmark_items(docs, benchmark).count() == 603 - len({d for d, _ in found})
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_reports_where_the_copy_is(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"a b c {item} d e"), (1, item), (2, item.replace("six", "x"))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    got = sorted(map(tuple, find_benchmark_items(docs, benchmark).collect()))
    assert got == [(1, 5, 0, 10, 0), (1, 5, 3, 13, 0), (2, 5, 0, 10, 1)]


def test_finds_copies_wherever_a_fifth_of_the_words_is_edited(spark):
    r = random.Random(5)
    items, docs = {}, []
    for n in range(8, 70):
        items[n] = [f"w{r.randrange(5000)}" for _ in range(n)]
        edits = n // 5
        for places in (range(edits), range(1, 2 * edits, 2), range(n - edits, n), range(2, n, 5), r.sample(range(n), edits)):
            for new in (["new"], [], None):
                words = list(items[n])
                for at in sorted(list(places)[:edits], reverse=True):
                    words[at:at + 1] = ["new", words[at]] if new is None else new
                docs.append((len(docs), n, " ".join(["before"] * 3 + words + ["after"] * 3)))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, item long, text string"), benchmark)
    assert {(x.doc_id, x.item_id) for x in found.collect()} == {(d, n) for d, n, _ in docs}


def test_short_copies_are_found_in_any_batch(spark):
    items = spark.createDataFrame([(1, "one two three four five six seven eight")], "item_id long, text string")
    copy = "one two three four five six seven"
    for texts in ([copy], [copy, "something else that is longer than the copy"]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
        assert [(r.doc_id, r.item_id, r.edits) for r in find_benchmark_items(docs, items).collect()] == [(0, 1, 1)]
