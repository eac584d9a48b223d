from collections import Counter

import pytest

from clinicalflow.llm.source_mixture import in_mixed_order, mix_sources, smoothed_weights


def in_order(mixed):
    return [r.source for r in sorted(mixed.select("source", "slot", "place").collect(), key=lambda r: (r.slot, r.place))]


def most_off(order, sizes, weights):
    """The most documents by which a source is ever off its target; those that run out leave their weight to the others."""
    had, due, most = Counter(), dict.fromkeys(sizes, 0.0), 0.0
    for source in order:
        had[source] += 1
        left = 1.0
        while left > 1e-9 and (active := [s for s in sizes if sizes[s] - due[s] > 1e-6]):
            total = sum(weights[s] for s in active)
            step = min(left, *((sizes[s] - due[s]) * total / weights[s] for s in active))
            for s in active:
                due[s] += step * weights[s] / total
            left -= step
        most = max(most, *(abs(had[s] - due[s]) for s in sizes))
    return most


def documents(spark, sizes):
    return spark.createDataFrame([(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))], "doc_id long, source string")


@pytest.mark.parametrize("units", [[1], [5, 3, 2], [997, 1, 1, 1], [1] * 30 + [470, 500], [333, 333, 334]])
def test_each_source_stays_within_one_block(spark, units):
    weights = {f"s{i}": u for i, u in enumerate(units)}
    sizes = {s: 4 * u + 50 for s, u in weights.items()}
    order = in_order(mix_sources(documents(spark, sizes), weights))
    assert Counter(order) == sizes and most_off(order, sizes, weights) < 16


def test_every_one_of_many_sources_has_its_own_weight(spark):
    sizes = {f"site{i}": 2 + i % 23 for i in range(300)} | {"large": 900}
    docs = documents(spark, sizes)
    order = in_order(mix_sources(docs, *smoothed_weights(docs)))
    assert Counter(order) == sizes and most_off(order, sizes, {s: n ** 0.5 for s, n in sizes.items()}) < 16
    assert mix_sources(docs, {s: 1.0 for s in sizes}).count() == len(order)


def test_documents_are_kept_and_mixed(spark):
    rows = [(i, f"t{i}", "abc"[i % 10 > 6] if i % 11 else None) for i in range(3000)] + [(1, "t1", "a")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, {"a": 1, "b": 1}, rest=0.5, block_rows=4)
    got = sorted(mixed.collect(), key=lambda r: (r.slot, r.place))
    assert sorted((r.doc_id, r.text) for r in got) == sorted((i, t) for i, t, _ in rows)
    assert len({(r.slot, r.place) for r in got}) == len(rows)
    early = [r.source for r in got[:1000]]
    assert abs(early.count("a") - 400) <= 8 and abs(early.count(None) - 200) <= 8
    assert in_mixed_order(docs).columns == docs.columns and in_mixed_order(docs).count() == len(rows)
    assert in_mixed_order(docs.limit(0)).count() == 0


def test_fine_weights_stay_on_target_in_a_long_order(spark):
    sizes, weights = {"small": 100, "large": 50_000}, {"small": 0.00149, "large": 0.99851}
    docs = spark.range(sum(sizes.values())).selectExpr("id as doc_id", "if(id < 100, 'small', 'large') as source")
    order = in_order(mix_sources(docs, weights))
    assert Counter(order) == sizes and most_off(order, sizes, weights) < 16


def test_a_large_source_beside_many_small_ones_stays_on_target(spark, monkeypatch):
    docs = spark.range(24_000).selectExpr("id as doc_id", "if(id < 12000, 'large', concat('s', id % 6000)) as source", "7 as slot")
    weights = docs.select("source").distinct().selectExpr("source", "if(source = 'large', 6000D, 1D) as weight")
    for groups in (20_000, 50):
        monkeypatch.setattr("clinicalflow.llm.source_mixture.BROADCAST_GROUPS", groups)
        mixed = mix_sources(docs, weights)
        assert mixed.columns == ["doc_id", "source", "docs_slot", "slot", "place"]
        places, had = sorted((r.slot * 16 + r.place, r.source) for r in mixed.collect()), 0
        assert [at for at, _ in places] == list(range(24_000))
        for at, source in places:
            had += source == "large"
            assert abs(had - (at + 1) / 2) < 4
