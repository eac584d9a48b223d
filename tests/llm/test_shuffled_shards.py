import zlib

import numpy as np
import pytest

from clinicalflow.llm.shuffled_shards import permute, shuffle_into_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_seeded(rows):
    numbers = np.arange(rows)
    assert sorted(permute(numbers, rows)) == list(range(rows))
    if rows > 100:
        assert (permute(numbers, rows, 1) != permute(numbers, rows, 2)).mean() > 0.9
        assert permute(numbers[7:8], rows, 1)[0] == permute(numbers, rows, 1)[7]


def test_every_row_has_a_slot(spark):
    rows = [(i, f"text é {i % 7}") for i in range(101)] + [(5, "again"), (5, "again"), (None, None), (200, "")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, shard int")
    got = shuffle_into_shards(docs.repartition(7), 4).collect()
    assert sorted((r.shard, r.slot) for r in got) == sorted((i % 4, i // 4) for i in range(len(rows)))
    want = sorted((i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in got) == want
    by_row = lambda found: {(r.doc_id, r["size"]): (r.shard, r.slot) for r in found if r.doc_id != 5}
    assert by_row(got) == by_row(shuffle_into_shards(docs.repartition(3), 4).collect())
    assert shuffle_into_shards(docs.limit(0), 4).count() == 0
