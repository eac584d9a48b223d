"""A reproducible shuffle into shards, by a Feistel permutation of row numbers.

The place of a row follows from its global row number, the number of rows and
the seed alone, so any row's shard and slot can be computed without the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm.tables import numbered, read
from clinicalflow.llm.wordcodes import mix

ROUNDS = 4


def permute(numbers: np.ndarray, rows: int, seed: int = 0) -> np.ndarray:
    """Map 0 .. rows - 1 one to one onto itself.

    A Feistel network permutes the smallest square power of two that holds
    ``rows`` numbers; a result outside the range goes through it again until
    it falls inside (cycle walking).
    """
    half = np.uint64(max(1, ((rows - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 32)) * np.uint64(ROUNDS))
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= rows]
    return out.astype(np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text): doc_id, size, text_crc32, shard and slot.

    Shards' row counts differ by one at most and slots have no gaps.  ``size``
    is the text's UTF-8 length plus 1; a null text counts as empty.  Rows
    equal in doc_id and text are interchangeable.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    total = rows.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = permute(batch.column("row_number").to_numpy(), total, seed)
            yield pa.record_batch([*batch.columns[:3], pa.array((at % shards).astype(np.int32)), pa.array(at // shards)],
                                  names=["doc_id", "size", "text_crc32", "shard", "slot"])

    order = [F.col(c) for c in rows.columns]
    return numbered(rows, order).mapInArrow(
        place, "doc_id long, size long, text_crc32 long, shard int, slot long")


def documents_in_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of equal row counts (the ``rows`` law: none moves to a grown shard)."""
    placed = shuffle_into_shards(read(spark, root, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
