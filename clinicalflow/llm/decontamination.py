"""Find benchmark items in documents, also with edits, by pieces that the edits must leave whole.

An item that may have k edits is cut into k + 1 pieces.  An edit touches one
piece at most, so any copy holds at least one piece unchanged, wherever the
edits are.  Documents are searched for the words of all pieces at once, and
the text around each match is then compared by exact edit distance, so no copy
is missed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read
from clinicalflow.llm.wordcodes import BARE_WORDS, gram_codes, small_slices, text_bytes, word_codes, word_spans

MIN_WORDS = 8
BLOCK_BYTES = 8 << 20


def closest(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into a run of ``words``, and where the first such run ends.

    Myers' bit-parallel algorithm with whole words as letters.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item.tolist()):
        masks[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, edits, best = full, 0, len(item), (len(item), 0)
    for end, word in enumerate(words.tolist(), 1):
        same = masks.get(word, 0)
        across = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(across | plus) & full, plus & across
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        same |= minus
        plus, minus = down | ~(same | up) & full, up & same
        best = min(best, (edits, end))
    return best


class ItemIndex:
    """The pieces of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], max_edit_share: float):
        self.words, self.ids, self.edits = [], [], []
        pieces: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for item_id, text in items:
            data, offsets = text_bytes(pa.array([text], pa.string()))
            words = word_codes(data, word_spans(data, offsets, BARE_WORDS)[0], BARE_WORDS)
            if len(words) < MIN_WORDS:
                continue
            edits = min(int(max_edit_share * len(words)), len(words) - 1)
            size = len(words) // (edits + 1)
            codes = gram_codes(words, size).tolist()
            for first in range(0, (edits + 1) * size, size):
                pieces[size][codes[first]].append((len(self.words), first))
            self.words.append(words)
            self.ids.append(item_id)
            self.edits.append(edits)
        self.pieces = []
        for size, places in sorted(pieces.items()):
            known = np.array(sorted(places), np.uint64)
            # Most codes are ruled out by their last bits alone.
            last_bits = np.zeros(1 << max(16, (16 * len(known)).bit_length()), bool)
            last_bits[known & np.uint64(len(last_bits) - 1)] = True
            self.pieces.append((size, known, last_bits, dict(places)))

    def _near(self, words: np.ndarray, rows: np.ndarray) -> dict[tuple[int, int], set[int]]:
        """Where copies would start by the pieces found, for each (row, item)."""
        near = defaultdict(set)
        for size, known, last_bits, places in self.pieces:
            codes = gram_codes(words, size)
            at = np.flatnonzero(last_bits[codes & np.uint64(len(last_bits) - 1)])
            at = at[np.isin(codes[at], known)]
            row = np.searchsorted(rows, at, side="right") - 1
            whole = at + size <= rows[row + 1]
            for start, r, code in zip(at[whole].tolist(), row[whole].tolist(), codes[at[whole]].tolist()):
                for item, first in places[code]:
                    near[r, item].add(start - first)
        return near

    def find(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item_id, first_word, end_word, edits) for the closest copy of each item in each row."""
        for (row, item), starts in sorted(self._near(words, rows).items()):
            own, slack, stretches = self.words[item], self.edits[item], []
            for start in sorted(starts):
                low, high = max(int(rows[row]), start - slack), min(int(rows[row + 1]), start + len(own) + slack)
                if stretches and low <= stretches[-1][1]:
                    stretches[-1][1] = high
                else:
                    stretches.append([low, high])
            edits, end, low = min((edits, low + end, low) for low, high in stretches
                                  for edits, end in [closest(own, words[low:high])])
            if edits <= slack:
                _, size = closest(own[::-1], words[low:end][::-1])
                yield row, self.ids[item], end - size - int(rows[row]), end - int(rows[row]), edits


def _find(index: ItemIndex):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                data, offsets = text_bytes(part.column("text"))
                starts, rows = word_spans(data, offsets, BARE_WORDS)
                if not len(starts):
                    continue
                hits = list(index.find(word_codes(data, starts, BARE_WORDS), rows))
                row, *rest = (pa.array(x, pa.int64()) for x in (zip(*hits) if hits else [[]] * 5))
                yield pa.record_batch([part.column("doc_id").take(row), *rest],
                                      names=["doc_id", "item_id", "first_word", "end_word", "edits"])
    return find


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = 0.2) -> DataFrame:
    """Where documents hold benchmark items: (doc_id, item_id, first_word, end_word, edits).

    A document holds an item if it has a run of words that at most
    ``max_edit_share`` of the item's number of words in edits (words inserted,
    dropped or replaced) turn into it; one row tells the closest run.  Words
    are compared without case and punctuation.  Items of fewer than MIN_WORDS
    words, null texts among them, are too short to tell and match nothing.
    Items are indexed in blocks of bounded size, and each block is held
    against all documents.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = 1 + size // BLOCK_BYTES, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex(sorted(map(tuple, rows), key=str), max_edit_share)
        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _find(index), "doc_id long, item_id long, first_word long, end_word long, edits long")
        found = hits if found is None else found.unionByName(hits)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; rows with a null doc_id stay only if no such row does."""
    hits = find_benchmark_items(docs, benchmark).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hits, F.col("doc_id").eqNullSafe(F.col("_hit")), "left_anti")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, up to a fifth of their words edited."""
    return find_benchmark_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
