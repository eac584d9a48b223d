"""Rank all documents for stated texts by their terms, with dense matrix products.

Only terms of the queries count, so a tile of documents is a small matrix: one
column for each query term that occurs in it, holding the term's impact on each
document's score.  Times the queries' term weights, that gives all scores of the
tile at once, on the BLAS library's fastest path.  Weights and impacts are whole
numbers, cut so that no sum leaves the range in which float64 is exact.

Each task keeps the best documents of each query, ties included by id, and
Spark merges these short lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read
from clinicalflow.llm.wordcodes import BARE_WORDS, small_slices, text_bytes, word_codes, word_spans

BLOCK_BYTES = 4 << 20
TILE_TERMS, TILE_DOCS, TILE_QUERIES = 4096, 512, 1024
TOP_IMPACT = 1_000_000
#: The largest weight of one cell for which a tile's sums stay below 2**53.
TOP_WEIGHT = ((1 << 53) - 1) // (TOP_IMPACT * TILE_TERMS)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code of each term in the texts, and for each text the index of its first term (n + 1).

    Terms are runs of ASCII letters and digits and of non-ASCII characters;
    only A-Z are lower-cased.  Different terms share a code with a probability
    of about 2**-64 per pair.
    """
    data, offsets = text_bytes(column)
    starts, rows = word_spans(data, offsets, BARE_WORDS)
    return word_codes(data, starts, BARE_WORDS), rows


class Queries:
    """The terms of a block of queries: sorted codes, and how often each query holds each term."""

    def __init__(self, texts: list[str]):
        codes, rows = _terms(pa.array(texts, pa.string()))
        self.codes, places = np.unique(codes, return_inverse=True)
        self.query = np.repeat(np.arange(len(texts)), np.diff(rows))
        self.term, self.size = places.astype(np.int64), len(texts)
        # Most terms of documents are ruled out by their last bits alone.
        self.last_bits = np.zeros(1 << max(16, (16 * len(self.codes)).bit_length()), bool)
        self.last_bits[self.codes & np.uint64(len(self.last_bits) - 1)] = True

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, occurrences) for the queries' terms in each text, by text, and each text's number of all terms."""
        codes, rows = _terms(column)
        at = np.flatnonzero(self.last_bits[codes & np.uint64(len(self.last_bits) - 1)])
        term = np.minimum(np.searchsorted(self.codes, codes[at]), max(0, len(self.codes) - 1))
        known = self.codes[term] == codes[at] if len(self.codes) else np.zeros(len(at), bool)
        text = np.searchsorted(rows, at[known], side="right") - 1
        cells, times = np.unique(text * np.int64(max(1, len(self.codes))) + term[known], return_counts=True)
        return *np.divmod(cells, max(1, len(self.codes))), times.astype(np.int64), np.diff(rows)

    def weights(self, term_weights: np.ndarray, first: int, last: int) -> np.ndarray:
        """Queries ``first`` to ``last`` as rows of summed term weights, one column for each term."""
        table = np.zeros((last - first, len(self.codes)), np.int64)
        own = (self.query >= first) & (self.query < last)
        np.add.at(table, (self.query[own] - first, self.term[own]), term_weights[self.term[own]])
        return table


@dataclass
class Corpus:
    """Documents with terms, all their terms, and for each query term the documents that hold it."""

    docs: int
    terms: int
    holders: np.ndarray

    def term_weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * df + 1))) for df in self.holders.tolist()], np.int64)

    def impacts(self, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Below TOP_IMPACT: more for frequent terms, less in long documents."""
        length = 75 + 25 * sizes * self.docs // max(1, self.terms)
        return 1_000_000_000 * times // (1000 * times + 12 * length)


def measure(docs: DataFrame, queries: Queries) -> Corpus:
    """Count documents, terms and the holders of each query term, in one pass over whole texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, docs_, terms = np.zeros(len(queries.codes), np.int64), 0, 0
        for batch in batches:
            for part in small_slices(batch):
                _, term, _, sizes = queries.counts(part.column("text"))
                holders += np.bincount(term, minlength=len(holders))
                docs_, terms = docs_ + int(np.count_nonzero(sizes)), terms + int(sizes.sum())
        held = np.flatnonzero(holders)
        yield pa.record_batch({"term": np.concatenate([held, [-1, -2]]), "n": np.concatenate([holders[held], [docs_, terms]])})

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = dict(map(tuple, found.collect()))  # one row for each query term
    return Corpus(sums.get(-1, 0), sums.get(-2, 0), np.array([sums.get(i, 0) for i in range(len(queries.codes))], np.int64))


def tile_scores(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """Exact ``weights @ impacts.T`` of whole numbers by products of float64 matrices.

    ``impacts`` are below TOP_IMPACT.  Terms are taken in tiles, and weights
    above TOP_WEIGHT in several parts, so each partial sum is below 2**53.
    """
    total = np.zeros((len(weights), len(impacts)), np.int64)
    for first in range(0, weights.shape[1], TILE_TERMS):
        left = weights[:, first:first + TILE_TERMS]
        columns = np.ascontiguousarray(impacts[:, first:first + TILE_TERMS].T, np.float64)
        while left.any():
            part = np.minimum(left, TOP_WEIGHT)
            total += (part.astype(np.float64) @ columns).astype(np.int64)
            left = left - part
    return total


class Best:
    """The ``k`` highest scores above 0 of each query so far; equal scores by ascending id, null ids first."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.zeros(queries, np.int64)
        self.rows = tuple(np.zeros(0, np.int64) for _ in range(4))  # query, score, id, whether the id isn't null

    def add(self, first_query: int, scores: np.ndarray, ids: np.ndarray, has_id: np.ndarray) -> None:
        """``scores`` has a row for each query from ``first_query`` on, and a column for each document."""
        least = self.least[first_query:first_query + len(scores), None]
        if scores.shape[1] > self.k:  # a tile's own k-th score rules out lower ones, but no equal one
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k, None])
        query, doc = np.nonzero((scores >= least) & (scores > 0))
        new = query + first_query, scores[query, doc], ids[doc], has_id[doc].astype(np.int64)
        rows = [np.concatenate(pair) for pair in zip(self.rows, new)]
        order = np.lexsort((rows[2], rows[3], -rows[1], rows[0]))
        rows = [x[order] for x in rows]
        rank = np.arange(len(order)) - np.searchsorted(rows[0], rows[0])
        self.rows = tuple(x[rank < self.k] for x in rows)
        full = rank == self.k - 1
        self.least[rows[0][full]] = rows[1][full]


def _rank(queries: Queries, corpus: Corpus, k: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, term_weights = Best(queries.size, k), corpus.term_weights()
        blocks = [(first, queries.weights(term_weights, first, min(first + TILE_QUERIES, queries.size)))
                  for first in range(0, queries.size, TILE_QUERIES)]
        for batch in batches:
            for part in small_slices(batch):
                doc, term, times, sizes = queries.counts(part.column("text"))
                impacts = corpus.impacts(times, sizes[doc])
                ids = part.column("doc_id")
                has_id, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                for first in range(0, len(part), TILE_DOCS):
                    own = slice(*np.searchsorted(doc, [first, first + TILE_DOCS]))
                    present, column = np.unique(term[own], return_inverse=True)
                    rows = slice(first, min(first + TILE_DOCS, len(part)))
                    tile = np.zeros((rows.stop - first, len(present)))
                    tile[doc[own] - first, column] = impacts[own]
                    for first_query, weights in blocks:
                        best.add(first_query, tile_scores(weights[:, present], tile), ids[rows], has_id[rows])
        query, score, ids, has_id = best.rows
        yield pa.record_batch({"query": query, "doc_id": pa.array(ids, pa.int64(), mask=has_id == 0), "score": score})
    return rank


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns (item_id, rank, doc_id, score), with rank from 1 and scores above
    0 only; equal scores rank by ascending doc_id.  Null and empty texts have
    no terms: as items they find nothing, as documents they are never found.
    Repeated rows of ``items`` count once; repeated documents are ranked each.
    Of items that share an id, each text has its own ranks.  Items are taken in blocks of bounded size, each held
    against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.where("text is not null").select(F.col("item_id"), "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    id_type, found = items.schema["item_id"].dataType.simpleString(), None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = sorted(map(tuple, rows), key=str)
        queries = Queries([text for _, text in rows])
        names = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(rows)], f"query long, item_id {id_type}")
        lists = docs.mapInArrow(_rank(queries, measure(docs, queries), k), "query long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        lists = lists.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = lists if found is None else found.unionByName(lists)
    return found


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read(spark, root, "documents"), read(spark, root, "benchmark"))
