"""Exact top-k inner-product search with MaxScore.

Components are the terms: each shard of vectors keeps one posting list per
term and that list's largest and smallest value.  For a query these bound what
a term can add.  Essential terms are traversed for all vectors; the others are
probed only for vectors that can still reach the k best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 1_024
_PROBE = 8


def max_score(postings: np.ndarray, query: np.ndarray, k: int, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all vectors that may be among the k best (ties included), but ``skip``.

    ``postings`` has a row for each term, and a column for each vector.
    """
    ends = np.stack([postings.max(axis=1), postings.min(axis=1)]) * query
    best, least = ends.max(axis=0), ends.min(axis=0)
    terms = np.argsort(least - best, kind="stable")
    # left[i]: the most that the terms from i on can add together.
    left = np.append(np.cumsum(best[terms][::-1])[::-1], 0)
    score = lambda some, at: query[some] @ postings[np.ix_(some, at)]
    open_ = np.flatnonzero(~skip)
    if len(open_) <= k:
        return open_, score(terms, open_)
    partial = score(terms[:_PROBE], open_)
    seeds = open_[np.argpartition(-partial, k - 1)[:k]]
    enough = score(terms, seeds).min()
    # Non-essential: terms that cannot lift a vector to ``enough`` if the others add the least they can.
    floor = np.concatenate([[0], np.cumsum(least[terms])])
    hopeless = np.flatnonzero(floor + left < enough)
    essential = max(_PROBE, int(hopeless[0]) if len(hopeless) else len(terms))
    partial = partial + score(terms[_PROBE:essential], open_)
    for at in range(essential, len(terms) + 1, _PROBE):
        alive = partial + left[at] >= enough
        open_, partial = open_[alive], partial[alive]
        partial = partial + score(terms[at:at + _PROBE], open_)
    alive = partial >= enough
    return open_[alive], partial[alive]


def _search(k: int):
    def matrix(table: pa.Table) -> np.ndarray:
        values = table.column("vector").combine_chunks().flatten().to_numpy()
        return values.reshape(len(table), -1)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids = vectors.column("vec_id").to_numpy()
            postings = np.ascontiguousarray(matrix(vectors).T)
            for query_id, query in zip(queries.column("vec_id").to_numpy(), matrix(queries)):
                at, scores = max_score(postings, query, k, ids == query_id)
                order = np.lexsort((ids[at], -scores))[:k]
                out["query_id"].append(np.full(len(order), query_id))
                out["vec_id"].append(ids[at][order])
                out["score"].append(scores[order])
        empty = np.zeros(0, np.int64)
        return pa.table({name: np.concatenate([empty, *parts]) for name, parts in out.items()})
    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products for each query: (query_id, rank, vec_id, score).

    Both tables have vec_id and vector (array of long, no nulls); sums must
    fit a long.  A query's own vec_id is no candidate, ties go to the smaller
    vec_id, and only vectors of the query's length are compared.  Queries run
    in blocks against shards of vectors, so no task holds all of either; the
    shards' k best are then merged.
    """
    shards = 1 + vectors.count() // SHARD_VECTORS
    blocks = 1 + queries.count() // BLOCK_QUERIES

    def dealt(df: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return (df.select("vec_id", "vector", F.size("vector").alias("length"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).alias(own))
                .where("length > 0").withColumn(other, F.explode(F.expr(f"sequence(0L, {other_parts - 1}L)"))))

    key = ["length", "shard", "block"]
    found = (dealt(vectors, "shard", shards, "block", blocks).groupBy(*key)
             .cogroup(dealt(queries, "block", blocks, "shard", shards).groupBy(*key))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Round ``embedding`` down to whole multiples of 1/scale; rows with a null or non-finite component go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return embeddings.where(finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of each embedding whose vec_id is divisible by 100."""
    vectors = whole_vectors(read(spark, root, "embeddings"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
