"""Near-duplicate documents by SimHash fingerprints and tiled exact comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.llm.components import components
from clinicalflow.llm.tables import read, stored

TILE_ROWS = 512
NAMELESS = 1 << 62  # real ids are smaller


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over a text's word shingles (repeats count), as a signed integer.

    A-Z are lower-cased.  A bit is set if more than half of the shingles'
    XXH64 hashes (seed 42) have it.  A text of fewer words is one shingle;
    a text without words, or null, gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = [0, *(ends + 1).tolist()]
    stops = [*ends.tolist(), len(joined)][shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, stops)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    high = np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits))
    return int(high.view(">i8")[0])


def _row_key() -> Column:
    """Tells rows apart by doc_id and text."""
    return F.xxhash64("doc_id", "text")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, row_key, fingerprint), all long, for every row of ``docs``."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                                   "fingerprint": pa.array(values, pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), _row_key().alias("row_key"), "text").mapInArrow(
        prints, "doc_id long, row_key long, fingerprint long")


def _tiles(nodes: DataFrame) -> DataFrame:
    """Fingerprints in tiles of about TILE_ROWS with the same population count in each 16-bit quarter.

    ``counts`` holds the four population counts, each raised by 4, as digits to the base 32.
    """
    quarter = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    nodes = nodes.withColumn("counts", sum((quarter[i] + 4) * 32 ** i for i in range(4)).cast("int"))
    # At most 17**4 rows, however many fingerprints there are.
    parts = nodes.groupBy("counts").agg(F.ceil(F.count("*") / TILE_ROWS).alias("parts"))
    return (nodes.join(F.broadcast(parts), "counts")
            .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
            .groupBy("counts", "part").agg(F.collect_list(F.struct("fingerprint", "node")).alias("rows"))
            .select("counts", "part", F.col("rows.fingerprint").alias("prints"), F.col("rows.node").alias("nodes")))


def tile_links(prints_a: np.ndarray, nodes_a: np.ndarray, prints_b: np.ndarray, nodes_b: np.ndarray,
               distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the nodes of two tiles whose fingerprints differ in at most ``distance`` bits.

    Instead of every pair, each linked node is returned once with the
    smallest node that the pairs of these tiles connect it to.
    """
    near = np.bitwise_count((prints_a[:, None] ^ prints_b[None, :]).view(np.uint64)) <= distance
    rows, cols = near.any(axis=1), near.any(axis=0)
    near, nodes_a, nodes_b = near[rows][:, cols], nodes_a[rows], nodes_b[cols]
    if not near.size:
        return nodes_a[:0], nodes_a[:0]
    far = np.iinfo(np.int64).max
    low_a, changed = nodes_a.copy(), True
    while changed:
        low_b = np.minimum(nodes_b, np.where(near, low_a[:, None], far).min(axis=0))
        lower = np.minimum(low_a, np.where(near, low_b[None, :], far).min(axis=1))
        changed = bool((lower != low_a).any())
        low_a = lower
    return np.concatenate([nodes_a, nodes_b]), np.concatenate([low_a, low_b])


def _compare(distance: int):
    def lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_u, found_v = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            (at_a, prints_a), (_, nodes_a), (at_b, prints_b), (_, nodes_b) = (
                lists(batch.column(c)) for c in ("prints", "nodes", "prints_b", "nodes_b"))
            for i in range(len(batch)):
                a, b = slice(at_a[i], at_a[i + 1]), slice(at_b[i], at_b[i + 1])
                u, v = tile_links(prints_a[a], nodes_a[a], prints_b[b], nodes_b[b], distance)
                found_u.append(u[u != v])
                found_v.append(v[u != v])
            yield pa.record_batch({"u": np.concatenate(found_u), "v": np.concatenate(found_v)})
    return compare


def near_groups(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Add ``component_id`` to (doc_id, fingerprint) rows: the smallest doc_id reachable over near fingerprints.

    Equal fingerprints are compared once.  Distinct ones are laid out in tiles
    by their population counts; two fingerprints cannot be within ``distance``
    bits if the counts of their quarters differ by more in sum, so only tiles
    within that sum are compared, each pair of tiles exactly.  No bucket is capped.
    """
    # Fingerprints of null ids only still link others.  Those that share such a node differ in two bits at most.
    nameless = F.lit(NAMELESS) + F.shiftrightunsigned("fingerprint", 2)
    nodes = stored(prints.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), nameless).alias("node")), "fingerprints")
    tiles = stored(_tiles(nodes), "tiles")
    steps = [s for s in product(range(-distance, distance + 1), repeat=4) if sum(map(abs, s)) <= distance]
    codes = sorted(sum(s[i] * 32 ** i for i in range(4)) for s in steps)
    ahead = F.explode(F.array(*[F.lit(c) for c in codes if c >= 0]))
    right = tiles.select(F.col("counts").alias("near_counts"), F.col("part").alias("part_b"),
                         F.col("prints").alias("prints_b"), F.col("nodes").alias("nodes_b"))
    pairs = (tiles.withColumn("step", ahead).withColumn("near_counts", F.col("counts") + F.col("step"))
             .join(right, "near_counts").where("step > 0 or part <= part_b")
             .select("prints", "nodes", "prints_b", "nodes_b"))
    groups = components(pairs.mapInArrow(_compare(distance), "u long, v long"))
    by_print = (nodes.join(groups, nodes["node"] == groups["node"])
                .select(F.col("fingerprint").alias("_f"), "component"))
    smallest = nodes.select(F.col("fingerprint").alias("_f"), "node").join(by_print, "_f", "left").select(
        "_f", F.coalesce("component", "node").alias("component_id"))
    return prints.join(smallest, F.col("fingerprint") == F.col("_f"), "left").drop("_f")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text; others are ignored).

    ``fingerprint`` has 16 hexadecimal digits.  Texts without words share the
    fingerprint 0.  A null doc_id takes part but never names a group; a group
    of such rows only has a null component_id.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    return near_groups(prints, distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("component_id") < NAMELESS, F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Exactly one row of each group of near duplicates in ``docs``: the one with the smallest doc_id, null last.

    Groups are told by their fingerprints, so null and repeated doc_ids neither join groups nor lose them.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    groups = near_groups(prints.select(F.col("doc_id").alias("id"), "row_key", F.col("fingerprint").alias("doc_id"), "fingerprint"), distance)
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key")).getField("row_key")
    firsts = groups.groupBy("component_id").agg(first.alias("_row")).select("_row")
    kept = docs.withColumn("_row", _row_key()).join(firsts, "_row", "left_semi")
    # Rows equal in doc_id and text are all kept so far.
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return kept.withColumn("_copy", copy).where("_copy = 1").select(*docs.columns)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most 3 differing bits."""
    return near_duplicates(read(spark, root, "documents"))
