"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

The rows of each source are the leaves of a tree in doc_id order.  Every three
consecutive nodes become their hash, until one is left; the sources' roots are
then the leaves of one more tree.  Whoever holds the root can check a single row
with the hashes of its siblings on the way up.

Rows of a tree lie in chunks of 3**LEVELS.  Within a chunk, the node that a
first child's row stands for finds its siblings at fixed distances, by ``lag`` and
``lead`` over one sort of the chunk.  Chunk tops are the leaves of the next round,
so no task holds a whole tree, however large its source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read, stored
from clinicalflow.operators.merge import exclusive_prefix_sums

FANOUT, LEVELS, DIGITS = 3, 5, 64
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(**replaced: Column) -> Column:
    """The hash of a row's fields, each as its number of bytes, ':' and value, or '-' for null."""
    fields = []
    for name in LEAF_FIELDS:
        value = replaced.get(name, F.col(name)).cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


def _whole(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``chunk``, the ``top`` hash of each chunk, and each node's ``path`` to it.

    ``nodes`` has tree, pos (from 0 without gaps), size (of the tree) and
    digest.  A path holds, for each level with siblings, the node's slot among
    them and their hashes in order.
    """
    rows = nodes.withColumn("chunk", _whole(F.col("pos"), FANOUT ** LEVELS)).withColumn("_d0", F.col("digest"))
    ordered = Window.partitionBy("tree", "chunk").orderBy("pos")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots, siblings = [], []
    for level in range(LEVELS):
        step, digest = FANOUT ** level, F.col(f"_d{level}")
        slot = _whole(F.col("pos"), step) % FANOUT
        size = _whole(F.col("size") + (step - 1), step)
        run = F.least(F.lit(FANOUT), size - _whole(F.col("pos"), step * FANOUT) * FANOUT)
        around = {**{-i: F.lag(digest, i * step).over(ordered) for i in (1, 2)}, **{i: F.lead(digest, i * step).over(ordered) for i in (1, 2)}}
        # The other slots of the run, if the run is that long.
        others = F.concat(*[F.when((slot != other) & (run > other), F.element_at(
            F.array(*[around[i] for i in (-2, -1, 1, 2)]), F.when(slot > other, other - slot + 3).otherwise(other - slot + 2).cast("int")))
            .otherwise(F.lit("")) for other in range(FANOUT)])
        rows = rows.withColumn(f"_s{level}", F.when(F.col("pos") % step == 0, others))
        first = F.col("pos") % (step * FANOUT) == 0
        parent = F.when(size > 1, F.sha2(F.concat(digest, F.col(f"_s{level}")), 256)).otherwise(digest)
        rows = rows.withColumn(f"_d{level + 1}", F.when(first, parent))
        slots.append(F.when(size > 1, slot.cast("int")))
        siblings.append(F.last(f"_s{level}", ignorenulls=True).over(so_far))
    path = F.array(*[F.struct(s.alias("slot"), b.alias("siblings")) for s, b in zip(slots, siblings)])
    return rows.select(*nodes.columns, "chunk", F.first(f"_d{LEVELS}").over(so_far).alias("top"),
                       F.filter(path, lambda x: x["slot"].isNotNull()).alias("path"))


def with_paths(nodes: DataFrame, largest: int) -> DataFrame:
    """Add ``root`` and the whole ``path`` to it to the nodes of each tree; ``largest`` is the size of the largest tree."""
    rows = stored(_climb(nodes), "merkle_levels")
    if largest <= FANOUT ** LEVELS:
        return rows.withColumnRenamed("top", "root").drop("chunk")
    chunks = rows.where(F.col("pos") % FANOUT ** LEVELS == 0).select(
        "tree", F.col("chunk").alias("pos"), _whole(F.col("size") + (FANOUT ** LEVELS - 1), FANOUT ** LEVELS).alias("size"),
        F.col("top").alias("digest"))
    upper = with_paths(chunks, -(-largest // FANOUT ** LEVELS)).select(
        "tree", F.col("pos").alias("chunk"), "root", F.col("path").alias("_upper"))
    return (rows.join(upper, ["tree", "chunk"]).withColumn("path", F.concat("path", "_upper"))
            .drop("chunk", "top", "_upper"))


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's hash gives with the siblings of its path."""
    def up(below: Column, step: Column) -> Column:
        before = step["slot"] * DIGITS
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), below,
                               F.substring(step["siblings"], before + 1, F.lit(FANOUT * DIGITS))), 256)
    return F.aggregate(path, digest, up)


def manifest(rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Hashes and proofs of all rows of a dataset (doc_id, source, lang, n_chars, text).

    Returns doc_id, the columns ``keep``, leaf, subroot (of the source), root
    and path (see ``folded``).  Leaves ascend by doc_id, nulls first; rows
    that share a doc_id are ordered by their hash, and equal rows have equal
    places in turn.  Null is a source of its own and comes first.  An empty
    dataset has an empty manifest.
    """
    keep = keep or []
    leaves = rows.select("source", "doc_id", leaf_hash().alias("digest"), F.struct(F.lit(0), *keep).alias("_kept"), F.lit(1).alias("one"))
    ranked = exclusive_prefix_sums(leaves, ["source", "doc_id", "digest"], ["one"])
    trees = stored(ranked.groupBy("source").agg(F.min("one_before").alias("tree"), F.count("*").alias("size")), "merkle_trees")
    largest = trees.agg(F.max("size")).first()[0] or 0
    placed = ranked.join(trees.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    leaves = with_paths(placed.select("tree", (F.col("one_before") - F.col("tree")).alias("pos"), "size", "digest", "doc_id", "_kept"), largest)

    # The first leaf's number tells sources apart and has their order.
    tops = leaves.where("pos = 0").select(F.col("tree").alias("source_tree"), F.col("root").alias("digest"), F.lit(1).alias("one"))
    tops = exclusive_prefix_sums(tops, ["source_tree"], ["one"])
    count = trees.count()
    tops = with_paths(tops.select("source_tree", "digest", F.lit(0).alias("tree"), F.col("one_before").alias("pos"),
                                  F.lit(count).cast("long").alias("size")), count)
    tops = tops.select(F.col("source_tree").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_upper"))
    return leaves.join(tops, "tree").select(
        "doc_id", *[F.col(f"_kept.{c}").alias(c) for c in keep], F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("_root").alias("root"), F.concat("path", "_upper").alias("path"))


def tampering_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document's proof still holds after line breaks are deleted from about half of the texts."""
    docs = read(spark, root, "documents")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False)) & F.col("text").contains("\n")
    changed = F.when(tampered, leaf_hash(text=F.translate("text", "\n", "")))
    found = manifest(docs.withColumn("changed_leaf", changed), keep=["changed_leaf"])
    found = found.withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), F.col("path")))
    proof = F.sha2(F.array_join(F.transform("path", lambda step: step["siblings"]), ""), 256)
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
