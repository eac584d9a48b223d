"""Interleave sources by target weights with Pfair schedules of two.

The sources are the leaves of a tree whose nodes each merge two streams.  In a
schedule of two with shares p and 1 - p, document j of the first stream is
released at slot j / p and due before slot (j + 1) / p.  Taking the document due
earliest puts the first stream's documents just before their deadlines and the
second's at their releases, so both slots follow from j alone, and neither
stream is ever a whole document away from its share.  When one stream ends,
the other takes the remaining slots.

A document's place is found by climbing from its source to the root.  Heavy
sources sit near the root: a source of weight w is about log2(1 / w) nodes deep, and
what the nodes above add to its deviation shrinks with its share of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm.tables import numbered, read, stored
from clinicalflow.operators.merge import exclusive_prefix_sums

WEIGHT_BITS = 40  # weights are whole parts of a trillionth, so the target isn't a document off before a trillion documents
BROADCAST_GROUPS = 20_000


def _weighted_groups(docs: DataFrame, weights: DataFrame, rest: float) -> DataFrame:
    """(source, group, docs, weight): sources without a weight share the null group, and weights are whole numbers."""
    sources = docs.groupBy("source").agg(F.count("*").alias("docs"))
    weights = weights.select(F.col("source").alias("group"), F.col("weight").cast("double").alias("given"))
    sources = stored(sources.join(weights, F.col("source") == F.col("group"), "left"), "sources")
    groups = sources.groupBy("group").agg(F.sum("docs").alias("docs"), F.coalesce(F.max("given"), F.lit(float(rest))).alias("given"))
    total = groups.agg(F.sum(F.greatest("given", F.lit(0.0)))).first()[0] or 1.0
    # A source without weight would never be due; it gets a thousandth.
    share = F.when(F.col("given") > 0, F.col("given") / total).otherwise(0.001)
    weight = F.greatest(F.round(share * 2 ** WEIGHT_BITS), F.lit(1)).cast("long")
    groups = groups.select(F.col("group").alias("_g"), F.col("docs").alias("group_docs"), weight.alias("weight"))
    return sources.select("source", "group", "docs").join(groups, F.col("group").eqNullSafe(F.col("_g"))).drop("_g")


def _paths(groups: DataFrame) -> DataFrame:
    """(group, path): for each node from the group up to the root, its side, share and the other side's documents.

    ``groups`` has group, group_docs and weight.  Laid end to end, the weights cut a line into
    intervals.  The leading bits of an interval's middle, one more than its
    share of the line needs, lie in no other interval and are the way down to it.
    """
    placed = exclusive_prefix_sums(groups, ["weight", "group"], ["weight"])
    total = groups.agg(F.sum("weight")).first()[0] or 1
    bits = int(total).bit_length() + 1
    middle = F.col("weight_before") * 2 + F.col("weight")
    depth = F.least(F.lit(bits), F.ceil(F.log2(F.lit(2.0 ** (bits - 1)) / F.col("weight"))) + 1).cast("int")
    steps = placed.withColumns({"_middle": middle, "depth": F.explode(F.sequence(F.lit(1), depth))})
    steps = steps.withColumn("node", F.expr(f"shiftright(_middle, {bits} - depth)"))
    nodes = stored(steps.groupBy("depth", "node").agg(F.sum("weight").alias("node_weight"), F.sum("group_docs").alias("node_docs")), "mixture_nodes")
    other = nodes.select("depth", F.col("node").bitwiseXOR(F.lit(1)).alias("node"), F.col("node_weight").alias("other_weight"),
                         F.col("node_docs").alias("other_docs"))
    splits = steps.select("group", "depth", "node").join(nodes.join(other, ["depth", "node"]), ["depth", "node"])
    split = F.struct((-F.col("depth")).alias("height"), (F.col("node") % 2).alias("side"), "node_weight", "other_weight", "other_docs")
    return splits.groupBy("group").agg(F.array_sort(F.collect_list(split)).alias("path"))


def _merged_place(number: Column, path: Column) -> Column:
    """The place among all documents of a group's document ``number``, from its group's path.

    The first side's document j takes the last slot before its deadline, the second's the
    first from its release on.  Whole numbers of 38 digits keep both exact.
    """
    def up(j: Column, split: Column) -> Column:
        own, other = split["node_weight"], split["other_weight"]
        slots = lambda n: n.cast("decimal(19,0)") * (own + other).cast("decimal(19,0)")
        due, released = F.call_function("div", slots(j + 1) - 1, own.cast("decimal(19,0)")), F.call_function("div", slots(j), own.cast("decimal(19,0)"))
        return F.least(j + split["other_docs"], F.when(split["side"] == 0, due).otherwise(released))
    return F.when(path.isNull(), number).otherwise(F.aggregate(path, number, up))


def _with_places(docs: DataFrame, weights: DataFrame, rest: float) -> DataFrame:
    """Add ``_at``, each document's place in the mixed order, from 0 without gaps."""
    sources = stored(_weighted_groups(docs, weights, rest), "mixture_sources")
    groups = sources.select("group", "group_docs", "weight").distinct()
    paths = _paths(groups).withColumnRenamed("group", "_g")
    sources = stored(sources.join(paths, F.col("group").eqNullSafe(F.col("_g")), "left").select(
        F.col("source").alias("_source"), F.col("group").alias("_group"), F.col("docs").alias("_docs"), "path"), "mixture_paths")
    known = F.col("source").eqNullSafe(F.col("_source"))
    if sources.count() <= BROADCAST_GROUPS:
        rows = docs.join(F.broadcast(sources), known)
    else:  # only so many sources can hold more than that part of all documents; the others are too small to burden a task
        large = F.col("_docs") * BROADCAST_GROUPS > docs.count()
        rows = docs.join(F.broadcast(sources.where(large)), known).unionByName(docs.join(sources.where(~large), known))
    keys = [F.col(c) for c in ("doc_id", "text") if c in docs.columns]
    rows = numbered(rows, keys, F.col("_group"), "_number")
    return rows.withColumn("_at", _merged_place(F.col("_number"), F.col("path"))).select(*docs.columns, "_at")


def mix_sources(docs: DataFrame, weights: dict[str, float] | DataFrame, rest: float = 0.0, block_rows: int = 16) -> DataFrame:
    """Add ``slot`` (long) and ``place`` (int) to ``docs``: the block in the mixed order and the place within it.

    ``weights`` holds any number of sources, as a dict or as rows (source,
    weight); all others, and null, form one further group of weight ``rest``.
    No document is dropped or repeated: when a group runs out, the others
    share its weight.  Rows equal in doc_id and text are interchangeable.
    Columns of ``docs`` named slot or place come back as docs_slot and docs_place.
    """
    if isinstance(weights, dict):
        weights = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    docs = docs.withColumnsRenamed({"slot": "docs_slot", "place": "docs_place"})
    rows = _with_places(docs, weights, rest)
    return rows.select(*docs.columns, F.floor(F.col("_at") / block_rows).alias("slot"), (F.col("_at") % block_rows).cast("int").alias("place"))


def smoothed_weights(docs: DataFrame, power: float = 0.5) -> tuple[DataFrame, float]:
    """Target weights that grow as a power of each source's documents, so large sources dominate less.

    Returns rows (source, weight), and the weight of the documents without a source.
    """
    counts = docs.groupBy("source").agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))
    unnamed = counts.where("source is null").first()
    return counts.where("source is not null"), unnamed["weight"] if unnamed else 0.0


def in_mixed_order(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """The rows of ``docs``, laid out so that reading the partitions in turn gives the mixed order.

    Null is a source like any other; no column is changed.
    """
    rows = _with_places(docs, *smoothed_weights(docs, power))
    return rows.repartitionByRange("_at").sortWithinPartitions("_at").select(*docs.columns)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes when sources are mixed by the square root of their sizes."""
    docs = read(spark, root, "documents").select("doc_id", "source")
    return mix_sources(docs, *smoothed_weights(docs))
