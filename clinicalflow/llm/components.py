"""Connected components of a large graph, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicalflow.llm.tables import stored


def _to_smallest(links: DataFrame, keep) -> DataFrame:
    """Relink, for each node u, those neighbours v that ``keep`` selects to u's smallest neighbour or u."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("_u"), F.least("u", "m").alias("m"))
    return links.join(least, F.col("u") == F.col("_u")).where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (u, v: long) to the smallest node it can reach: (node, component).

    Each round links every node's larger neighbours to its smallest one, then
    the smaller neighbours; after a number of rounds that grows with the
    logarithm of the graph only stars around the smallest nodes are left.
    Rounds are stored, so lineage stays short.  Nodes without links do not
    appear; links from a node to itself are ignored.
    """
    def both_ways(df):
        return df.unionByName(df.select(F.col("v").alias("u"), F.col("u").alias("v")))

    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    links = stored(links.select("u", "v").where("u <> v").distinct(), "links")
    before, now = None, state(links)
    while now != before:
        links = _to_smallest(both_ways(links), F.col("v") > F.col("u")).distinct()
        down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v")
        own = down.groupBy("u").agg(F.min("v").alias("v"))
        links = stored(_to_smallest(down, F.col("v") > F.col("m")).unionByName(own).distinct(), "links")
        before, now = now, state(links)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots).distinct()
