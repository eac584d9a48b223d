"""Spelling variants of stored labels that split counts in the top lists.

Unicode normalisation has no built-in Spark function, so the normal form is
a small vectorised (Arrow) pandas function.  It runs once per *distinct*
text after Spark has counted rows per text, never once per fact row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normal_form_py(text: str | None) -> str | None:
    """NFC, lower case, white-space runs (no-break space included) to one space, trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


DOSE = re.compile(r"(\d+(?:[.,]\d+)*)[\s-]*(%|(?:mcg|mg|ug|kg|g|ml|l|mmol|meq|iu|unt|unit|mm|cm|hr|h)\b)?")


def concept_key_py(text: str | None) -> str | None:
    """Wording-insensitive key: accents and punctuation dropped, words sorted and de-duplicated.

    Numbers stay whole, with their unit, and in order: other doses are other concepts.
    """
    if text is None:
        return None
    folded = unicodedata.normalize("NFKD", text.casefold())
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    doses = [number.replace(",", ".") + unit for number, unit in DOSE.findall(folded)]
    words = sorted(set(w for w in re.split(r"[\W_]+", DOSE.sub(" ", folded)) if w))
    return " ".join(words + doses)


def _series_udf(fn):
    """Wrap a str -> str function as an Arrow-batched UDF.

    The wrapper is built inside this function so it is shipped to executors
    by value and needs no installed package there.
    """
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(fn, na_action="ignore")
    return pandas_udf(apply, StringType())


def _by_value(fn):
    """A copy of a module function that serialises by value rather than by import path."""
    import types
    return types.FunctionType(fn.__code__, {"unicodedata": unicodedata, "re": re, "DOSE": DOSE},
                              fn.__name__, fn.__defaults__, fn.__closure__)


def _labelled(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """(kind, text, rows) over both fact tables, non-null texts only."""
    cond = conditions.select(F.lit("condition").alias("kind"), F.col("condition_text").alias("text"))
    med = medications.select(F.lit("medication").alias("kind"), F.col("medication_text").alias("text"))
    return (cond.unionByName(med).where(F.col("text").isNotNull())
            .groupBy("kind", "text").agg(F.count(F.lit(1)).alias("rows")))


def label_variants(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct stored texts of one kind."""
    normal_form = _series_udf(_by_value(normal_form_py))
    per_text = _labelled(conditions, medications).withColumn("normal_form", normal_form(F.col("text")))
    return (per_text.where(F.col("normal_form") != F.lit(""))
            .groupBy("kind", "normal_form")
            .agg(F.array_sort(F.collect_list("text")).alias("variants"),
                 F.sum("rows").cast("long").alias("occurrences"))
            .where(F.size("variants") >= 2))


def near_duplicate_labels(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Texts that name one concept in different wording (case, accents, punctuation, word order).

    Each group lists its spellings, the most frequent one as the suggested
    canonical label, and the rows the group holds in total.
    """
    concept_key = _series_udf(_by_value(concept_key_py))
    per_text = _labelled(conditions, medications).withColumn("concept_key", concept_key(F.col("text")))
    return (per_text.where(F.col("concept_key") != F.lit(""))
            .groupBy("kind", "concept_key")
            .agg(F.array_sort(F.collect_list("text")).alias("variants"),
                 F.max_by("text", F.struct("rows", "text")).alias("canonical"),
                 F.sum("rows").cast("long").alias("occurrences"))
            .where(F.size("variants") >= 2))


def label_merge_map(conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Each kind's stored texts with the spelling to merge them under: kind, label, canonical, occurrences.

    Texts with one normal form are one group, blank texts and NULL one each;
    the text with the most rows stands for it (ties: the first in binary order).
    """
    normal_form = _series_udf(_by_value(normal_form_py))
    texts = [facts.select(F.lit(kind).alias("kind"), F.col(column).alias("label")) for kind, facts, column in (
        ("condition", conditions, "condition_text"), ("medication", medications, "medication_text"))]
    counted = (texts[0].unionByName(texts[1]).groupBy("kind", "label").agg(F.count("*").alias("occurrences"))
               .withColumn("_form", normal_form(F.col("label"))))
    groups = counted.groupBy("kind", "_form").agg(
        F.min_by("label", F.struct(-F.col("occurrences"), F.col("label"))).alias("canonical"))
    groups = groups.withColumnsRenamed({"kind": "_kind", "_form": "_group"})
    return (counted.join(groups, (F.col("kind") == F.col("_kind")) & F.col("_form").eqNullSafe(F.col("_group")))
            .select("kind", "label", "canonical", "occurrences"))


def merged_top_labels(mapping: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent labels of each kind after merging: kind, canonical, merged_count, merged_rank."""
    merged = mapping.groupBy("kind", "canonical").agg(F.sum("occurrences").alias("merged_count"))
    order = Window.partitionBy("kind").orderBy(F.desc("merged_count"), F.asc_nulls_first("canonical"))
    return merged.withColumn("merged_rank", F.row_number().over(order)).where(F.col("merged_rank") <= k)


def merged_label_counts(facts: DataFrame, text_col: str) -> DataFrame:
    """Occurrences per label after merging spellings that share a normal form.

    Each group of spellings is reported under its most frequent spelling
    (ties: the smallest in binary order), with the number of spellings it
    merges.  Texts whose normal form is empty stay as they are, and NULL
    text stays its own group.
    """
    normal_form = _series_udf(_by_value(normal_form_py))
    per_text = (facts.groupBy(text_col).agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("_nf", normal_form(F.col(text_col))))
    key = F.when(F.col("_nf") != F.lit(""), F.concat(F.lit("n:"), F.col("_nf"))) \
        .otherwise(F.concat(F.lit("t:"), F.col(text_col)))
    return (per_text.withColumn("_key", key)
            .groupBy("_key")
            .agg(F.min(F.struct(F.col("rows") * F.lit(-1), F.col(text_col))).getField(text_col).alias(text_col),
                 F.sum("rows").cast("long").alias("count"),
                 F.count(F.lit(1)).alias("spellings"))
            .drop("_key"))
