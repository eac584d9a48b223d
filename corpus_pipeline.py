"""Prepare a corpus of documents for training a language model, stage by stage.

Each stage takes (spark, docs, tables), where ``tables`` is the folder with the
other tables, and works on what the stage before it kept.  All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm import decontamination, language_id, near_duplicates, source_mixture, tables, token_files


def recognised_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language_id.in_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs, shingle_words=3, distance=3)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    return decontamination.without_benchmark_items(docs, tables.read(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents out so that reading them in file order mixes the sources by weight."""
    return source_mixture.in_mixed_order(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write token files in the file order of ``docs``; returns what they hold for each document."""
    name = F.col("_metadata.file_name")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.written_and_read(docs, tokenizer, [F.length(name), name, F.col("_metadata.row_index")])


STAGES = [
    ("language_id", recognised_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", no_benchmark_items),
    ("source_mixture", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the documents of a folder of tables through all stages; each stage's result is stored for the next."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
