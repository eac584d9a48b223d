"""Document quality by co-training two classifiers on two views of a document.

One classifier reads the text's words; the other sees only page metadata:
source, language, length and layout (shares of upper case, digits, symbols and
line breaks, word lengths, repetition).  Both start from the labelled sample.  In each round
each scores all unlabelled documents and gives those that it is surest about to
the other as further examples.  Each view's scores are then calibrated on labelled
documents kept aside, and their weighted sum scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read, stored
from clinicalflow.llm.wordcodes import BARE_WORDS, mix, small_slices, text_bytes, word_codes, word_spans

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 10
VIEWS = ("words", "metadata")
_UPPER, _DIGIT, _LINE, _SPACE = (np.isin(np.arange(256), list(x)) for x in (range(65, 91), range(48, 58), [10], [32, *range(9, 14)]))
_SYMBOL = np.array([b < 128 and not chr(b).isalnum() and not _SPACE[b] and chr(b) not in ".,;:'\"?!-()" for b in range(256)])


class Features:
    """Sparse rows: for row i, indexes and values from ends[i] to ends[i + 1]."""

    def __init__(self, ends: np.ndarray, indexes: np.ndarray, values: np.ndarray):
        self.ends, self.indexes, self.values = ends, indexes, values

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(weights[self.indexes] * self.values)])
        return sums[self.ends[1:]] - sums[self.ends[:-1]]

    def take(self, rows: np.ndarray) -> Features:
        sizes = np.diff(self.ends)[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.ends[rows] - ends[:-1], sizes) + np.arange(ends[-1])
        return Features(ends, self.indexes[at], self.values[at])

    def run(self, start: int, stop: int) -> Features:
        ends = self.ends[start:stop + 1]
        return Features(ends - ends[0], self.indexes[ends[0]:ends[-1]], self.values[ends[0]:ends[-1]])


def word_features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Distinct hashed words of each text, each row of length 1."""
    starts, rows = word_spans(data, offsets, BARE_WORDS)
    buckets = word_codes(data, starts, BARE_WORDS) % np.uint64(WORD_FEATURES)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    distinct = np.unique(row * WORD_FEATURES + buckets.astype(np.int64))
    ends = np.searchsorted(distinct, np.arange(len(rows)) * WORD_FEATURES)
    return Features(ends, distinct % WORD_FEATURES, np.repeat(1 / np.sqrt(np.maximum(np.diff(ends), 1)), np.diff(ends)))


@lru_cache(1 << 14)
def _bucket(text: str) -> int:
    code = np.frombuffer(text.encode().ljust(8, b"\0"), np.uint8)
    values = mix(code.astype(np.uint64) + np.uint64(256) * np.arange(1, len(code) + 1, dtype=np.uint64))
    return int(values.sum() % np.uint64(METADATA_FEATURES))


def metadata_features(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, distinct: np.ndarray) -> Features:
    """Source, language, length and layout, each measure in a few steps, as hashed names.

    ``distinct`` is the number of distinct words of each text.
    """
    size = np.maximum(np.diff(offsets), 1)
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags[data])])[offsets])
    words = np.diff(word_spans(data, offsets)[1])
    measures = {
        "bytes": np.log2(size), "upper": total(_UPPER) / size * 20, "digit": total(_DIGIT) / size * 20,
        "symbol": total(_SYMBOL) / size * 40, "line": total(_LINE) / size * 100,
        "word": size / np.maximum(words, 1), "distinct": distinct / np.maximum(words, 1) * 10,
    }
    columns = [[_bucket(f"{name}={v}") for v in np.minimum(np.rint(x), 40).astype(int).tolist()] for name, x in measures.items()]
    columns += [[_bucket(f"{name}={v}") for v in batch.column(name).to_pylist()] for name in ("source", "lang")]
    indexes = np.array(columns, np.int64).T.ravel()
    return Features(np.arange(len(batch) + 1) * len(columns), indexes, np.full(len(indexes), len(columns) ** -0.5))


def _fit(rows: Features, labels: np.ndarray, weights: np.ndarray, size: int, steps: int = 3000, rate: float = 16.0,
         step_rows: int = 32) -> np.ndarray:
    """Logistic regression by gradient descent in small steps; the last weight is the bias.  Rows of weight 0 don't count."""
    used, model = np.random.default_rng(0).permutation(np.flatnonzero(weights)), np.zeros(size + 1)
    rows, labels, weights = rows.take(used), labels[used], weights[used]
    parts = -(-len(used) // step_rows)
    for step in range(steps):
        start = step % parts * step_rows
        own = slice(start, min(start + step_rows, len(used)))
        part = rows.run(own.start, own.stop)
        error = weights[own] * (_chance(part.dot(model) + model[-1]) - labels[own])
        error *= rate * (1 - step / steps) / len(error)
        np.subtract.at(model, part.indexes, part.values * np.repeat(error, np.diff(part.ends)))
        model[-1] -= error.sum() * 0.1
    return model


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


@dataclass
class QualityModel:
    """The two views' weights, and how their scores add up to the log-odds of a good document."""

    words: np.ndarray
    metadata: np.ndarray
    mixture: np.ndarray  # weight of each view's score, and the bias

    def chances(self, words: Features, metadata: Features) -> np.ndarray:
        views = words.dot(self.words) + self.words[-1], metadata.dot(self.metadata) + self.metadata[-1]
        return _chance(views[0] * self.mixture[0] + views[1] * self.mixture[1] + self.mixture[2])


class Examples:
    """What the two views learn one target from: for each view, documents with a label and how much it counts."""

    def __init__(self, labels: dict[int, int]):
        known = sorted(labels.items())
        # Every fourth labelled document is kept aside for the calibration.
        self.aside, self.good = dict(known[3::4]), sum(labels.values()) / len(labels)
        self.taught = [{i: (label, 1.0) for n, (i, label) in enumerate(known) if n % 4 != 3} for _ in VIEWS]

    def add(self, view: int, docs: list[int], label: int) -> None:
        """Pseudo-labels count half, and never replace a label."""
        for i in docs:
            self.taught[view].setdefault(i, (label, 0.5))

    def fit(self, features: Sample) -> list[np.ndarray]:
        models = []
        for name, size, taught in zip(VIEWS, (WORD_FEATURES, METADATA_FEATURES), self.taught):
            docs = sorted(taught)
            labels, weights = np.array([taught[i] for i in docs]).T
            models.append(_fit(features.rows(name, docs), labels, weights, size))
        return models

    def calibrated(self, models: list[np.ndarray], features: Sample) -> QualityModel:
        docs = sorted(self.aside)
        labels, mixture = np.array([self.aside[i] for i in docs]), np.array([0.5, 0.5, 0.0])
        scores = [features.rows(name, docs).dot(model) + model[-1] for name, model in zip(VIEWS, models)]
        scores = np.column_stack([*scores, np.ones(len(docs))])
        for _ in range(500):
            mixture = mixture - 0.1 * scores.T @ (_chance(scores @ mixture) - labels) / max(1, len(docs)) / 4
        return QualityModel(*models, mixture)


class Sample:
    """Features of the documents used as examples, a bounded number of them."""

    def __init__(self, docs: DataFrame):
        self.docs, self.table, self.at = docs, None, {}

    def load(self, wanted: set[int]) -> None:
        """Read the features of documents that aren't known yet."""
        ids = sorted(wanted.difference(self.at))
        if not ids:
            return
        chosen = self.docs.sparkSession.createDataFrame([(i,) for i in ids], "doc_id long")
        rows = self.docs.join(F.broadcast(chosen), "doc_id", "left_semi").mapInArrow(
            _example_features, "doc_id long, words array<int>, metadata array<int>").toArrow().sort_by("doc_id")
        self.table = rows if self.table is None else pa.concat_tables([self.table, rows])
        self.at = {i: n for n, i in enumerate(self.table.column("doc_id").to_pylist())}

    def rows(self, name: str, docs: list[int]) -> Features:
        column = self.table.column(name).combine_chunks()
        sizes = column.value_lengths().to_numpy().astype(np.int64)
        features = Features(np.concatenate([[0], np.cumsum(sizes)]), column.flatten().to_numpy(), np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes))
        return features.take(np.array([self.at[i] for i in docs], np.int64))


def _views(part: pa.RecordBatch) -> tuple[Features, Features]:
    columns = text_bytes(part.column("text"))
    words = word_features(*columns)
    return words, metadata_features(part, *columns, np.diff(words.ends))


def _example_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in small_slices(batch):
            cells = [pa.ListArray.from_arrays(pa.array(rows.ends, pa.int32()), pa.array(rows.indexes, pa.int32()))
                     for rows in _views(part)]
            yield pa.record_batch([part.column("doc_id"), *cells], names=["doc_id", *VIEWS])


def _view_scores(docs: DataFrame, models: dict[str, list[np.ndarray]]) -> DataFrame:
    """(doc_id, and for each target and view the view's own score) for every row of ``docs``."""
    names = [f"{target} {view}" for target in models for view in VIEWS]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                views = _views(part)
                scores = [rows.dot(model) for pair in models.values() for rows, model in zip(views, pair)]
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, scores)], names=["doc_id", *names])

    return docs.mapInArrow(score, ", ".join(["doc_id long", *(f"`{name}` double" for name in names)]))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, rounds: int = 2, surest: int = 200) -> dict[str, QualityModel | None]:
    """Co-train a model for each column of ``labels`` but doc_id, on at most ``max_labelled`` labelled documents.

    The columns hold 1 (good), 0 or null; of several labels of a document the
    lowest counts.  A column without labels of both kinds has no model.  In each
    round all unlabelled documents are scored, and of the whole corpus each
    view hands over the ``surest`` ones, in the proportion of the labels.
    """
    targets = [c for c in labels.columns if c != "doc_id"]
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("text", "source", "lang")])
    labels = labels.where(F.col("doc_id").isNotNull() & F.coalesce(*targets).isNotNull())
    known = labels.join(docs.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(*[F.min(t).cast("int").alias(t) for t in targets])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).collect()
    examples = {t: {r["doc_id"]: r[t] for r in known if r[t] is not None} for t in targets}
    examples = {t: Examples(own) for t, own in examples.items() if len(set(own.values())) == 2}
    sample = Sample(docs)
    sample.load({r["doc_id"] for r in known})
    models = {t: own.fit(sample) for t, own in examples.items()}
    for _ in range(rounds if models else 0):
        scores = stored(_view_scores(docs, models).join(labels.select("doc_id"), "doc_id", "left_anti"), "view_scores")
        for target, own in examples.items():
            for view, name in enumerate(VIEWS):
                score = F.col(f"`{target} {name}`")
                for label, order, count in ((0, score.asc(), surest * (1 - own.good)), (1, score.desc(), surest * own.good)):
                    found = scores.orderBy(order, "doc_id").limit(round(count)).select("doc_id").collect()
                    own.add(1 - view, [r["doc_id"] for r in found], label)
        sample.load({i for own in examples.values() for taught in own.taught for i in taught})
        models = {t: own.fit(sample) for t, own in examples.items()}
    return {t: examples[t].calibrated(models[t], sample) if t in models else None for t in targets}


def score_documents(docs: DataFrame, models: dict[str, QualityModel | None]) -> DataFrame:
    """(doc_id, and for each model the probability of a good document), for every row of ``docs``.

    ``docs`` has doc_id, text, source and lang.  Null and empty texts are
    scored by their metadata; without a model the score is null.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch):
                views = _views(part)
                scores = [pa.array(m.chances(*views)) if m else pa.nulls(len(part), pa.float64()) for m in models.values()]
                yield pa.record_batch([part.column("doc_id"), *scores], names=["doc_id", *models])

    return docs.select(F.col("doc_id").cast("long"), *[F.col(c).cast("string") for c in ("text", "source", "lang")]).mapInArrow(
        score, ", ".join(["doc_id long", *(f"`{name}` double" for name in models)]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """For every document the probability of good quality and of being harmless, and whether to keep it."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    models = learn(docs, labels.select("doc_id", "quality", (1 - F.col("toxic")).alias("harmless")))
    return score_documents(docs, models).withColumn("keep", F.expr("quality >= 0.5 and harmless >= 0.5"))
