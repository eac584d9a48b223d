"""Language identification with averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed subwords (byte n-grams
of lower-cased words, word edges included), and a linear layer with softmax on
top gives the languages.  Both are trained together by stochastic gradient
descent on a bounded sample.  As everything after the lookup is linear, a
trained model is one table of scores per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read
from clinicalflow.llm.wordcodes import SEPARATORS, mix, small_slices, text_bytes

BUCKETS = 1 << 15
SUBWORD_BYTES = (2, 3, 4)
UNKNOWN = "und"

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[ord("A"):ord("Z") + 1] += 32
_FOLDED[list(SEPARATORS)] = 32
_MULTIPLIERS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)


def subwords(data: np.ndarray, n: int) -> np.ndarray:
    """The bucket of the n bytes from each place on; BUCKETS for those that reach over a word's edge."""
    letters = _FOLDED[data]
    size = max(0, len(data) - n + 1)
    codes = sum(((letters[i:i + size] + np.uint64(1)) * _MULTIPLIERS[i] for i in range(n)), np.zeros(size, np.uint64))
    buckets = (mix(codes + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64)
    for i in range(1, n - 1):
        buckets[letters[i:i + size] == 32] = BUCKETS
    return buckets


def _subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    found = np.concatenate([subwords(data, n) for n in SUBWORD_BYTES])
    return np.unique(found[found < BUCKETS], return_counts=True)


@dataclass
class LanguageModel:
    """Scores per subword and language, and the calibration of their softmax."""

    languages: list[str]
    scores: np.ndarray  # (BUCKETS + 1, languages); the last row is 0
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0

    def probabilities(self, sums: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        logits = (sums / np.maximum(subword_counts, 1)[:, None] + self.bias) * self.sharpness
        grown = np.exp(logits - logits.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], dims: int = 16, epochs: int = 6, rate: float = 0.5,
          seed: int = 0) -> LanguageModel:
    """Fit on labelled texts; every fifth is kept aside to calibrate the probabilities and the rejection.

    The softmax is sharpened to the likelihood of the texts kept aside.  A
    prediction is rejected below half the probability that all but 1% of them
    reach, so texts like the sample pass.
    """
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    labels = np.array([names.index(x) for x in languages])
    features = [_subword_counts(t) for t in texts]
    embedding = rng.normal(0, 0.1, (BUCKETS, dims))
    layer, bias = np.zeros((dims, len(names))), np.zeros(len(names))
    aside = np.arange(len(texts)) % 5 == 4
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(np.flatnonzero(~aside)):
            at, counts = features[i]
            if not len(at):
                continue
            share = counts / counts.sum()
            hidden = share @ embedding[at]
            logits = hidden @ layer + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            # Subwords are many and each share is small, so the embeddings take larger steps.
            embedding[at] -= step * 20 * np.outer(share, layer @ error)
            layer -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
    model = LanguageModel(names, np.vstack([embedding @ layer, np.zeros(len(names))]).astype(np.float32), bias)
    held = [i for i in np.flatnonzero(aside) if len(features[i][0])]
    if held:
        sums = np.array([features[i][1] @ model.scores[features[i][0]] for i in held])
        counts, own = np.array([features[i][1].sum() for i in held]), np.arange(len(held))
        likelihood = {}
        for model.sharpness in np.geomspace(0.25, 16, 25):
            likelihood[model.sharpness] = np.log(model.probabilities(sums, counts)[own, labels[held]] + 1e-12).mean()
        model.sharpness = max(likelihood, key=likelihood.get)
        model.least = float(np.quantile(model.probabilities(sums, counts).max(axis=1), 0.01)) / 2
    return model


def labelled_sample(docs: DataFrame, per_language: int) -> tuple[list[str], list[str]]:
    """At most ``per_language`` texts of each language, chosen by a hash of doc_id, and their languages.

    Ids are chosen first, from narrow rows; only the chosen texts are read.
    """
    labelled = docs.where("text is not null and lang is not null").select("doc_id", "lang")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= per_language)
    chosen = [r["doc_id"] for r in chosen.select("doc_id").collect()]
    rows = docs.where(F.col("doc_id").isin(chosen) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    rows = sorted(map(tuple, rows.select(F.xxhash64("doc_id"), "text", "lang").collect()))
    return [r[1] for r in rows], [r[2] for r in rows]


def _predict(model: LanguageModel):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_slices(batch, max_bytes=1 << 20):
                data, offsets = text_bytes(part.column("text"))
                # A separator before each text and after the last marks the outer word edges.
                data = np.insert(data, offsets, 32)
                starts = offsets[:-1] + np.arange(len(part))
                sums, counts = np.zeros((len(part), len(model.languages))), np.zeros(len(part), np.int64)
                for n in SUBWORD_BYTES:
                    found = np.append(subwords(data, n), [BUCKETS] * (len(data) - max(0, len(data) - n + 1)))
                    sums += np.add.reduceat(model.scores[found], starts, axis=0, dtype=np.float64)
                    counts += np.add.reduceat(found < BUCKETS, starts, dtype=np.int64)
                chances = model.probabilities(sums, counts)
                best = chances.argmax(axis=1)
                languages = pa.array(model.languages, pa.string()).take(pa.array(best))
                yield pa.record_batch([part.column("row"), languages, pa.array(chances.max(axis=1))],
                                      names=["row", "lang_pred", "score"])
    return predict


def identify(docs: DataFrame, model: LanguageModel | None, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected to the columns ``keep`` of ``docs`` (all), from ``text`` alone.

    Null texts and texts without a letter are ``und`` with score 0 and are
    rejected, as are predictions below the model's least probability.  Without
    a model (nothing to learn from) every text is ``und``.
    """
    own = [c for c in keep or docs.columns if c not in ("lang_pred", "score", "rejected")]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
    rows, lettered = docs.select(F.struct(*own, has_letter).alias("row"), "text"), F.col("row._lettered")
    if model is None:
        found, lettered = rows.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}), F.lit(False)
    else:
        found = rows.mapInArrow(_predict(model), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")
    return found.select(*[F.col(f"row.{c}") for c in own], F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(lettered, F.col("score")).otherwise(0.0).alias("score"),
                        (~lettered | (F.col("score") < (model.least if model else 1.0))).alias("rejected"))


def learn(docs: DataFrame, per_language: int = 400) -> LanguageModel | None:
    """Train on a sample of the labelled rows of ``docs`` (doc_id, text, lang); None if there are none."""
    texts, languages = labelled_sample(docs, per_language)
    return train(texts, languages) if texts else None


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs = read(spark, root, "documents")
    found = identify(docs, learn(docs.where(~_held_out())), keep=["doc_id"])
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "rejected")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, by a model learnt from their own labels.

    All columns come back as they are, whatever their names.  Null texts and
    texts without a letter are dropped; without any label, all are.
    """
    packed = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return identify(packed, learn(docs), keep=["document"]).where(~F.col("rejected")).select("document.*")
