"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic when at least one of its sentences is.  So a sentence
score is a logistic function of hashed words and word beginnings, and the
document's score is the noisy-or of its sentences,
``1 - product(1 - sentence score)``.  Training needs document labels only and
still tells which sentences offend.  Sentences with little evidence each can
together never make a document toxic, or every long enough text would be.

Defined results: null, empty and wordless texts score 0; labels that are null
or belong to no document are left out; without any usable label every score
is 0.  Only the text is an input of a score.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm import words

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Hashed features, half of them whole words and half word beginnings of ``PREFIX`` bytes.
FEATURES = 1 << 18
PREFIX = 4
#: A run of words without a sentence end counts as a new sentence after so many words.
LONGEST_SENTENCE = 40
#: Sentence scores below this count as weak evidence, and the most that all of it adds to a document's log score.
WEAK = 0.3
MOST_WEAK = 0.5
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))

SCORED = "doc_id long, score double, offending array<struct<text: string, score: double>>"


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float

    def sentence_scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(self.weights[features].sum(axis=1, dtype=np.float64), starts) if len(starts) else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


class Sentences:
    """Hashed ``features`` of all words of a batch, and where sentences and texts start among them."""

    def __init__(self, column: pa.Array):
        w = self.words = words.Words(column, IN_WORD)
        half = np.uint64(FEATURES // 2)
        self.features = np.stack(
            [w.hashes % half, w.pieces(w.starts, np.minimum(w.ends, w.starts + PREFIX)) % half + half], axis=1
        ).astype(np.int32)
        ends = np.cumsum(SENTENCE_END[w.data])
        sentence = ends[w.starts] if len(w.starts) else np.zeros(0, np.int64)
        text = np.repeat(np.arange(len(column)), np.diff(w.bounds))
        new = np.ones(len(sentence), bool)
        new[1:] = (np.diff(sentence) > 0) | (np.diff(text) > 0)
        begun = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else np.zeros(0, np.int64)
        new |= (np.arange(len(new)) - begun) % LONGEST_SENTENCE == 0
        self.starts = np.flatnonzero(new)
        self.bounds = np.searchsorted(self.starts, w.bounds)

    def text(self, k: int) -> str:
        w = self.words
        last = (self.starts[k + 1] if k + 1 < len(self.starts) else len(w.starts)) - 1
        return w.data[w.starts[self.starts[k]] : w.ends[last]].tobytes().decode("utf-8", "replace")


def _noisy_or(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    clean = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(scores, 1 - 1e-12)))])
    return np.clip(1 - np.exp(clean[bounds[1:]] - clean[bounds[:-1]]), 0, 1)


def document_scores(scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Noisy-or of each text's sentences, with the sum of weak evidence levelling off at ``MOST_WEAK``."""
    weak = -np.log1p(-np.minimum(_noisy_or(np.where(scores < WEAK, scores, 0), bounds), 1 - 1e-12))
    strong = _noisy_or(np.where(scores < WEAK, 0, scores), bounds)
    return 1 - (1 - strong) * np.exp(-weak / (1 + weak / MOST_WEAK))


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 100, rate: float = 2.0, decay: float = 0.01) -> Model:
    """Maximum likelihood of the document labels, by AdaGrad over the whole sample."""
    s = Sentences(texts)
    used, features = np.unique(s.features, return_inverse=True)
    features = features.reshape(s.features.shape)
    sentence_of_word = np.repeat(np.arange(len(s.starts)), np.diff(np.append(s.starts, len(s.features))))
    text_of_sentence = np.repeat(np.arange(len(texts)), np.diff(s.bounds))
    weights, bias = np.zeros(len(used)), -4.0
    # Starting at 1 keeps features that few documents show from jumping.
    squares, bias_squares = np.ones(len(used)), 1.0
    for _ in range(steps if len(s.starts) else 0):
        p = Model(weights, bias).sentence_scores(features, s.starts)
        document = np.clip(_noisy_or(p, s.bounds), 1e-9, 1)
        # Derivative of the log loss by each sentence's logit.
        slope = np.where(labels == 1, -(1 - document) / document, 1.0)[text_of_sentence] * p
        by_word = slope[sentence_of_word]
        gradient = sum(np.bincount(features[:, k], by_word, len(used)) for k in (0, 1)) + decay * weights
        squares += gradient**2
        bias_squares += slope.sum() ** 2
        # No weight is negative: harmless words around it do not excuse an offending one.
        weights = np.maximum(0, weights - rate * gradient / np.sqrt(squares))
        bias -= rate * slope.sum() / np.sqrt(bias_squares)
    every = np.zeros(FEATURES, np.float32)
    every[used] = weights
    return Model(every, float(bias))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, max_chars: int = 10_000) -> Model:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The sample is the
    ``max_docs`` labels that come first by a hash of ``doc_id``; texts
    longer than ``max_chars`` are not learned from.  Both bounds keep the
    driver's share fixed, however many labels there are.
    """
    sample = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(max_docs)
    rows = (
        docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(sample), "doc_id")
        .select("text", F.col("toxic").cast("int").alias("toxic")).toArrow().combine_chunks()
    )
    if not rows.num_rows:
        return Model(np.zeros(FEATURES, np.float32), -30.0)
    return fit(rows["text"].combine_chunks() if isinstance(rows["text"], pa.ChunkedArray) else rows["text"], rows["toxic"].to_numpy())


def score(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` and the ``offending`` sentences (those at ``threshold`` or above) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, 1):
            s = Sentences(batch.column(1))
            p = model.sentence_scores(s.features, s.starts)
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for k in np.flatnonzero(p >= threshold):
                found[np.searchsorted(s.bounds, k, side="right") - 1].append({"text": s.text(k), "score": float(p[k])})
            kind = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(document_scores(p, s.bounds)), pa.array(found, kind)], ["doc_id", "score", "offending"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, SCORED)
