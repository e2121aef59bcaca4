"""Toxicity scores from a logistic regression over hashed n-grams.

A text's features are the distinct hashes of its words, its pairs of
neighbouring words and its pairs with one word between (skip-grams). The
weights are fitted by FTRL-proximal: every coordinate has its own learning
rate, and the L1 term keeps the weight of an uninformative feature at exactly
zero. The fitted model is one small dense array, so scoring is a single pass
over the texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import NON_ALNUM, TextSlice, mix, text_slices

BUCKETS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per feature bucket, and the intercept."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic label for each text; a null text counts as empty."""
        out = np.full(len(texts), self.bias)
        for part in text_slices(texts, lower=True):
            row, bucket = _features(part)
            known = self.weights[bucket] != 0
            keys = np.unique(row[known] * BUCKETS + bucket[known])
            out[part.first : part.last] += np.bincount(keys // BUCKETS, self.weights[keys % BUCKETS], part.last - part.first)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word, word pair and skip-gram, repeats included."""
    starts, ends, row = part.spans(NON_ALNUM)
    word = part.hashes(starts, ends)
    rows, hashes = [row], [word]
    for gap in (1, 2):
        same = row[:-gap] == row[gap:]
        rows.append(row[:-gap][same])
        hashes.append(mix(word[:-gap] * np.uint64(2 * gap + 1) + word[gap:])[same])
    return np.concatenate(rows), (np.concatenate(hashes) % np.uint64(BUCKETS)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, sample_rows: int = 12_000,
                 epochs: int = 3, rate: float = 1.0, l1: float = 0.25, l2: float = 0.1) -> ToxicityModel:
    """Fit the model to labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); ``learn`` restricts the
    rows that may be learned from. At most ``sample_rows`` of them, chosen by a
    hash of the id, are read, which bounds the fit whatever the corpus size.
    ``l1`` is the sparsity penalty times the root of their number, as the
    gradients of an uninformative feature add up like that.
    Without any label every text scores 0.5.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    sample = (usable.where(learn if learn is not None else F.lit(True))
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").toArrow().sort_by("doc_id")
    examples = []
    texts = rows["text"].combine_chunks()
    for part in text_slices(texts if isinstance(texts, pa.Array) else texts.chunk(0), lower=True) if len(rows) else ():
        row, bucket = _features(part)
        keys = np.unique(row * BUCKETS + bucket)
        examples += np.split((keys % BUCKETS).astype(np.int32), np.searchsorted(keys // BUCKETS, np.arange(1, part.last - part.first)))
    return _ftrl(examples, rows["toxic"].to_numpy(), epochs, rate, l1 * len(rows) ** 0.5, l2)


def _ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int, rate: float, l1: float, l2: float) -> ToxicityModel:
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    penalty = np.full(BUCKETS + 1, l1)
    penalty[BUCKETS] = 0  # the intercept is not shrunk to zero

    def weights(at: np.ndarray | slice) -> np.ndarray:
        excess = np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -np.sign(z[at]) * excess / ((1 + np.sqrt(n[at])) / rate + l2)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            at = np.append(examples[k], BUCKETS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            root = np.sqrt(n[at])
            n[at] += gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - root) / rate * w
    w = weights(slice(None))
    return ToxicityModel(w[:BUCKETS].astype(np.float32), float(w[BUCKETS]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document, repeated rows included."""
    return docs.select("doc_id", "text").mapInArrow(_scorer(model), "doc_id long, score double")


def _scorer(model: ToxicityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(model.scores(batch.column("text")))],
                                             ["doc_id", "score"])

    return run


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents scoring below ``threshold``, with all their columns, in one pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)
