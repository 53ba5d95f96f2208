"""Toxicity scores from a sparse linear model of words, word pairs and skip-grams.

Trained with FTRL-proximal logistic regression: every coordinate has its own learning rate, and
the L1 penalty leaves only weights with lasting evidence, so the model is small to broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import slices, with_columns, without, words

BITS = 20  # hashed features: 2 ** BITS
GAPS = (1, 2, 3)  # distances of the two words of a pair; beyond 1 they are skip-grams
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hashed(text: str | None) -> np.ndarray:
    """Feature numbers of all words, word pairs and skip-grams of a text, with repeats."""
    found = words((text or "").lower())
    one = np.fromiter(map(zlib.crc32, found), dtype=np.uint64, count=len(found))
    grams = [one * _MIX]
    for gap in GAPS:
        grams.append((one[:-gap] * np.uint64(31) + one[gap:] + np.uint64(gap)) * _MIX)
    return (np.concatenate(grams) >> np.uint64(64 - BITS)).astype(np.int64)


class Ftrl:
    """FTRL-proximal for logistic loss over presence features, with an unpenalised bias."""

    def __init__(self, rate: float = 1.0, smooth: float = 1.0, l1: float = 8.0, l2: float = 0.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z, l1 = self.z[at], np.where(at == 1 << BITS, 0.0, self.l1)
        step = (self.smooth + np.sqrt(self.n[at])) / self.rate + self.l2
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / step)

    def learn(self, features: np.ndarray, label: int) -> None:
        """One example; ``features`` are distinct."""
        at = np.append(features, 1 << BITS)
        weights = self.weights(at)
        gradient = _logistic(weights.sum()) - label
        grown = np.sqrt(self.n[at] + gradient * gradient)
        self.z[at] += gradient - (grown - np.sqrt(self.n[at])) / self.rate * weights
        self.n[at] += gradient * gradient


def _logistic(value: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(value, -35.0, 35.0))))


def train(labelled: DataFrame, most_rows: int = 20_000, passes: int = 5, text: str = "text",
          label: str = "label", key: str = "doc_id") -> dict[int, float]:
    """Non-zero weights by feature number; the bias has number ``2 ** BITS``.

    Learns from at most ``most_rows`` rows, those with the smallest hash of ``key``, whole
    texts each, in one task. Rows with a null label are left out. Without rows the model is
    empty and every text scores 0.5.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.unique(hashed(t)).astype(np.int32), y) for batch in slices(batches, "text")
                for t, y in zip(batch.column("text").to_pylist(),
                                batch.column("label").to_pylist(), strict=True)]
        model, order = Ftrl(), np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                model.learn(*rows[i])
        every = np.flatnonzero(model.n)
        weights = model.weights(every)
        kept = weights != 0
        yield pa.RecordBatch.from_arrays([pa.array(every[kept], pa.int64()),
                                          pa.array(weights[kept], pa.float64())],
                                         names=["feature", "weight"])

    sample = (labelled.where(labelled[label].isNotNull())
              .select(labelled[key].alias("key"), labelled[text].alias("text"),
                      labelled[label].cast("int").alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(most_rows))
    model = sample.coalesce(1).mapInArrow(fit, "feature long, weight double")
    return {row["feature"]: row["weight"] for row in model.collect()}


def score(docs: DataFrame, model: dict[int, float], text: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    The whole text counts; each feature counts once, however often it occurs. A null or empty
    text scores as the bias alone. An input column named ``score`` is replaced.
    """
    docs = without(docs, "score")
    shared = docs.sparkSession.sparkContext.broadcast(
        (np.array(list(model), dtype=np.int64), np.array(list(model.values()), dtype=np.float64)))
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros((1 << BITS) + 1, dtype=np.float32)
        weights[shared.value[0]] = shared.value[1]
        for batch in slices(batches, text):
            scores = []
            for value in batch.column(text).to_pylist():
                at = hashed(value)
                at = np.unique(at[weights[at] != 0])
                scores.append(_logistic(float(weights[at].sum() + weights[-1])))
            yield with_columns(batch, score=pa.array(scores, pa.float64()))

    return docs.mapInArrow(apply, schema)
