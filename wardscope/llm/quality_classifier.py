"""Text quality by a factorisation machine.

A text is a sparse vector of hashed word counts and a few statistics of its structure. The
model adds a weight for each feature and, for each pair, the product of their short factor
vectors. The sum over all pairs is half the difference between the squared sum and the sum
of squares, so scoring takes time in proportion to the features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.labelled import held_out, labelled_sample
from wardscope.llm.tables import read_table
from wardscope.llm.words import text_blocks, word_hashes

BUCKETS, FACTORS = 1 << 12, 8
#: Most labelled texts of each class to train on.
TRAINING_TEXTS = 4000
#: Texts turned into feature rows at once (about 16 kB each).
ROWS = 256
PREDICT_FROM = 0.7
_SHIFT = np.uint64(64 - 12)

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>=_~^{}[]\\",
            "shout": b"!?", "stop": b".,;:", "break": b"\n", "quote": b"\"'()"}
_MEMBER = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}
FEATURES = BUCKETS + len(_CLASSES) + 4


def feature_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """Feature vectors of the texts in order, a matrix for every few hundred of them."""
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        bucket = (words >> _SHIFT).astype(np.int64)
        kinds = {name: np.concatenate([[0], np.cumsum(member[data])]) for name, member in _MEMBER.items()}
        for low in range(0, len(offsets) - 1, ROWS):
            high = min(low + ROWS, len(offsets) - 1)
            n = high - low
            own = slice(first[low], first[high])
            counts = np.diff(first[low : high + 1])
            text = np.repeat(np.arange(n), counts)
            hashed = np.bincount(text * BUCKETS + bucket[own], minlength=n * BUCKETS).reshape(n, BUCKETS)
            rows = np.zeros((n, FEATURES), dtype=np.float32)
            rows[:, :BUCKETS] = np.sqrt(hashed)
            rows[:, :BUCKETS] /= np.sqrt(np.maximum(counts, 1))[:, None]
            length = np.maximum(np.diff(offsets[low : high + 1]), 1)
            for k, name in enumerate(_CLASSES):
                share = (kinds[name][offsets[low + 1 : high + 1]] - kinds[name][offsets[low:high]]) / length
                rows[:, BUCKETS + k] = np.sqrt(share) * 2
            rows[:, -4] = np.log1p(counts) / 8
            rows[:, -3] = length / np.maximum(counts, 1) / 16
            rows[:, -2] = (hashed > 0).sum(axis=1) / np.maximum(counts, 1)
            rows[:, -1] = hashed.max(axis=1) / np.maximum(counts, 1)
            yield np.minimum(rows, 4)


class FactorisationMachine:
    """Second-order factorisation machine for two classes."""

    def __init__(self, features: int, factors: int, seed: int = 1):
        self.bias = 0.0
        self.weights = np.zeros(features, dtype=np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (features, factors)).astype(np.float32)

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        sums = rows @ self.factors
        squares = (rows * rows) @ (self.factors * self.factors)
        return self.bias + rows @ self.weights + 0.5 * (sums * sums - squares).sum(axis=1)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows).astype(np.float64), -40, 40)))

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = 30, rate: float = 0.05,
            decay: float = 1e-5, batch: int = 64, seed: int = 2) -> FactorisationMachine:
        """Minimise logistic loss by mini-batches with a step size for each parameter."""
        random = np.random.default_rng(seed)
        seen = [1e-6, np.full_like(self.weights, 1e-6), np.full_like(self.factors, 1e-6)]
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), batch):
                x, y = rows[order[at : at + batch]], labels[order[at : at + batch]]
                error = (self.scores(x) - y).astype(np.float32) / len(y)
                squared = x * x
                steps = [float(error.sum()), x.T @ error + decay * self.weights,
                         x.T @ (error[:, None] * (x @ self.factors)) - self.factors * (squared.T @ error)[:, None] + decay * self.factors]
                for k, step in enumerate(steps):
                    seen[k] = seen[k] + step * step
                self.bias -= rate * steps[0] / float(np.sqrt(seen[0]))
                self.weights -= rate * steps[1] / np.sqrt(seen[1])
                self.factors -= rate * steps[2] / np.sqrt(seen[2])
        return self


def train(sample: DataFrame) -> FactorisationMachine:
    """Fit on a bounded sample with columns text and label.

    Texts become feature vectors in Spark; the driver gets at most 2 * TRAINING_TEXTS of them.
    Without examples of both labels, every score is the share of label 1 (a half if none).
    """
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for rows in feature_rows(batch.column(0)):
                used = [np.flatnonzero(row).astype(np.int16) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(done, len(rows)), pa.array([u.tobytes() for u in used], pa.binary()),
                     pa.array([row[u].astype(np.float16).tobytes() for row, u in zip(rows, used)], pa.binary())],
                    names=["label", "places", "amounts"])
                done += len(rows)

    found = sample.select("text", "label").mapInArrow(prepare, "label int, places binary, amounts binary").collect()
    labels = np.array([row[0] for row in found], dtype=np.int64)
    model = FactorisationMachine(FEATURES, FACTORS)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model.bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    rows = np.zeros((len(found), FEATURES), dtype=np.float32)
    for row, (_, places, amounts) in zip(rows, found):
        row[np.frombuffer(places, np.int16)] = np.frombuffer(amounts, np.float16)
    return model.fit(rows, labels)


def score(docs: DataFrame, model: FactorisationMachine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability of label 1 for every whole text, as id and score; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(rows) for rows in feature_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))], names=["id", "score"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(apply, "id long, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out (a quarter by a hash of the id, never
    learnt from), score and predicted (1 from 0.7)."""
    docs = read_table(spark, folder, "documents")
    model = train(labelled_sample(docs, read_table(spark, folder, "labels"), "quality", 4, 2, TRAINING_TEXTS))
    return score(docs, model).select(F.col("id").alias("doc_id"), held_out(F.col("id"), 4, 2).alias("held_out"), "score",
                                     (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
