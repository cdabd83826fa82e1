"""Sparse linear classifiers trained with follow-the-regularised-leader updates.

A row is a pair (feature indices, values) of its non-zero features. Training sees one row
at a time; L1 keeps weights of weak features at exactly zero, L2 shrinks the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Row = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Class probabilities along the last axis."""
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def hashed_counts(hashes: np.ndarray, buckets: int) -> Row:
    """Distinct buckets of hashed features, and how often each occurs."""
    counts = np.bincount(hashes % np.uint32(buckets), minlength=buckets)
    found = np.flatnonzero(counts)
    return found.astype(np.int32), counts[found].astype(np.float32)


def unit_length(row: Row) -> Row:
    """The row scaled to Euclidean length 1; a row without features stays as it is."""
    index, values = row
    length = float(np.sqrt(values @ values))
    return index, (values / length if length else values).astype(np.float32)


def logits(row: Row, weights: np.ndarray) -> np.ndarray:
    """Sparse dot product with every class; the last row of ``weights`` is the bias."""
    index, values = row
    return values @ weights[index] + weights[-1]


def train_ftrl(rows: Sequence[Row], labels: Sequence[int], buckets: int, classes: int, *, epochs: int = 3,
               alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-4) -> np.ndarray:
    """Weights (buckets + 1 bias row, classes) of a multinomial logistic regression.

    ``alpha`` and ``beta`` set the per-weight learning rate, ``l1`` and ``l2`` the elastic net.
    """
    z = np.zeros((buckets + 1, classes), np.float32)
    squares = np.zeros_like(z)

    def current(at: np.ndarray) -> np.ndarray:
        pull = z[at]
        kept = np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)
        return -kept / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            index, values = np.append(rows[i][0], buckets), np.append(rows[i][1], np.float32(1))
            weights = current(index)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            slope = values[:, None] * error
            grown = squares[index] + slope * slope
            z[index] += slope - (np.sqrt(grown) - np.sqrt(squares[index])) / alpha * weights
            squares[index] = grown
    return current(np.arange(buckets + 1)).astype(np.float32)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes held-back labels likeliest (1 without such rows)."""
    if not len(labels):
        return 1.0
    scales = np.geomspace(0.1, 10, 101)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in scales]
    return float(scales[int(np.argmin(losses))])


def fit(sample: DataFrame, features: Callable[[str | None], Row], buckets: int, classes: int, **rates: float) -> np.ndarray:
    """Train on a bounded sample (text, label) in one task and return calibrated weights.

    Every fifth row is held back from training; the weights are then divided by the
    temperature that suits those rows best, so that scores read as probabilities. Without
    rows all weights are 0.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += [features(text) for text in batch["text"].to_pylist()]
            labels += batch["label"].to_pylist()
        order = np.random.default_rng(7).permutation(len(rows))
        held, used = order[::5], np.setdiff1d(order, order[::5])
        weights = train_ftrl([rows[i] for i in used], [labels[i] for i in used], buckets, classes, **rates)
        scores = np.array([logits(rows[i], weights) for i in held]).reshape(len(held), classes)
        weights /= fit_temperature(scores, np.array([labels[i] for i in held], int))
        yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()]})

    one = sample.select("text", "label").repartition(1).sortWithinPartitions("label", "text")
    trained = one.mapInArrow(train, "weights binary").first()
    if trained is None:
        return np.zeros((buckets + 1, classes), np.float32)
    return np.frombuffer(trained["weights"], np.float32).reshape(-1, classes)
