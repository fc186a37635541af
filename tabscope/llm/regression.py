"""Sparse logistic regression, learned one example at a time on a bounded sample.

Follow-the-regularised-leader keeps, per weight, the sum of adjusted gradients
and of squared gradients; weights whose sum stays within the L1 penalty are
exactly zero, and the L2 penalty shrinks the others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit(features: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dims: int, classes: int,
        l1: float = 0.5, l2: float = 1.0, rate: float = 0.3, passes: int = 3, seed: int = 0) -> np.ndarray:
    """Weights of shape (dims, classes).  ``features`` holds distinct indexes and values per example."""
    moved, squares = np.zeros((dims, classes)), np.zeros((dims, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1.0 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(labels)):
            index, value = features[i]
            z, n = moved[index], squares[index]
            own = weights(z, n)
            error = softmax(value @ own)
            error[labels[i]] -= 1.0
            gradient = np.outer(value, error)
            after = n + gradient * gradient
            moved[index] = z + gradient - (np.sqrt(after) - np.sqrt(n)) / rate * own
            squares[index] = after
    return weights(moved, squares).astype(np.float32)


def balanced_sample(rows: DataFrame, label: str, key: str, per_label: int, seed: int = 0) -> DataFrame:
    """About ``per_label`` rows of each label at most, chosen by the hash of ``key``."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    shares = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))]) if counts else None
    if shares is None:
        return rows
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0 ** -53)
    return rows.where(draw < shares[F.col(label)])
