"""What the text classifiers share: labelled samples, folds and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(n: int) -> Column:
    """Fold 0 to n - 1 of a document, from the CRC-32 of its id as text; -1 for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % n, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled texts, picked by a hash of the id: doc_id, text, label.

    `use` says which ids may be learned from. Ids labelled twice take the
    higher label. Exact copies of a text count once.
    """
    picked = (
        labels.where(use & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The limit bounds what is broadcast.
    texts = docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(picked), "doc_id")
    return texts.groupBy(F.xxhash64("text").alias("same")).agg(F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("row")).select("row.*")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method, the free intercept first.

    `x` is read in blocks of rows, so little more memory is taken than it has.
    """
    penalty = np.full(x.shape[1] + 1, ridge)
    penalty[0] = 1e-6
    weights = np.zeros(len(penalty))
    blocks = [slice(k, k + 2048) for k in range(0, len(x), 2048)]
    sums = lambda w: np.concatenate([x[b] @ w[1:].astype(x.dtype) for b in blocks]).astype(float) + w[0]
    loss = lambda w: np.logaddexp(0, z := sums(w)).sum() - y @ z + penalty @ (w * w) / 2
    for _ in range(rounds if len(x) else 0):
        p = probability(sums(weights))
        slope, curve = penalty * weights, np.diag(penalty)
        for b in blocks:
            rows = np.column_stack([np.ones(len(x[b])), x[b]])
            slope += rows.T @ (p - y)[b]
            curve += (rows.T * np.maximum(p * (1 - p), 1e-9)[b]) @ rows
        step = np.linalg.solve(curve, slope)
        size, now = 1.0, loss(weights)
        while size > 1e-6 and loss(weights - size * step) > now:
            size /= 2
        weights = weights - size * step
        if np.abs(size * step).max() < 1e-4:
            break
    return weights


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))
