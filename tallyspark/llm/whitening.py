"""Whitening of vectors: uncorrelated components of variance 1, the widest first.

Every task reduces its centred rows to a triangular matrix, and those are
reduced to a single one in turn, so squares are never formed and nothing larger than
a matrix of the vectors' width moves. Its singular values and vectors give the
components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.bidiagonal import principal_directions
from tallyspark.session import written
from tallyspark.sources.tables import read_table

COMPONENTS = 16
_FAN_IN = 16
_ROWS = 2048
#: Sums are kept as two numbers, of the bits above these and of these.
_LOW = 20
#: Larger entries count as this, so that whole numbers and their sums stay exact.
_LARGEST = float(1 << 40)


def finite_vectors(embeddings: DataFrame, whole: Callable[[Column], Column]) -> DataFrame:
    """`vec_id` and `x`, `whole` of each entry as a double; without vectors that are null or hold null, NaN or infinity."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    limited = lambda c: F.greatest(F.least(c.cast("double"), F.lit(_LARGEST)), F.lit(-_LARGEST))
    rows = embeddings.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
    return rows.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda c: whole(limited(c)).cast("long")).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Whole numbers by row; shorter vectors end in zeros."""
    flat, ends = column.flatten().to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    lengths = np.diff(ends)
    if (lengths == width).all():
        return flat.reshape(len(column), width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def _reduced(vectors: DataFrame, width: int, start: np.ndarray, add: Callable, join: Callable) -> np.ndarray:
    """`add(held, rows)` over all rows of each task, then `join(held, held)` by sixteens until one array is left."""

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = start
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                held = add(held, _matrix(batch.slice(k, _ROWS).column("x"), width))
        yield pa.RecordBatch.from_pydict({"place": pa.array([TaskContext.get().partitionId()], pa.int32()), "held": [held.tobytes()]})

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        held = start
        for data in rows["held"]:
            held = join(held, np.frombuffer(data, start.dtype).reshape(start.shape))
        return pd.DataFrame({"place": rows["place"].iloc[:1] // _FAN_IN, "held": [held.tobytes()]})

    schema, left = "place int, held binary", vectors.rdd.getNumPartitions()
    parts = vectors.select("x").mapInArrow(within, schema)
    while left > 1:
        parts = parts.groupBy(F.expr(f"place div {_FAN_IN}")).applyInPandas(across, schema)
        left = -(-left // _FAN_IN)
    rows = parts.collect()
    return np.frombuffer(rows[0]["held"], start.dtype).reshape(start.shape) if rows else start


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of each row of `vectors` (vec_id, x), fitted to its distinct x.

    Returns a row for each vector and component: `vec_id`, `component` (from 1,
    by falling variance), `n` (distinct vectors), `deviation` (sum over the
    entries of (n x - S)^2, S being the entry's sum over the distinct vectors;
    null from 2^63), `whitened`, `explained` (share of the whole variance) and
    `identity_error` (largest entry of the whitened covariance less the identity).

    Shorter vectors end in zeros. Directions without variance give no
    component, so a table whose vectors are all equal gives no rows. Repeated
    rows and null ids are kept.
    """
    fit = written(vectors.select("x").distinct(), "whitening-fit")
    n, width = fit.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    n, width = max(n, 1), max(width or 0, 1)
    parts = lambda x: np.stack([(x >> _LOW).sum(axis=0), (x & ((1 << _LOW) - 1)).sum(axis=0)])
    high, low = _reduced(fit, width, np.zeros((2, width), np.int64), lambda held, x: held + parts(x), np.add).tolist()
    sums = [(a << _LOW) + b for a, b in zip(high, low)]
    # The mean is a whole number and a fraction, so that centring keeps all digits.
    whole = np.array([s // n for s in sums], np.int64)
    over = np.array([s % n for s in sums], np.int64)
    centred = lambda x: (x - whole) - over / n
    stack = lambda held, rows: np.linalg.qr(np.concatenate([held, rows]), mode="r")
    r = _reduced(fit, width, np.zeros((width, width)), lambda held, x: stack(held, centred(x)), stack)
    values, directions = principal_directions(r)
    explained = values[:components] / max((r * r).sum(), np.finfo(float).tiny)
    scaled = directions[:, :components] / np.sqrt(values[:components] / n)
    k = scaled.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scaled
        return np.concatenate([z.sum(axis=0)[None], z.T @ z])

    found = _reduced(fit, width, np.zeros((k + 1, k)), lambda held, x: held + moments(x), np.add) / n
    error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(k)).max(initial=0))

    def deviations(x: np.ndarray) -> list[int | None]:
        """Exact sums of squares, in 64 bits where they fit with certainty."""
        rough = ((centred(x) * n) ** 2).sum(axis=1)
        fits = rough < 2.0**62
        own = np.where(fits[:, None], x - whole, 0) * n - np.where(fits[:, None], over, 0)
        out = (own * own).sum(axis=1).tolist()
        for at in np.flatnonzero(~fits).tolist():
            exact = sum((n * a - s) ** 2 for a, s in zip(x[at].tolist(), sums)) if rough[at] < 2.0**64 else 1 << 63
            out[at] = exact if exact < 1 << 63 else None
        return out

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                x, rows = _matrix(part.column("x"), width), part.num_rows
                of_row = pa.array(np.repeat(np.arange(rows), k))
                columns = {
                    "vec_id": part.column("vec_id").take(of_row),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                    "n": pa.array(np.full(rows * k, n, np.int64)),
                    "deviation": pa.array(deviations(x), pa.int64()).take(of_row),
                    "whitened": pa.array((centred(x) @ scaled).ravel()),
                    "explained": pa.array(np.tile(explained, rows)),
                    "identity_error": pa.array(np.full(rows * k, error)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return vectors.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, in steps of 1/64."""
    return whitened(finite_vectors(read_table(spark, folder, "embeddings"), lambda c: F.floor(64 * c) + 1_000_000))
