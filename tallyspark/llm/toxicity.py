"""Toxicity scores from a character n-gram classifier with naive Bayes scaling.

A feature is whether a text holds a character n-gram. Labelled texts give each
n-gram's log-count ratio between toxic and other texts; the n-grams whose
ratio is clear, scaled by it, are the inputs of a logistic regression. Long
texts are read in pieces of equal length and an input is the share of pieces
that hold the n-gram, so a text does not score higher for being long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.training import fit_logistic, fold, labelled_sample, probability
from tallyspark.llm.words import byte_runs, mix
from tallyspark.session import written
from tallyspark.sources.tables import read_table

ORDERS = (4, 5, 6)
#: Longest piece of a text, in bytes.
PIECE = 4096
MAX_ROWS = 20_000
MAX_FEATURES = 1_000
THRESHOLD = 0.7
_BITS = 20

#: Bytes as n-grams see them: A-Z as a-z, white space as one space.
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += np.uint64(32)
_FOLDED[9:14] = 32


def grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: first text, where each text starts and the last ends, then each n-gram's place and 64-bit hash.

    N-grams are runs of bytes; a text is read with a space on either side.
    """
    first = 0
    for data, bounds in byte_runs(column, 1 << 18):
        n = len(bounds) - 1
        # Room for the spaces: text k moves by 2k + 1.
        owner = np.repeat(np.arange(n), np.diff(bounds))
        padded = np.full(len(data) + 2 * n, 32, np.uint64)
        padded[np.arange(len(data)) + 2 * owner + 1] = _FOLDED[data]
        owner = np.repeat(np.arange(n), np.diff(bounds) + 2)
        places, hashes = [], []
        for order in ORDERS:
            h = np.zeros(max(0, len(padded) - order + 1), np.uint64)
            for k in range(order):
                h = (h << np.uint64(8)) | padded[k : k + len(h)]
            whole = np.flatnonzero(owner[: len(h)] == owner[order - 1 :][: len(h)])
            places.append(whole)
            hashes.append(mix(h + np.uint64(order << 56))[whole])
        yield first, bounds + 2 * np.arange(n + 1), np.concatenate(places), np.concatenate(hashes)
        first += n


class Features:
    """The n-grams that a model knows, by their whole hashes; feature k is the k-th."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        #: Most n-grams are ruled out by their first bits.
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[hashes >> np.uint64(64 - _BITS)] = True

    def shares(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: text, feature, and the share of the text's pieces that hold it."""
        for first, starts, place, h in grams(column):
            hit = np.flatnonzero(self.maybe[h >> np.uint64(64 - _BITS)])
            at = np.searchsorted(self.hashes, h[hit])
            same = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] == h[hit]) if len(self.hashes) else hit[:0]
            place, feature = place[hit[same]], self.order[at[same]]
            row = np.searchsorted(starts, place, side="right") - 1
            length = np.diff(starts)
            pieces = -(-length // PIECE)
            piece = (np.cumsum(pieces) - pieces)[row] + (place - starts[row]) * pieces[row] // length[row]
            # A piece holds a feature once; the pieces of a text follow each other.
            both = np.unique(piece * (len(self.hashes) + 1) + feature)
            piece, feature = both // (len(self.hashes) + 1), both % (len(self.hashes) + 1)
            row = np.searchsorted(np.cumsum(pieces), piece, side="right")
            yield first + row, feature, 1 / pieces[row]


@dataclass
class ToxicityModel:
    """A weight for each feature, after the intercept."""

    features: Features
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.weights[0])
        for row, feature, share in self.features.shares(column):
            out += np.bincount(row, self.weights[feature + 1] * share, len(column))
        return probability(out)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of either label hold each n-gram, for runs of texts."""
    for batch in batches:
        labels = np.asarray(batch.column("label")) > 0
        for first, starts, place, h in grams(batch.column("text")):
            row = np.searchsorted(starts, np.arange(starts[-1]), side="right")[place] - 1
            # Each text's n-grams once.
            once = np.unique(h ^ (row.astype(np.uint64) << np.uint64(40)), return_index=True)[1]
            found, at = np.unique(h[once], return_inverse=True)
            toxic = np.bincount(at, labels[first + row[once]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"hash": found.view(np.int64), "clean": np.bincount(at, minlength=len(found)) - toxic, "toxic": toxic})


def train_toxicity(sample: DataFrame, max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit on `text` and `label` of a bounded sample. Without both labels, every text scores the share of toxic ones."""
    rows = {r["label"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("label")).count().collect()}
    n_clean, n_toxic = rows.get(False, 0), rows.get(True, 0)
    if not n_clean or not n_toxic:
        share = (n_toxic + 0.5) / (n_clean + n_toxic + 1)
        return ToxicityModel(Features(np.empty(0, np.uint64)), np.array([np.log(share / (1 - share))]))
    counts = sample.select("text", "label").mapInArrow(_counts, "hash long, clean long, toxic long")
    ratio = F.log((F.col("toxic") + 1) / (n_toxic + 2)) - F.log((F.col("clean") + 1) / (n_clean + 2))
    best = (
        counts.groupBy("hash")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 2")
        .select("hash", ratio.alias("ratio"), (ratio / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))).alias("clear"))
        .where("clear > 2.5")
        .orderBy(F.col("clear").desc(), "hash")
        .limit(max_features)
        .toPandas()
    )
    features = Features(best["hash"].to_numpy(np.int64).view(np.uint64))

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = np.zeros((batch.num_rows, len(best)), np.float32)
            for row, feature, share in features.shares(batch.column("text")):
                np.add.at(held, (row, feature), share)
            packed = [np.flatnonzero(x).astype(np.int16).tobytes() + x[x > 0].tobytes() for x in held]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(packed, pa.binary())], ["doc_id", "label", "held"])

    table = sample.select("doc_id", "text", "label").mapInArrow(inputs, "doc_id long, label int, held binary").toPandas().sort_values("doc_id")
    ratios = best["ratio"].to_numpy()
    x = np.zeros((len(table), len(best)), np.float32)
    for k, held in enumerate(table["held"]):
        n = len(held) // 6
        feature, share = np.frombuffer(held, np.int16, n), np.frombuffer(held[2 * n :], np.float32)
        x[k, feature] = ratios[feature] * share
    fitted = fit_logistic(x, (table["label"].to_numpy() > 0).astype(float), ridge=0.3)
    return ToxicityModel(features, np.concatenate((fitted[:1], fitted[1:] * ratios)))


def with_scores(docs: DataFrame, scorer, name: str) -> DataFrame:
    """`docs` with `scorer.scores(text)` in column `name`."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(name, pa.array(scorer.scores(batch.column("text")), pa.float64()))

    docs = docs.drop(name)
    return docs.mapInArrow(score, docs.withColumn(name, F.lit(0.0)).schema)


def learned_toxicity(docs: DataFrame, labels: DataFrame, use: Column | None = None, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """The model learned from `labels.toxic` of at most `max_rows` documents."""
    sample = written(labelled_sample(docs, labels, "toxic", F.lit(True) if use is None else use, max_rows), "toxicity-sample")
    return train_toxicity(sample)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted. A third of the ids is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learned_toxicity(docs, read_table(spark, folder, "labels"), fold(3) != 1)
    return with_scores(docs, model, "score").select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
