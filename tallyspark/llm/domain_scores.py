"""Score documents by how much more a model of wanted text expects them than a background model.

The cross-entropy difference of two bigram models. Both have one vocabulary,
words hashed to `CELLS` cells, the same smoothing, and counts brought to the
same total. The wanted model learns from labelled documents, the background
from all documents. No document is scored by pairs that it counted itself.

Pairs of the most frequent words are counted in one table of fixed size and
scored where the text is read. All other pairs are dealt out by hash; each has
a word that is less frequent than `TOP` others, so no pair is a large share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.words import byte_runs, summed_counts, word_hashes
from tallyspark.session import written
from tallyspark.sources.tables import read_table

CELLS = 1 << 16
TOP = 512
#: How many words a context must have for its own pairs to weigh as much as single words.
PRIOR = 100.0
#: So many that few pairs of a text share one, so further shards add little to what is sent back.
SHARDS = 512
_NO_ID = -(1 << 63)


def word_pairs(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first text, number of texts, and each word's text in the run and pair.

    A pair is cell of the word before * CELLS + own cell; cell 0 stands before a text.
    """
    first = 0
    for data, bounds in byte_runs(texts):
        hashes, offsets = word_hashes(data, bounds)
        cells = (hashes % np.uint64(CELLS - 1)).astype(np.int64) + 1
        before = np.concatenate(([0], cells[:-1]))[: len(cells)]
        starts = offsets[:-1]
        before[starts[starts < offsets[1:]]] = 0
        yield first, len(bounds) - 1, np.repeat(np.arange(len(bounds) - 1), np.diff(offsets)), before * CELLS + cells
        first += len(bounds) - 1


@dataclass
class Models:
    """Counts of the wanted (row 0) and background (row 1) model; `place` is a cell's rank in `pairs`, or -1."""

    words: np.ndarray
    place: np.ndarray
    pairs: np.ndarray

    def losses(self, pair: np.ndarray, own: np.ndarray, wanted: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Both models' losses on `own` copies of each pair.

        `held` has the pair's counts in either model and `wanted` says whether
        the own copies are among the wanted ones.
        """
        before, word = pair // CELLS, pair % CELLS
        total = self.words[:, 1:].sum(axis=1)
        out = np.empty((2, len(pair)))
        for k, counted in enumerate((own * wanted, own)):
            scale = total[0] / max(1, total[k])
            single = (self.words[k, word] * scale + 1) / (total[0] + CELLS)
            chance = ((held[k] - counted) * scale + PRIOR * single) / ((self.words[k, before] - counted) * scale + PRIOR)
            out[k] = -own * np.log(chance)
        return out


def _marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id, text and whether the document is `wanted`, written once for all passes over the texts."""
    ids = wanted.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(True).alias("wanted")).distinct()
    docs = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left")
    return written(docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", F.coalesce("wanted", F.lit(False)).alias("wanted")), "domain-texts")


def _wanted(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("wanted").to_numpy(zero_copy_only=False).astype(bool)


def fitted_models(docs: DataFrame) -> Models:
    """Word counts and frequent pairs' counts over all of `docs`, and over those that are `wanted`."""

    def words(batch: pa.RecordBatch) -> np.ndarray:
        out, chosen = np.zeros((2, CELLS), np.int64), _wanted(batch)
        for first, _, row, pair in word_pairs(batch.column("text")):
            for k, own in enumerate((pair[chosen[first + row]], pair)):
                out[k] += np.bincount(own % CELLS, minlength=CELLS)
                out[k, 0] += np.count_nonzero(own < CELLS)
        return out.ravel()

    counts = summed_counts(docs, words, 2 * CELLS).reshape(2, CELLS)
    place = np.full(CELLS, -1)
    place[np.argsort(-counts[1], kind="stable")[:TOP]] = np.arange(TOP)

    def pairs(batch: pa.RecordBatch) -> np.ndarray:
        out, chosen = np.zeros((2, TOP * TOP), np.int64), _wanted(batch)
        for first, _, row, pair in word_pairs(batch.column("text")):
            before, word = place[pair // CELLS], place[pair % CELLS]
            both = (before >= 0) & (word >= 0)
            at, chosen_row = (before * TOP + word)[both], chosen[first + row[both]]
            for k, own in enumerate((at[chosen_row], at)):
                out[k] += np.bincount(own, minlength=TOP * TOP)
        return out.ravel()

    return Models(counts, place, summed_counts(docs, pairs, 2 * TOP * TOP).reshape(2, -1))


def domain_scores(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, n_words, the mean losses `wanted_loss` and `background_loss`, and their difference.

    `score` is what wanted text saves for each word. `wanted` has the doc_id of
    documents like those to look for. Texts without words have losses and score
    0. Without wanted ids, the wanted model expects all words alike.
    """
    docs = _marked(docs, wanted)
    models = fitted_models(docs)
    shards = max(SHARDS, docs.rdd.getNumPartitions())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each batch of documents a row with what is scored here, then a row of pairs for each shard."""
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            ids = batch.column("doc_id").to_numpy()
            chosen, sums, rest = _wanted(batch), np.zeros((3, len(ids))), [np.empty((3, 0), np.uint32)]
            for first, n, row, pair in word_pairs(batch.column("text")):
                sums[0, first : first + n] = np.bincount(row, minlength=n)
                both, own = np.unique((row << 32) | pair, return_counts=True)
                row, pair = (both >> 32) + first, both & 0xFFFFFFFF
                before, word = models.place[pair // CELLS], models.place[pair % CELLS]
                here = (before >= 0) & (word >= 0)
                held = models.pairs[:, (before * TOP + word)[here]]
                for k, lost in enumerate(models.losses(pair[here], own[here], chosen[row[here]], held), 1):
                    sums[k] += np.bincount(row[here], lost, len(ids))
                # The count's last bit says whether the wanted model has it too.
                rest.append(np.array([row[~here], pair[~here], own[~here] * 2 + chosen[row[~here]]], np.uint32))
            rest = np.concatenate(rest, axis=1)
            shard = (rest[1] * np.uint32(0x9E3779B1) >> np.uint32(8)) % np.uint32(shards)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            name = (task << 32) + number
            out = [(task % shards, name, ids.tobytes(), sums.tobytes(), b"")]
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                row, pair, own = rest[:, order[bounds[k] : bounds[k + 1]]]
                out.append((k, name, row.tobytes(), pair.tobytes(), own.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["shard", "batch", "rows", "pair", "own"])

    def score(shard: pd.DataFrame) -> pd.DataFrame:
        """What each document's pairs of one shard lose; all copies of a pair are here."""
        ready, rest = shard[shard["own"].str.len() == 0], shard[shard["own"].str.len() > 0]
        out = [(b, i, s, True) for b, i, s in zip(ready["batch"], ready["rows"], ready["pair"])]
        if len(rest):
            met, at = zip(*(np.unique(np.frombuffer(r, np.uint32), return_inverse=True) for r in rest["rows"]))
            ends = np.cumsum([len(m) for m in met])
            at = np.concatenate([a.astype(np.uint32) + np.uint32(e - len(m)) for a, e, m in zip(at, ends, met)])
            pairs, owns = (np.concatenate([np.frombuffer(b, np.uint32) for b in rest[c]]) for c in ("pair", "own"))
            lost = np.zeros((2, ends[-1]))
            for k in range(16):  # a part at a time, for less memory
                part = np.flatnonzero(pairs & 15 == k)
                pair, own, chosen = pairs[part].astype(np.int64), (owns[part] >> 1).astype(np.int64), owns[part] & 1
                same = np.unique(pair, return_inverse=True)[1]
                held = np.array([np.bincount(same, own * chosen)[same], np.bincount(same, own)[same]]) if len(part) else np.zeros((2, 0))
                lost += [np.bincount(at[part], x, ends[-1]) for x in models.losses(pair, own, chosen, held)]
            parts = np.split(lost.astype(np.float32), ends[:-1], axis=1)
            out += [(b, m.tobytes(), x.tobytes(), False) for b, m, x in zip(rest["batch"], met, parts)]
        return pd.DataFrame(out, columns=["batch", "rows", "sums", "ready"])

    def total(batch: pd.DataFrame) -> pd.DataFrame:
        """Losses of a batch's documents over all shards."""
        own = batch[batch["ready"]].iloc[0]
        sums = np.frombuffer(own["sums"]).reshape(3, -1).copy()
        for rows, lost in batch.loc[~batch["ready"], ["rows", "sums"]].itertuples(index=False):
            sums[1:, np.frombuffer(rows, np.uint32)] += np.frombuffer(lost, np.float32).reshape(2, -1)
        lost = sums[1:] / np.maximum(1, sums[0])
        return pd.DataFrame({"doc_id": np.frombuffer(own["rows"], np.int64), "n_words": sums[0].astype(np.int64), "wanted_loss": lost[0], "background_loss": lost[1], "score": lost[1] - lost[0]})

    dealt = docs.mapInArrow(deal, "shard long, batch long, rows binary, pair binary, own binary")
    parts = dealt.groupBy("shard").applyInPandas(score, "batch long, rows binary, sums binary, ready boolean")
    found = parts.groupBy("batch").applyInPandas(total, "doc_id long, n_words long, wanted_loss double, background_loss double, score double")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def good_documents(labels: DataFrame, use: Column | None = None) -> DataFrame:
    """The ids that `labels` calls good."""
    return labels.where((F.col("quality") > 0) & (F.lit(True) if use is None else use)).select("doc_id")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document resembles those labelled as good than all documents."""
    return domain_scores(read_table(spark, folder, "documents"), good_documents(read_table(spark, folder, "labels")))
