"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.toxicity import with_scores
from tallyspark.llm.training import fit_logistic, fold, labelled_sample, probability
from tallyspark.session import written
from tallyspark.sources.tables import read_table

MAX_ROWS = 8_000
THRESHOLD = 0.3
BLOCK = 1024
#: So many blocks of each label, 8 MB at most, make its dictionary.
MAX_BLOCKS = 8_192
DICTIONARY = 256 * 1024


def _blocks(text: bytes) -> list[bytes]:
    return [text[k : k + BLOCK] for k in range(0, len(text), BLOCK)]


@dataclass
class QualityModel:
    """Dictionaries of good and bad text, and the line that turns a size difference into log-odds."""

    good: bytes
    bad: bytes
    line: np.ndarray
    _packers: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_packers": []}

    def difference(self, text: bytes) -> float:
        """Bytes that good text's dictionary saves over bad text's, for each byte of the text.

        Blocks are packed each on its own, so all of a long text meets the dictionaries.
        """
        if not self._packers:
            for d in (self.good, self.bad):
                kind = zstandard.DICT_TYPE_FULLDICT if d[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
                words = zstandard.ZstdCompressionDict(d, dict_type=kind)
                words.precompute_compress(level=3)
                self._packers.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False, write_dict_id=False))
        good, bad = self._packers
        return sum(len(bad.compress(b)) - len(good.compress(b)) for b in _blocks(text)) / (len(text) or 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        texts = column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).fill_null(b"")
        return probability(self.line[0] + self.line[1] * np.array([self.difference(t.as_py()) for t in texts], float))


def _training_blocks(sample: DataFrame, good: bool) -> list[bytes]:
    """At most `MAX_BLOCKS` blocks of one label's texts, picked by hash from all places of the whole texts."""
    last = F.floor((F.octet_length("text") - 1) / BLOCK)
    block = lambda k: F.substring(F.col("text").cast("binary"), k * BLOCK + 1, F.lit(BLOCK))
    own = sample.where((F.col("label") > 0) == good).where(F.octet_length("text") > 0)
    blocks = own.select("doc_id", F.posexplode(F.transform(F.sequence(F.lit(0), last.cast("int")), block)).alias("k", "block"))
    picked = blocks.orderBy(F.xxhash64("doc_id", "k"), "doc_id", "k").limit(MAX_BLOCKS)
    return [bytes(r.block) for r in picked.select("block").collect()]


def _dictionary(blocks: list[bytes]) -> bytes:
    """A dictionary of the blocks; their plain bytes where there are too few to train one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY, sum(map(len, blocks)) // 4), blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-DICTIONARY:] or b" " * 8


def learned_quality(docs: DataFrame, labels: DataFrame, use: Column | None = None, max_rows: int = MAX_ROWS) -> QualityModel:
    """The model learned from `labels.quality` of at most `max_rows` documents.

    Half of them make the dictionaries, an equal number of blocks of each label;
    the other half calibrates the score. Only blocks and numbers reach the
    driver, so texts may be of any length.
    """
    sample = written(labelled_sample(docs, labels, "quality", F.lit(True) if use is None else use, max_rows), "quality-sample")
    half = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(2))
    kinds = [_training_blocks(sample.where(half == 0), good) for good in (True, False)]
    n = min(map(len, kinds))
    model = QualityModel(*(_dictionary(k[: n or None]) for k in kinds), np.zeros(2))

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            saved = [model.difference(t.as_py().encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(saved, pa.float64())], ["doc_id", "label", "saved"])

    rest = sample.where(half == 1).select(F.col("doc_id").cast("long"), F.col("label").cast("long"), "text")
    rows = rest.mapInArrow(differences, "doc_id long, label long, saved double").toPandas().sort_values("doc_id")
    model.line = fit_logistic(rows[["saved"]].to_numpy(float), (rows["label"] > 0).to_numpy(float), ridge=1e-3)
    return model


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted. A fifth of the ids is never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learned_quality(docs, read_table(spark, folder, "labels"), fold(5) != 0)
    return with_scores(docs, model, "score").select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
