"""Token ids of documents in Parquet files that can be read in part.

Each row holds a document's ids as a list column, in ascending order of
doc_id. Ids are dictionary-encoded, numbers of documents and tokens as
differences, and small row groups and pages carry their least and greatest
doc_id. So a reader of some documents skips the other pages, and one that asks
for lengths or places never touches the ids.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import new_work_folder
from tallyspark.sources.tables import read_table

#: Parquet settings: format 2 stores numbers without a dictionary as differences.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 1000,
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}

_ROWS = 256
#: A worker remembers the ids of the last one to two times so many different words, up to 150 MB.
_KNOWN = 400_000
#: A word of ASCII letters, and what follows them if that starts with another ASCII character.
_LETTERS = re.compile(rb"([A-Za-z]+)((?![A-Za-z])[\x00-\x7f].*)?", re.DOTALL)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Ids of texts as little-endian 32-bit integers.

    With `by_word` each distinct word, parted by ASCII white space, is encoded
    once and then looked up. That gives the same ids for tokenizers that drop
    white space, join nothing across it and part letters from all else. Where
    such a tokenizer only lower-cases ASCII letters, they go straight to its model.
    """

    def __init__(self, definition: str, by_word: bool):
        from tokenizers import Tokenizer

        # Spark runs one task for each core, so a task needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        probe = self.tokenizer.encode("Etaoinshrdlu", add_special_tokens=False).ids
        self.plain = by_word and probe == [t.id for t in self.tokenizer.model.tokenize("etaoinshrdlu")]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _encoded(self, texts: list[bytes]) -> Iterator[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return (_packed(e.ids) for e in found)

    def _learn(self, words: set[bytes]) -> None:
        parts = {w: m.groups() for w in words if self.plain and (m := _LETTERS.fullmatch(w))}
        rest = {after for _, after in parts.values() if after}.union(words.difference(parts))
        new = list(rest.difference(self.known))
        for k in range(0, len(new), 4096):
            self.known.update(zip(new[k : k + 4096], self._encoded(new[k : k + 4096])))
        tokenize = self.tokenizer.model.tokenize
        for word, (letters, after) in parts.items():
            letters = letters.lower()
            if letters not in self.known:
                self.known[letters] = _packed([t.id for t in tokenize(letters.decode())])
            self.known[word] = self.known[letters] + (self.known[after] if after else b"")

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return list(self._encoded(texts))
        words = [t.split() for t in texts]
        if len(self.known) > _KNOWN:
            self.known, self.older = {}, self.known
        new = set().union(*words).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((w, self.older[w]) for w in again)
        self._learn(new - again)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@functools.lru_cache(maxsize=1)
def _encoder(definition: str, by_word: bool) -> Encoder:
    """Kept by a Python worker from task to task."""
    return Encoder(definition, by_word)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None, by_word: bool = False) -> None:
    """Write the ids of each text, and `end_id` after them, to `folder`.

    Null texts are empty. Rows come in ascending order of doc_id, null ids
    first, and rows with one id by a hash of their text. Other columns are not
    written. `by_word` is for tokenizers that drop white space, see `Encoder`.
    A file of `tokenizers` is read here once and sent along, so executors need
    no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, encoder = TaskContext.get().partitionId(), 0, _encoder(definition, by_word)
        for batch in batches:
            for k in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(k, _ROWS)
                ids = [b + end for b in encoder(rows.column("text").cast(pa.large_binary()).to_pylist())]
                ends = np.cumsum([0] + [len(b) // 4 for b in ids])
                tokens = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                columns = [
                    rows.column("doc_id"),
                    pa.array([part] * len(ids), pa.int32()),
                    pa.array(first + ends[:-1]),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "first", "n_tokens", "ids"])
                first += int(ends[-1])

    order = (F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    tokens = ranges.mapInArrow(encode, "doc_id long, part int, first long, n_tokens long, ids array<int>")
    tokens.write.options(**LAYOUT).parquet(f"{folder}/tokens")
    # One row for each file: how many ids the files before it hold.
    spark = docs.sparkSession
    sizes = spark.read.parquet(f"{folder}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("part")) - F.col("n")
    sizes.select("part", before.alias("before")).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of the documents in `folder`.

    Filters on doc_id and the choice of columns reach the scan.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    tokens = spark.read.parquet(f"{folder}/tokens")
    # As many rows as there are files.
    return tokens.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and `ids_crc32`, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids and read them back: doc_id, start, n_tokens and ids_crc32.

    The default tokenizer is `word_bpe_49k.json` in the folder that
    TOKENIZER_DIR names, with id 2 after each document.
    """
    target = new_work_folder(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), target, tokenizer_file, end_id=2, by_word=True)
    return with_checksums(read_token_files(spark, target))
