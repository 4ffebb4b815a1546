"""MinHash fingerprints of documents, and near copies found by bands of them.

A text's word shingles go through many universal hash functions, each of which
keeps its least value. Two texts agree on a value as often as their shingle
sets overlap. A fingerprint holds the last byte of each value, as hexadecimal
text. Near copies share a band of whole values; their sets are then compared.
Texts of equal sets are one class, and only classes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.families import verified_components
from tallyspark.llm.words import mix, shingles
from tallyspark.operators.components import connected_components
from tallyspark.session import written
from tallyspark.sources.tables import read_table

WIDTH = 5
PERCENT = 80
HASHES = 128
#: At 80% overlap, one near copy in 20,000 shares none of 25 bands of 5 values.
BANDS = 25

_DRAW = np.random.default_rng(1)
_FACTORS = _DRAW.integers(1 << 63, size=(HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(1 << 63, size=(HASHES, 1), dtype=np.uint64)
_RUN = 512


def min_hashes(items: np.ndarray) -> np.ndarray:
    """Least value of each hash function over the 64-bit items; all bits set for no items."""
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for k in range(0, len(items), _RUN):
        values = _FACTORS * items[k : k + _RUN]
        values += _SHIFTS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _last_bytes(least: list[np.ndarray]) -> np.ndarray:
    """A row of `HASHES` bytes for each text. The high bits of a least value are near 0 for any text, so it is mixed first."""
    return (mix(np.array(least, np.uint64).reshape(-1, HASHES)) & np.uint64(255)).astype(np.uint8)


def _bands(least: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of least values, told apart by its place."""
    values = mix(least[: HASHES // BANDS * BANDS].reshape(BANDS, -1) + np.arange(BANDS, dtype=np.uint64)[:, None])
    bands = values[:, 0]
    for k in range(1, values.shape[1]):
        bands = mix(bands * np.uint64(31) + values[:, k])
    return bands.view(np.int64)


_SIGNATURE = "n_shingles long, one long, two long, bands array<long>"


def _signatures(sets: list[np.ndarray], least: list[np.ndarray]) -> dict[str, pa.Array]:
    """Of each shingle set its size, a 128-bit digest and the bands; sets without shingles have no bands."""
    total = lambda values: int(values.sum(dtype=np.uint64).view(np.int64))
    return {
        "n_shingles": pa.array([len(own) for own in sets], pa.int64()),
        "one": pa.array([total(own) for own in sets], pa.int64()),
        "two": pa.array([total(mix(own)) for own in sets], pa.int64()),
        "bands": pa.array([_bands(x) if len(own) else [] for own, x in zip(sets, least)], pa.list_(pa.int64())),
    }


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated overlap of the texts' shingle sets, 0 to 1, less what single bytes agree by chance."""
    return np.maximum(0, ((a == b).mean(axis=1) * 256 - 1) / 255)


def _compared(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Results of all `texts` but the last, each with the one after it as its next."""
    edited = [t[: len(t) - len(t) // 2] + after[: len(t) // 2] for t, after in zip(texts, texts[1:])]
    sets = list(shingles(pa.array(texts, pa.large_string()), WIDTH))
    least = [min_hashes(own) for own in sets]
    own, other = _last_bytes(least), _last_bytes([min_hashes(x) for x in shingles(pa.array(edited, pa.large_string()), WIDTH)])
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array(ids[: len(edited)], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).digest() for t in edited], pa.binary()),
            "fingerprint": pa.array([x.tobytes() for x in own[:-1]], pa.binary()),
            "edited_fingerprint": pa.array([x.tobytes() for x in other], pa.binary()),
            "near_edited": pa.array(likeness(own[:-1], other), pa.float64()),
            "near_next": pa.array(likeness(own[:-1], own[1:]), pa.float64()),
        }
        | _signatures(sets[:-1], least[:-1])
    )


_RESULT = "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor().compress
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        yield batch.set_column(2, "text", pa.array([pack(t.as_py()) for t in texts], pa.binary()))


def signed_edits(docs: DataFrame) -> DataFrame:
    """The columns of `edit_likeness`, and each text's signature for `linked_copies`."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Results within a range of ids; its first and last text are passed on for the neighbouring ranges."""
        place, ids, texts, first = TaskContext.get().partitionId(), [], [], None
        unpack = zstandard.ZstdDecompressor().decompress
        passed = lambda rows, *ends: pa.RecordBatch.from_arrays([*rows.columns, *ends], [*rows.schema.names, "place", "first", "last"])
        for batch in batches:
            for k in range(0, batch.num_rows, _RUN):
                part = batch.slice(k, _RUN)
                ids, texts = ids[-1:] + part.column("doc_id").to_pylist(), texts[-1:] + [unpack(t.as_py()).decode() for t in part.column("text")]
                first = texts[0] if first is None else first
                rows = _compared(ids, texts)
                n = rows.num_rows
                yield passed(rows, pa.nulls(n, pa.int32()), pa.nulls(n, pa.string()), pa.nulls(n, pa.string()))
        if texts:
            none = pa.RecordBatch.from_arrays([pa.array(ids[-1:], pa.int64()), *[pa.nulls(1, f.type) for f in list(rows.schema)[1:]]], rows.schema.names)
            yield passed(none, pa.array([place], pa.int32()), pa.array([first]), pa.array(texts[-1:]))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _compared([row["doc_id"]], [row["last"], row["after"]])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Whole texts move once, so they are compressed for the way.
    packed = rows.select("doc_id", F.xxhash64("text").alias("tie"), "text").mapInArrow(_compressed, "doc_id long, tie long, text binary")
    order = (F.col("doc_id").desc_nulls_last(), F.col("tie"))
    ranges = packed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = written(ranges.mapInArrow(compare, f"{_RESULT}, {_SIGNATURE}, place int, first string, last string"), "fingerprints")
    # One row for each range: the place of the next range is found first, then its text.
    ends = found.where(F.col("place").isNotNull())
    every = Window.partitionBy(F.lit(0)).orderBy("place")
    after = ends.select("place", F.lead("place").over(every).alias("next"), F.min("place").over(every).alias("start"))
    after = after.select("place", F.coalesce("next", "start").alias("next"))
    texts = ends.select(F.col("place").alias("next"), F.col("first").alias("after"))
    last = ends.select("place", "doc_id", "last").join(after, "place").join(texts, "next").select("doc_id", "last", "after")
    closed = written(last.mapInArrow(close, f"{_RESULT}, {_SIGNATURE}"), "fingerprints-between")
    return found.where(F.col("place").isNull()).drop("place", "first", "last").unionByName(closed)


def _readable(found: DataFrame) -> DataFrame:
    return found.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint of each document and of an edit of it, and how alike they are.

    The edit ends in the start of the next document, by descending doc_id:
    half of the text is replaced, or as much as the next one has. The first
    document follows the last. Null texts are empty and null ids come last;
    rows with one id follow each other by a hash of the text. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next.
    """
    return _readable(signed_edits(docs).drop("n_shingles", "one", "two", "bands"))


def _band_links(classes: DataFrame) -> DataFrame:
    """Links `a`, `b` that hold together all classes (`id`, `bands`) with a band in common.

    Bands are sorted over all partitions, and within one each run of a band
    links to its first id. A band of very many ids just spans several
    partitions, whose runs are then linked by one id each.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = ends = None  # band and first id of the run that is open
        for batch in batches:
            band, own = (np.concatenate(([x], batch.column(c).to_numpy())) for c, x in zip(("band", "id"), at or (0, 0)))
            new = np.concatenate(([not at], band[1:] != band[:-1]))
            new[1] |= not at
            first = own[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            ends = ends or (int(band[1]), int(first[1]))
            at = (int(band[-1]), int(first[-1]))
            old = np.flatnonzero(~new[1:]) + 1
            yield pa.RecordBatch.from_arrays([pa.array(first[old]), pa.array(own[old]), pa.nulls(len(old), pa.int64())], ["a", "b", "band"])
        if at:
            bands, ids = zip(*{ends, at})
            yield pa.RecordBatch.from_arrays([pa.nulls(len(ids), pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.int64())], ["a", "b", "band"])

    keyed = classes.select(F.explode("bands").alias("band"), "id")
    found = written(keyed.repartitionByRange("band", "id").sortWithinPartitions("band", "id").mapInArrow(link, "a long, b long, band long"), "fingerprint-links")
    ends = found.where(F.col("band").isNotNull())
    across = ends.join(ends.groupBy("band").agg(F.min("b").alias("least")), "band").select(F.col("least").alias("a"), "b")
    return found.where(F.col("band").isNull()).select("a", "b").unionByName(across)


def linked_copies(docs: DataFrame, signed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`id` and `component` of all documents with near copies; `signed` has the signatures of `docs`."""
    named = signed.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    key = ["n_shingles", "one", "two"]
    classes = named.groupBy(*key).agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"))
    near = verified_components(docs, _band_links(classes), WIDTH, percent)
    same = named.groupBy(*key).agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    copies = named.select(*key, F.col("doc_id").alias("b")).join(same, key).select("a", "b")
    return connected_components(copies.unionByName(near.select(F.col("component").alias("a"), F.col("id").alias("b"))))


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """`doc_id` and `component_id`, the smallest id that near copies lead to, the own one at least.

    Texts that share a band are candidates, and those whose shingle sets
    overlap by `percent` are near copies. Texts without words have none. Rows
    with one doc_id are one document; those without are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, _RUN):
                part = batch.slice(k, _RUN)
                sets = list(shingles(part.column("text"), WIDTH))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id")} | _signatures(sets, [min_hashes(own) for own in sets]))

    signed = written(docs.mapInArrow(sign, f"doc_id long, {_SIGNATURE}"), "fingerprint-bands")
    linked = linked_copies(docs, signed, percent).withColumnRenamed("id", "doc_id")
    return docs.select("doc_id").distinct().join(linked, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component_id"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edit, and the `component_id` of its near copies; null without an id."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    signed = signed_edits(docs)
    linked = linked_copies(docs, signed).withColumnRenamed("id", "doc_id")
    found = _readable(signed.drop("n_shingles", "one", "two", "bands")).join(linked, "doc_id", "left")
    return found.withColumn("component_id", F.coalesce("component", "doc_id")).drop("component")
