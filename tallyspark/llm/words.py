"""Word counts in SQL, and vectorised word and shingle hashes of Arrow text columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII space, tab, line feed, vertical tab, form feed and carriage return part words.
WORD = r"[^\x20\x09-\x0D]+"

_CHUNKS = 64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z


def byte_runs(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts of an Arrow column in runs of about `size` bytes, at least one text each.

    Yields (bytes, bounds): text k of a run is bytes[bounds[k]:bounds[k + 1]].
    Null texts are empty. A text is never cut, so a run is as large as its
    longest text at least.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        last = min(last, n)
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): a 64-bit hash of each word, A-Z as a-z, and where each text's words start.

    A word's hash is a polynomial over its bytes modulo 2^64, read off running
    sums, so the work does not depend on the number of words.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    word = ~_SPACE[data]
    before = np.concatenate(([False], word[:-1]))
    after = np.concatenate((word[1:], [False]))
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    power = np.full(len(data), _ODD)
    power[0] = 1
    np.cumprod(power, out=power)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * power)))
    power[:] = _ODD_INVERSE
    power[0] = 1
    np.cumprod(power, out=power)
    hashes = mix((sums[ends] - sums[starts]) * power[starts] + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, bounds)


def shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text in order, the sorted distinct 64-bit hashes of its runs of `width` words.

    A text of fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    for data, bounds in byte_runs(column):
        words, offsets = word_hashes(data, bounds)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * _ODD + words[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= width:
                own = np.sort(runs[a : b - width + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    whole = whole * _ODD + w
                yield mix(whole)
            else:
                yield np.empty(0, np.uint64)


def summed_counts(df: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """Sum of `count(batch)`, arrays of `size` integers, over all rows of `df`.

    `size` is fixed and a multiple of 64, so the result is as large for any corpus.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += count(batch)
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict(
            {"chunk": pa.array(range(_CHUNKS), pa.int32()), "task": pa.array([task] * _CHUNKS, pa.int32()), "held": [p.tobytes() for p in held.reshape(_CHUNKS, -1)]}
        )

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(b, np.int64) for b in rows["held"])
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "task": [0], "held": [total.tobytes()]})

    schema = "chunk int, task int, held binary"
    # Summed in two steps, so that no task adds up more than the root of the number of tasks.
    root = math.isqrt(df.rdd.getNumPartitions()) + 1
    parts = df.mapInArrow(add_up, schema).withColumn("task", F.col("task") % root).groupBy("chunk", "task").applyInPandas(add, schema)
    total = parts.groupBy("chunk").applyInPandas(add, schema).toPandas().sort_values("chunk")
    return np.concatenate([np.frombuffer(b, np.int64) for b in total["held"]]) if len(total) else np.zeros(size, np.int64)
