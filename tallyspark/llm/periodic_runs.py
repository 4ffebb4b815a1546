"""Stretches of text that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with smallest period q, at least four times as
long as q and six words long, that no neighbouring word extends. For each q,
places on a grid 3 q apart are compared with those q further on; a run covers
one of them, and how far both agree in each direction gives its ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.common_extensions import CommonExtensions

REPEATS = 4
LEAST = 6
#: Words that are searched at once, whole documents only, and places compared at once.
_WORDS = 1 << 18
_PLACES = 1 << 20


def _grid(sizes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, periods) to compare in documents with `sizes` words from `starts` on, in blocks."""
    longest = sizes // REPEATS
    doc = np.repeat(np.arange(len(sizes)), longest)
    period = np.arange(len(doc)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = (REPEATS - 1) * period
    count = -(-(sizes[doc] - period) // step)
    total = np.cumsum(count)
    cuts = np.searchsorted(total, np.arange(0, total[-1] if len(total) else 0, _PLACES), side="right")
    for a, b in zip(cuts, [*cuts[1:], len(doc)]):
        block = slice(a, b)
        n = count[block]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[doc[block]], n) + at * np.repeat(step[block], n), np.repeat(period[block], n)


def runs(items: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in documents that follow each other in `items`, by start, then period."""
    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes))
    # After each document comes an item of its own, so that no run crosses its end.
    top = int(items.max(initial=0)) + 1
    whole = np.insert(items, np.cumsum(sizes), np.arange(top, top + len(sizes)))
    found = [(i[same], q[same]) for i, q in _grid(sizes, starts) for same in [whole[i] == whole[i + q]]]
    i, q = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in range(2))
    if not len(i):
        return i, i, i
    after = CommonExtensions(whole)(i, i + q)
    before = CommonExtensions(whole[::-1].copy())(len(whole) - i, len(whole) - i - q)
    long = after + before >= np.maximum((REPEATS - 1) * q, LEAST - q)
    start, length, period = (i - before)[long], (after + before + q)[long], q[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Multiples of a run's period cover the same stretch.
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[: len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    start, length, period = start[order], length[order], period[order]
    return start - (np.searchsorted(starts, start, side="right") - 1), length, period


def _described(words: list[list[bytes]]) -> Iterator[tuple]:
    """For each document: number of runs, the strongest run's four numbers, all runs as text, and the text without repeats."""
    flat = list(chain.from_iterable(words))
    known = {w: k for k, w in enumerate(dict.fromkeys(flat))}
    items = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    start, length, period = runs(items, sizes)
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    dropped = np.cumsum(change) > 0
    cuts = np.searchsorted(start, np.concatenate([[0], ends]))
    for k, own in enumerate(words):
        a, b, first = cuts[k], cuts[k + 1], int(ends[k] - sizes[k])
        if a == b:
            yield 0, None, None, None, None, b"", b" ".join(own)
            continue
        rows = list(zip((start[a:b] - first).tolist(), length[a:b].tolist(), period[a:b].tolist()))
        # Different quotients of numbers below 2^32 differ in their first 64 binary places.
        s, n, q = min(rows, key=lambda r: (-((r[1] << 64) // r[2]), r[0], r[2]))
        gone = dropped[first : first + len(own)].tolist()
        text = "".join(f"{x},{y},{z}\n" for x, y, z in rows)
        yield b - a, s, n, q, 1000 * n // q, text.encode(), b" ".join([w for w, d in zip(own, gone) if not d])


_COLUMNS = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long"


def _by_document(docs: DataFrame, last: list[tuple[str, pa.DataType]], close) -> DataFrame:
    names = [c.split()[0] for c in _COLUMNS.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, held, first = [], 0, 0
            for k in range(batch.num_rows):
                own = (batch.column("text")[k].as_py() or b"").split()
                words.append(own)
                held += len(own)
                if held >= _WORDS or k + 1 == batch.num_rows:
                    rows = list(zip(*((*r[:5], *close(*r[5:])) for r in _described(words))))
                    columns = [batch.column("doc_id").slice(first, len(words))]
                    columns += [pa.array(c, pa.int64()) for c in rows[:5]] + [pa.array(c, t) for c, (_, t) in zip(rows[5:], last)]
                    yield pa.RecordBatch.from_arrays(columns, names + [n for n, _ in last])
                    words, held, first = [], 0, k + 1

    types = "".join(f", {name} {'binary' if t == pa.binary() else 'string'}" for name, t in last)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text").mapInArrow(search, _COLUMNS + types)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document's `text` without the words that a run repeats, joined by single spaces, and its strongest run.

    Of every run the first period stays. Columns: doc_id, n_runs, then start
    (number of a word, from 0), length, period and exponent_milli (thousandths
    of length / period) of the run with the most repeats, of several the first
    and then the shortest period, or four nulls; and text. Null texts are
    empty, and repeated rows and null ids are kept.
    """
    close = lambda runs_text, text: (text.decode("utf-8", "replace"),)
    return _by_document(docs, [("text", pa.string())], close)


def run_digests(docs: DataFrame) -> DataFrame:
    """As `without_repeats`, with SHA-256 digests instead of the text.

    `runs_sha256` is that of a line `start,length,period` for each run, by
    start and then period; `collapsed_sha256` that of the text without repeats.
    """
    close = lambda runs_text, text: (hashlib.sha256(runs_text).hexdigest(), hashlib.sha256(text).hexdigest())
    return _by_document(docs, [("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())], close)
