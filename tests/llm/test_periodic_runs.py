"""Common extensions and runs against plain comparisons of all places."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from tallyspark.llm import periodic_runs
from tallyspark.llm.common_extensions import CommonExtensions


@pytest.mark.parametrize("letters, size", [(1, 1), (1, 40), (2, 7), (2, 90), (3, 200), (50, 100)])
def test_common_extensions(letters, size):
    items = np.random.default_rng(size).integers(letters, size=size)
    i, j = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
    i, j = i[i != j], j[i != j]

    def agree(a, b):
        n = 0
        while max(a, b) + n < size and items[a + n] == items[b + n]:
            n += 1
        return n

    assert CommonExtensions(items)(i, j).tolist() == [agree(a, b) for a, b in zip(i.tolist(), j.tolist())]


def _all_runs(words):
    """Every maximal stretch, by trying all periods, and of equal stretches the smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def _expected(text):
    words = (text or "").encode().split()
    rows = _all_runs(words)
    gone = {k for s, n, q in rows for k in range(s + q, s + n)}
    best = min(rows, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
    strongest = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
    return (len(rows), *strongest, hashlib.sha256("".join("%d,%d,%d\n" % r for r in rows).encode()).hexdigest(), hashlib.sha256(kept).hexdigest()), kept.decode()


def _texts():
    rng = random.Random(2)
    yield from (None, "", " \n", "a", "a " * 5, "a " * 6, "a\tA\x0ba a\x0ca a a a", "ก ข " * 9, "x y " * 500 + "z", "a\x1ca a " * 7)
    for _ in range(400):
        words = [rng.choice("abcdé"[: rng.randrange(1, 6)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = words[at : at + rng.randrange(1, 9)] * rng.randrange(3, 7)
        yield rng.choice([" ", "  ", "\r\n"]).join(words)


def test_runs_equal_plain_search(spark, monkeypatch):
    texts = list(_texts())
    rows = [(k, t, 0) for k, t in enumerate(texts)] + [(None, "b " * 8, 1), (3, "b " * 8, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs int").repartition(3)
    want = sorted(((k, *_expected(t)[0]) for k, t, _ in rows), key=str)
    assert sorted(map(tuple, periodic_runs.run_digests(docs).collect()), key=str) == want
    kept = sorted(((r.doc_id, r.text) for r in periodic_runs.without_repeats(docs).collect()), key=str)
    assert kept == sorted(((k, _expected(t)[1]) for k, t, _ in rows), key=str)


def test_small_blocks_find_the_same(monkeypatch):
    texts = [(t or "").encode().split() for t in _texts()][10:150]
    want = list(periodic_runs._described(texts))
    monkeypatch.setattr(periodic_runs, "_PLACES", 50)
    assert list(periodic_runs._described(texts)) == want


def test_empty_table(spark):
    assert periodic_runs.run_digests(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_text(spark):
    docs = spark.createDataFrame([(1, "x y " * 100_000 + "z")], "doc_id long, text string")
    row = periodic_runs.without_repeats(docs).first()
    assert tuple(row) == (1, 1, 0, 200_000, 2, 100_000_000, "x y z")
