"""N-gram components against a comparison of all pairs, on texts built here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallyspark.llm import families, ngram_join
from tallyspark.operators.components import connected_components


def _sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 3]) for k in range(len(words) - 2)} or ({tuple(words)} if words else set())


def _expected(rows):
    sets = {i: _sets(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                ra, rb = root(a), root(b)
                parent[max(ra, rb)] = min(ra, rb)
    return sorted((i, len(sets[i]), root(i)) for i in ids)


def _texts(seed, copies):
    """Unrelated texts, a line that many share, and copies with a few words changed."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 6)))
    line = " ".join(word() for _ in range(12))
    texts = [None, "", " \n", "one", "One", "two words", "TWO\twords", "a b c", "a\x85b c", line, "x " * 3000]
    for _ in range(40):
        texts.append(" ".join(word() for _ in range(rng.randrange(3, 120))) + rng.choice(["", "\n" + line]))
    for base in texts[-6:]:
        for _ in range(copies):
            words = base.split(" ")
            for _ in range(rng.randrange(0, 4)):
                words[rng.randrange(len(words))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "copies"), [(1, 12), (2, 60)])
def test_components_match_all_pairs(spark, monkeypatch, seed, copies):
    # Small blocks, so that large families are dealt out here too.
    monkeypatch.setattr(families, "BLOCK", 8)
    monkeypatch.setattr(families, "ANCHORS", 2)
    monkeypatch.setattr(families, "WIDE", 2)
    rows = _texts(seed, copies)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "'x' as family")
    got = sorted(map(tuple, ngram_join.ngram_components(docs).collect()))
    assert got == _expected(rows)
    kept = ngram_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, _, c in got})


def test_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "q"), (None, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_join.ngram_components(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, 1), (None, 1, None), (None, 0, None), (5, 0, 5)], key=str)
    assert ngram_join.ngram_components(docs.limit(0)).count() == 0
    assert ngram_join.without_near_copies(docs.limit(0)).count() == 0


def test_set_that_probes_and_is_met_still_probes():
    one, other = (np.arange(n, dtype=np.uint64).tobytes() for n in (10, 9))
    rows = [(1, one, 1, False), (2, other, 2, False), (1, one, 1, True)]
    for block in (rows, rows[::-1]):
        links = families._linker(80)(pd.DataFrame(block, columns=["id", "items", "component", "probe"]))
        assert links.values.tolist() == [[1, 2]]


def _shared_sentences(n):
    rng = random.Random(3)
    lines = [" ".join("".join(rng.choice("abcde") for _ in range(4)) for _ in range(12)) for _ in range(8)]
    return [(i, " ".join(rng.sample(lines, 4))) for i in range(n)]


def test_unlike_texts_of_shared_sentences_are_no_candidates(spark):
    docs = spark.createDataFrame(_shared_sentences(150), "doc_id long, text string")
    sets = ngram_join.prefix_sets(docs, ngram_join.ngram_counts(docs, 3), 3, 90)
    classes = sets.selectExpr("doc_id as id", "n", "xxhash64(prefix) as same")
    families_of = connected_components(ngram_join.candidate_links(sets, classes, 90))
    largest = max(Counter(r.component for r in families_of.collect()).values())
    assert largest == max(Counter(c for _, _, c in _expected(_shared_sentences(150))).values())


def test_ngrams_of_many_texts_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rows = _shared_sentences(100) + [(1000 + i, t) for i, t in _texts(4, 20)]
    got = sorted(map(tuple, ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()))
    assert got == _expected(rows)


def test_only_texts_that_share_ngrams_are_compared(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "_near_linker", lambda percent: lambda rows: pd.DataFrame({"a": [len(rows)], "b": [0]}))
    texts = [" ".join(f"w{i}.{k}" for k in range(100)) for i in range(50)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id long, text string")
    sets = ngram_join.prefix_sets(docs, ngram_join.ngram_counts(docs, 3), 3, 90)
    met = ngram_join.candidate_links(sets, docs.selectExpr("doc_id as id"), 90)
    assert 0 < met.agg({"a": "sum"}).first()[0] <= 2 * 11


def test_texts_stay_in_place_where_near_copies_go(spark):
    rows = [(1, "a b c d"), (1, "e f g h"), (2, "i j k"), (3, "i j k"), (None, "i j k"), (None, None)]
    kept = ngram_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 1, 2]
    # Only the texts of repeated ids are moved.
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "LeftAnti" in plan
