"""Mixing, packing and URL rules against direct computations on rows built here."""

from __future__ import annotations

import itertools
import random

from tallyspark.llm import mixing, packing, url_rules


def _corpus(spark, seed=5, n=400):
    rng = random.Random(seed)
    rows = [(i, " ".join("w" * (1 + k % 3) for k in range(rng.choice([0, 1, 5, 40, 300]))), rng.choice(["a", "a", "a", "b", "é", None])) for i in range(n)]
    rows += [(1, None, "a"), (None, "x y", "b"), rows[3], rows[3], (9_000, "lone words here", "zz")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string").withColumnRenamed("source", "source")


def _targets(sizes):
    """Share 150% of all words by weight; hand the excess over twice a source on, until none is left."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= full
    return target


def test_mix_meets_targets(spark, tmp_path):
    rows, docs = _corpus(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.mix_sources(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = _targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert all(abs(r.target - want[source]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) < 4
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    again = mixing.mix_sources(spark, str(tmp_path)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_mixed_documents_keep_columns(spark):
    rows, docs = _corpus(spark)
    docs = docs.selectExpr("*", "1 as size", "2 as copy")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    total = sum(len((t or "").split()) for _, t, _ in rows)
    assert abs(words - 1.5 * total) < 5 * 300
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_bounds_pad_least():
    rng = random.Random(2)
    for _ in range(60):
        histogram = [(x, rng.randrange(1, 9)) for x in rng.sample(range(0, 40), rng.randrange(1, 9))]
        k = rng.randrange(1, 5)
        lengths = sorted(x for x, _ in histogram)

        def padding(bounds):
            return sum(n * (min(b for b in bounds if b >= x) - x) for x, n in histogram)

        best = min(padding((*c, lengths[-1])) for r in range(k) for c in itertools.combinations(lengths[:-1], r))
        bounds = packing.best_bounds(histogram, k)
        assert len(bounds) <= k and padding(bounds) == best


def test_batches_hold_every_row_within_budget(spark):
    rows, docs = _corpus(spark)
    docs = docs.selectExpr("*", "'x' as bucket")
    got = packing.token_batches(docs, packing.word_count("text"), buckets=3, budget=100).collect()
    assert len(got) == len(rows)
    batches = {}
    for r in got:
        assert r.bucket >= r.length == len((r.text or "").split())
        batches.setdefault((r.bucket, r.batch), []).append(r.slot)
    for (bucket, _), slots in batches.items():
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == 1 or len(slots) * bucket <= 100
    for bucket in {b for b, _ in batches}:
        own = sorted(k for b, k in batches if b == bucket)
        assert own == list(range(len(own)))
    assert packing.token_batches(docs.limit(0), packing.word_count("text")).count() == 0


def test_url_rules(spark):
    urls = {
        "https://A.Example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/19?x=/es/": ("example.org", "/en/19", "example.org/en/1", "block"),
        "https://example.org/en/29": ("example.org", "/en/29", "org/", "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.org#/a": ("x.org", "", None, "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://xcom/de/": ("xcom", "/de/", None, "allow"),
        "http://x.com/fr/q": ("x.com", "/fr/q", "com/fr/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate(urls)] + [(0, "https://A.Example.org/es/1"), (None, "http://x.com/de/")]
    pages = spark.createDataFrame(rows, "page_id long, url string").selectExpr("*", "'h' as host")
    rules = spark.createDataFrame(list(url_rules.RULES), "rule string, verdict string")
    got = url_rules.judge_urls(pages, rules).collect()
    want = [(i, *urls[u]) for i, u in rows]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
