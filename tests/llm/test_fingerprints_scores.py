"""Fingerprints, domain scores and the classifiers against direct computations on texts built here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import domain_scores, fingerprints, quality, toxicity


def _texts(n=120):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdeé😀") for _ in range(rng.randrange(1, 6)))
    texts = [" ".join(word() for _ in range(rng.choice([1, 4, 60, 300]))) for _ in range(n)]
    return [None, "", *texts, texts[7], "word " * 30_000]


def _shingles(text):
    words = text.encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("partitions", [1, 7])
def test_edits_and_likeness(spark, partitions):
    texts = _texts()
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions).selectExpr("*", "'x' as place", "1 as n_chars")
    got = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, reverse=True)
    for (i, text), (after, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = _shingles(text), _shingles(edited)
        assert abs(got[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)) < 0.25
        assert (got[i].near_next == 1) == (got[i].fingerprint == got[after].fingerprint)
    assert got[3 * 9].fingerprint == got[3 * (len(texts) - 2)].fingerprint


def test_edits_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "x y z"), (None, None)], "doc_id long, text string")
    got = fingerprints.edit_likeness(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "None", "None"]
    assert fingerprints.edit_likeness(docs.limit(1)).first().near_next == 1
    assert fingerprints.edit_likeness(docs.limit(0)).count() == 0


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [t for t in _texts(40)]
    for base in [t for t in texts if t and 60 < len(t.split()) < 1000][:6]:
        for _ in range(5):
            words = base.split(" ")
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(len(words))] = "new"
            texts.append(" ".join(words))
    sets = [_shingles(t or "") for t in texts]
    parts = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and parts[a] != parts[b]:
                low, high = sorted((parts[a], parts[b]))
                parts = [low if x == high else x for x in parts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, fingerprints.near_copies(docs).collect())) == list(enumerate(parts))
    assert fingerprints.near_copies(docs.limit(0)).count() == 0


def test_documents_are_given_with_their_near_copies(spark, tmp_path):
    long = " ".join(f"w{k}" for k in range(200))
    rows = [(1, long), (2, "a b c"), (3, "d e f"), (9, long + " more"), (9, long + " more"), (None, long)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprints.fingerprint_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got if r.doc_id) == [("1", 1), ("2", 2), ("3", 3), ("9", 1), ("9", 1)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_domain_scores_match_direct_counts(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "TOP", 16)
    rows = list(enumerate(_texts(60)))
    wanted = {i for i, _ in rows if i % 4 == 1}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).selectExpr("*", "'x' as shard")
    got = {r.doc_id: r for r in domain_scores.domain_scores(docs, docs.where(F.col("doc_id") % 4 == 1)).collect()}
    assert len(got) == len(rows)

    pairs = {i: Counter(p for *_, at in domain_scores.word_pairs(pa.array([t])) for p in at.tolist()) for i, t in rows}
    models = []
    for learned in (wanted, set(pairs)):
        seen = sum((pairs[i] for i in learned), Counter())
        words = Counter()
        for p, n in seen.items():
            words[p % domain_scores.CELLS] += n
            if p < domain_scores.CELLS:
                words[0] += n
        models.append((learned, seen, words, sum(seen.values())))
    total = models[0][3]
    for i, own in pairs.items():
        n = sum(own.values())
        losses = []
        for learned, seen, words, size in models:
            lost = 0.0
            for p, k in own.items():
                before, word = divmod(p, domain_scores.CELLS)
                mine = k if i in learned else 0
                single = (words[word] * total / size + 1) / (total + domain_scores.CELLS)
                lost -= k * math.log(((seen[p] - mine) * total / size + domain_scores.PRIOR * single) / ((words[before] - mine) * total / size + domain_scores.PRIOR))
            losses.append(lost / n if n else 0)
        assert got[i].n_words == n
        assert (got[i].wanted_loss, got[i].background_loss) == pytest.approx(tuple(losses), rel=1e-4)


def test_domain_scores_learn_from_all_wanted_documents(spark):
    docs = spark.range(25_000).selectExpr("id as doc_id", "concat('w', id % 7, ' v', id % 11, ' x', id % 3) as text")
    found = domain_scores.domain_scores(docs, docs)
    # If every document is wanted, both models are the same.
    assert found.where("abs(score) > 1e-6").count() == 0
    assert found.count() == 25_000


def test_domain_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "x y z"), (None, None), (2, "")], "doc_id long, text string")
    got = domain_scores.domain_scores(docs, docs.limit(0)).collect()
    assert sorted((str(r.doc_id), r.n_words) for r in got) == [("1", 2), ("1", 2), ("2", 0), ("None", 0), ("None", 3)]
    assert all(r.score == 0 for r in got if not r.n_words)
    assert domain_scores.domain_scores(docs.limit(0), docs.limit(0)).count() == 0


def _labelled(spark, n=600):
    """Texts of two kinds of made-up words; the label says which kind a tenth of the words is."""
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    kinds = [[word("abcdefgh") for _ in range(40)], [word("stuvwxyz") for _ in range(40)]]
    common = [word("ijklmnop") for _ in range(300)]
    rows = [(i, " ".join(rng.choice(kinds[i % 2] if rng.random() < 0.3 else common) for _ in range(80)), i % 2) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.mark.parametrize(("learn", "label"), [(toxicity.learned_toxicity, "toxic"), (quality.learned_quality, "quality")])
def test_classifiers_on_held_out_texts(spark, learn, label):
    rows = _labelled(spark)
    docs, labels = rows.drop("label"), rows.select("doc_id", F.col("label").alias(label))
    model = learn(docs, labels, F.col("doc_id") < 400)
    held_out = toxicity.with_scores(rows.where("doc_id >= 400"), model, "score").collect()
    assert sum((r.score > 0.5) == (r.label == 1) for r in held_out) >= 0.9 * len(held_out)
    odd = spark.createDataFrame([(1, None, 5.0), (2, "", 5.0), (None, "x " * 50_000, None)], "doc_id long, text string, score double")
    assert all(0 <= r.score <= 1 for r in toxicity.with_scores(odd, model, "score").collect())
    assert toxicity.with_scores(odd.limit(0), model, "score").count() == 0
    unlearned = learn(docs.limit(0), labels.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.with_scores(odd, unlearned, "score").collect())


def test_long_clean_texts_are_not_toxic(spark):
    rows = _labelled(spark)
    model = toxicity.learned_toxicity(rows.drop("label"), rows.select("doc_id", F.col("label").alias("toxic")))
    clean, toxic = ([r.text for r in rows.where(F.col("label") == k).collect()] for k in (0, 1))
    rng = random.Random(8)
    # Made-up words of many letters, so that nearly every n-gram hash occurs.
    noise = " ".join("".join(rng.choice("ijklmnopqr0123456789") for _ in range(7)) for _ in range(200_000))
    long = [" ".join(rng.choices(clean, k=2500)), " ".join(rng.choices(toxic, k=2500)), " ".join(rng.choices(clean, k=1000)) + noise]
    assert min(map(len, long)) > 1_000_000
    scores = model.scores(pa.array(long))
    assert scores[0] < 0.3 and scores[1] > 0.7 and scores[2] < 0.5
