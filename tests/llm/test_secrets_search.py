"""Secret spans against Python's regular expressions, and top scores against all pairs."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import secrets, top_scores

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _base(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return spans


# Every credential here is made up for the test.
def _texts():
    rng = random.Random(4)
    key = lambda n, a="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "".join(rng.choice(a) for _ in range(n))
    parts = [
        "plain words", "😀é", "token=", "secret: ", "PassWord = 'hunter22'", "api_key:\"abc\"", "token=secret=abcdefgh", "secret: token: abcdef",
        "AKIAAKIA", "AKIA" + key(16).upper(), "AKIA" + key(15).upper(), key(24, "0123456789abcdef"), key(23, "0123456789abcdef"),
        key(40, "0123456789abcdef") + "g", "deadbeef" * 3, "\n", " ", "toKen=ſecret", "apikey==x=yz.zz-",
    ]
    texts = [rng.choice(["", " ", ","]).join(rng.choice(parts) for _ in range(rng.randrange(0, 12))) for _ in range(200)]
    return [None, "", *texts, "word " * 40_000 + "token=abcdef1"], key


def test_base_spans(spark, tmp_path):
    texts, _ = _texts()
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "token=abcdefg", None)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string").write.parquet(f"{tmp_path}/documents.parquet")
    got = secrets.scan_documents(spark, str(tmp_path)).collect()
    want = []
    for i, t, _ in rows:
        spans = sorted(_base(t or ""))
        kinds = [k for _, k, _ in spans]
        joined = ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        want.append((i, *(kinds.count(k) for k in range(3)), hashlib.sha256(joined.encode()).hexdigest()))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)


def test_random_strings_found_and_redacted(spark):
    _, key = _texts()
    keys = [key(n) for n in range(24, 64) for _ in range(3)]
    # Long words and names in one case or camel case are no keys.
    names = [f"getNextValueOfTheItemNumber{n}InTheList" for n in range(100)] + [f"article-about-the-season-{n}-of-the-show" for n in range(100)]
    docs = spark.createDataFrame([(i, f"é see {w} here") for i, w in enumerate(keys + names)], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.find_secrets(docs).collect()}
    assert sum(bool(found[i]) for i in range(len(keys))) >= 0.9 * len(keys)
    assert sum(bool(found[i]) for i in range(len(keys), len(found))) <= 10
    texts = {r.doc_id: r.text for r in secrets.redacted(docs).collect()}
    for i, w in enumerate(keys + names):
        assert texts[i] == (f"é see {secrets.MARK} here" if found[i] else f"é see {w} here")
    assert secrets.redacted(docs.limit(0)).count() == 0


def test_key_that_is_also_part_of_a_path(spark):
    _, key = _texts()
    keys = [key(40) for _ in range(60)]  # made up for the test
    path = "/assets/build/logs/of/the/newest/release/and/all/the/others/before/it/in/this/folder/"
    docs = spark.createDataFrame([(i, f"é {path}{w} 😀 {w} end") for i, w in enumerate(keys)], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secrets.find_secrets(docs).collect()}
    bare = [(len(path) + 45, len(path) + 85)]
    assert sum(found[i] == bare for i in range(len(keys))) >= 0.8 * len(keys)


def test_keys_are_found_among_many_names(spark):
    _, key = _texts()
    rng = random.Random(5)
    keys = [key(40) for _ in range(200)]  # made up for the test
    words = "assets build season article about value number release folder other image cache user index static module".split()
    name = lambda k: rng.choice("/-_").join(rng.choice(words) for _ in range(6)) + f"-{k}"
    camel = lambda k: "".join(w.title() for w in rng.choices(words, k=6)) + str(k)
    names = [make(k) for k in range(2000) for make in (name, camel)]
    docs = spark.createDataFrame([(i, f"see {w} here") for i, w in enumerate(keys + names)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.spans}
    assert sum(i in found for i in range(len(keys))) >= 0.9 * len(keys)
    assert sum(i >= len(keys) for i in found) <= 0.01 * len(names)
    # Strings that look random only by half do not raise the level at which keys are missed.
    halves = [key(20) + "".join(rng.choices(words, k=4))[:20] for _ in range(4000)]
    docs = spark.createDataFrame([(i, f"see {w} here") for i, w in enumerate(keys + halves)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.spans}
    assert sum(i in found for i in range(len(keys))) >= 0.9 * len(keys)


@pytest.mark.parametrize("n", [0, 5, 700])
def test_top_scores(spark, n):
    rng = random.Random(n)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(n)]
    rows += [(1000 + i, [0.5] * 6) for i in range(30 if n > 5 else 0)]
    odd = [(2000, None), (2100, [None] * 6), (2200, [float("nan")] + [0.0] * 5), (2300, [float("inf")] + [1.0] * 5), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    got = top_scores.top_scores(top_scores.whole_vectors(df), F.col("vec_id") % 20 == 0, k=10).collect()
    ints = {r.vec_id: r.ints for r in top_scores.whole_vectors(df).collect()}
    assert len(ints) == len(rows)
    want = []
    for q in ints:
        if q % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(ints[q], ints[v])), v) for v in ints if v != q)[:10]
            want += [(q, k, v, -s) for k, (s, v) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_many_secrets_in_one_text(spark):
    # Made-up credentials for the test.
    piece = "ключ password='hunter2%04d' aKIA AKIA" + "Z9" * 9 + " " + "0a" * 13 + "\n"
    text = "".join(piece % k if "%" in piece else piece for k in range(4000))
    spans = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    sure = [s for s in spans if s.kind < 4]
    assert len(sure) == 3 * 4000 and all(text[s.start : s.end] == s.found for s in sure)
    assert sure == sorted(sure, key=lambda s: s.start)
