"""The whole corpus pipeline on small documents, odd ones among them."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, toxic_score string, spans int"


# All texts, insults and credentials here are made up for the test.
def _text(rng, insults=0):
    words = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re") for b in ("lan", "der", "sim", "pol", "kat", "nor")]
    insult = ["grobschnauz", "flunkwit", "zorgbrain"]
    own = [rng.choice(words) for _ in range(60)]
    for at in rng.sample(range(60), insults):
        own[at] = rng.choice(insult)
    return " ".join(own)


def _run(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    texts = {k: _text(rng, 15 * (k % 2)) for k in range(120)}
    texts |= {200: texts[0], 201: texts[2] + " end", 202: None, 203: "", 204: "password=hunter2222 " + _text(rng), 205: _text(rng, 15)}
    rows = [(k, t, None, "web", None, f"s{k}", k) for k, t in texts.items()] + [(None, _text(rng), None, None, None, None, None)]
    packed = _run(spark, tmp_path, rows, [(k, 1, k % 2) for k in range(120)])
    assert packed.columns[: len(DOCS.split(", "))] == [c.split()[0] for c in DOCS.split(", ")]
    found = packed.collect()
    ids = {r.doc_id for r in found}
    assert not any(k is not None and k < 200 and k % 2 for k in ids) and 205 not in ids
    assert len(ids & {0, 200}) == 1 and len(ids & {2, 201}) == 1
    assert {k for k in range(4, 120, 2)} | {204} <= ids
    for r in found:
        assert r.doc_id is None or (r.toxic_score, r.spans) == (f"s{r.doc_id}", r.doc_id)
        assert "hunter2222" not in (r.text or "")
        assert r.length == len((r.text or "").split()) <= r.bucket


def test_empty_tables(spark, tmp_path):
    assert _run(spark, tmp_path, [], []).count() == 0
