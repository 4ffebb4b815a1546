"""Token files against whole-text encoding, and what their layout lets a reader skip."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import token_files

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizers")


def _texts():
    rng = random.Random(5)
    parts = ["It's", "don't", "'s", "ÀÉ", "é", "́x", "ΟΔΟΣ", "ΣΑΣ", "İstanbul", "ß", "ไทย", "中文字", "😀👍🏽", "a b", "a b", "\u0085", "\x1c", "12,5%", "<|endoftext|>", "x<|startoftext|>y", "</w>", "\x00", "ab" * 300]
    gaps = [" ", "  ", "\n", "\t\r\n", "\x0b", "\x0c", ""]
    return [None, "", " ", "\n\n", *("".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(1, 30))) for _ in range(300)), "long text, " * 50_000]


def test_ids_equal_those_of_whole_texts(spark, tmp_path):
    texts = _texts()
    rows = [(i * 7 % len(texts), t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2), (3, "same id", 3)]
    spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = token_files.encode_documents(spark, str(tmp_path)).collect()
    tokenizer = Tokenizer.from_file(FILE)
    want, lengths = [], {}
    for i, t, _ in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        want.append((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    ids = [r.doc_id for r in sorted(got, key=lambda r: r.start)]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])


def test_whole_text_tokenizer_round_trip(spark, tmp_path):
    texts = [t for t in _texts() if t and "\x00" not in t][:50] + [" spaces  count "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = FILE.replace("word_bpe_49k", "byte_bpe_50k")
    token_files.write_token_files(docs, f"{tmp_path}/t", path)
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: r.ids for r in token_files.read_token_files(spark, f"{tmp_path}/t").collect()}
    assert found == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(texts)}


def test_layout_allows_partial_reads(spark, tmp_path):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), F.col("id")).alias("text"))
    token_files.write_token_files(docs.coalesce(1), f"{tmp_path}/t", FILE, 2, True)
    tokens = token_files.read_token_files(spark, f"{tmp_path}/t")
    some = tokens.where("doc_id between 100 and 102").select("doc_id", "start", "n_tokens")
    plan = some._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(doc_id,100)" in plan and "ids" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert [r.doc_id for r in some.orderBy("doc_id").collect()] == [100, 101, 102]
    for file in glob.glob(f"{tmp_path}/t/tokens/*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(k).path_in_schema: group.column(k) for k in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings
        assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
        assert columns["doc_id"].has_column_index and columns["ids.list.element"].has_offset_index


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_files.encode_documents(spark, str(tmp_path)).collect() == []
