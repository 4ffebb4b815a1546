"""From raw documents to packed training batches: the stages of the corpus pipeline.

Toxic documents go, one document of each group of near copies stays, secrets
are masked, sources are mixed to their target weights, and what is left is
packed into batches of similar length. Each stage's result is written as
Parquet and is the next one's input, so a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import mixing, ngram_join, packing, secrets, toxicity
from tallyspark.session import written
from tallyspark.sources.tables import read_table

#: Near copies share 80% of their five-word n-grams.
WIDTH, PERCENT = 5, 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, does not call toxic."""
    model = toxicity.learned_toxicity(docs, read_table(spark, sf_dir, "labels"))
    # Longer than any column's name, so none is replaced.
    score = "score_" + max(docs.columns, key=len)
    return toxicity.with_scores(docs, model, score).where(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.without_near_copies(docs, WIDTH, PERCENT)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked."""
    return secrets.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixing.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its length bucket, batch and slot."""
    return packing.token_batches(docs, packing.word_count("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus made from the `documents` table of `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus")
    return docs
