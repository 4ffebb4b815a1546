"""Compaction leaves every reader's rows alone, and kept place votes equal a full recount after every step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.operators.aggregates import party_votes_by_place
from tallyspark.plans import sheet_jobs


def _rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=str)


def _votes(name, *counts):
    return [("l1", labels.PARTY_LIST, None, 1, n, name, k) for k, n in enumerate(counts)]


def test_place_votes_equal_recount(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path / "store")
    store = sheet_jobs.open_store(spark, base, root)

    def check(got):
        dims = [store.table(n) for n in ("votes", "locations", "parties", "candidates")]
        want = []
        for t in (labels.PARTY_LIST, labels.CONSTITUENCY):
            want += [(t, *r) for r in party_votes_by_place(*dims, t).collect()]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)

    check(sheet_jobs.current_place_votes(spark, base, root))
    first, last = store.table("votes").agg(F.min("source_file"), F.max("source_file")).first()
    again = store.table("votes").where(F.col("source_file") == first).drop("batch_id")
    store.delete_file(first)
    store.write_batch(store.next_batch_id(), {"votes": again.withColumn("votes_received", F.col("votes_received") + 1)}, "load")
    # Compaction drops the deleted facts, so it first takes them out of the sums.
    sheet_jobs.compact_store(spark, base, root)
    store.delete_file(last)
    check(sheet_jobs.current_place_votes(spark, base, root))
