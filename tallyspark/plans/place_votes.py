"""Votes per place and party that a store keeps, so that a new batch costs only its own facts.

Kept sums are by place and party number or candidate. Names are joined when
the result is read, so a candidate who only now gets a party counts there with
all earlier votes. Facts of a location that is not stored yet are kept under
its key until it is. A refresh adds the facts of later batches, takes back those
that later batches hid, and commits the sums as a batch of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import strip
from tallyspark.operators.aggregates import votes_by_party
from tallyspark.plans.store import TallyStore

ACTION = "place_votes"
_KEYS = ("election_type", "location_key", "district", "subdistrict", "party_key", "candidate_key")
_SUMS = "election_type string, location_key string, district string, subdistrict string, party_key long, candidate_key string, votes long, n_facts long"


def _summed(facts: DataFrame, sign: int = 1) -> DataFrame:
    """Facts as kept sums, their place still open."""
    sums = facts.groupBy("election_type", "location_key", "party_key", "candidate_key").agg(
        (sign * F.coalesce(F.sum("votes_received"), F.lit(0))).alias("votes"), (sign * F.count(F.lit(1))).alias("n_facts")
    )
    return sums.withColumns({c: F.lit(None).cast("string") for c in ("district", "subdistrict")}).select(*_KEYS, "votes", "n_facts")


def _placed(sums: DataFrame, locations: DataFrame) -> DataFrame:
    """Sums of stored locations under their place, without the location's key."""
    places = locations.select("lid", strip("district").alias("__d"), strip("subdistrict").alias("__s"))
    known = F.col("lid").isNotNull()
    return sums.join(places, F.col("location_key") == F.col("lid"), "left").select(
        "election_type",
        F.when(~known, F.col("location_key")).alias("location_key"),
        F.when(known, F.col("__d")).otherwise(F.col("district")).alias("district"),
        F.when(known, F.col("__s")).otherwise(F.col("subdistrict")).alias("subdistrict"),
        *("party_key", "candidate_key", "votes", "n_facts"),
    )


def _kept(store: TallyStore) -> tuple[int | None, DataFrame]:
    """(batch that wrote them, sums) of the latest refresh."""
    sums = store.report(ACTION, _SUMS)
    last = store.committed_tags().where(F.col("action") == ACTION).agg(F.max("batch_id")).first()[0]
    return last, sums.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def _taken_back(store: TallyStore, since: int) -> DataFrame | None:
    """Facts that readers saw at batch `since` and later batches hid; None if none were hidden."""
    hidden = store.rows_with_hidden("_deletes").where(F.col("table") == "votes").select(F.col("key").alias("source_file"), F.col("batch_id").alias("by"))
    later = hidden.where(F.col("by") > since)
    if later.isEmpty():
        return None
    facts = store.rows_with_hidden("votes").where(F.col("batch_id") <= since).join(later, "source_file", "left_semi")
    before = hidden.where(F.col("by") <= since).withColumnRenamed("source_file", "name")
    return facts.join(before, (F.col("source_file") == F.col("name")) & (F.col("by") > F.col("batch_id")), "left_anti")


def refresh_place_votes(store: TallyStore) -> DataFrame:
    """Bring the kept sums up to date; returns election_type, district, subdistrict, party and votes.

    The first call counts all facts. Equals `party_votes_by_place` of both
    ballot types over the store's visible rows.
    """
    since, sums = _kept(store)
    batch_id = store.next_batch_id()
    facts = store.table("votes").where(F.col("location_key").isNotNull())
    parts = [_summed(facts if since is None else facts.where(F.col("batch_id") > since))]
    if since is not None:
        gone = _taken_back(store, since)
        parts += [sums] + ([] if gone is None else [_summed(gone.where(F.col("location_key").isNotNull()), -1)])
    placed = _placed(reduce(DataFrame.unionByName, parts), store.table("locations"))
    new = placed.groupBy(*_KEYS).agg(F.sum("votes").alias("votes"), F.sum("n_facts").alias("n_facts")).where(F.col("n_facts") > 0)
    sums = store.write_report(ACTION, new, batch_id, ACTION)
    store.commit(batch_id, ACTION)
    return named_place_votes(sums, store)


def refresh_if_kept(store: TallyStore) -> None:
    """Bring the sums up to date before hidden facts are lost, if the store keeps any."""
    if _kept(store)[0] is not None:
        refresh_place_votes(store)


def named_place_votes(sums: DataFrame, store: TallyStore) -> DataFrame:
    results = []
    for t, key in ((labels.PARTY_LIST, "party_key"), (labels.CONSTITUENCY, "candidate_key")):
        own = sums.where((F.col("election_type") == t) & F.col("location_key").isNull()).select("district", "subdistrict", F.col(key).alias("key"), "votes")
        named = votes_by_party(own, store.table("parties"), store.table("candidates"), t)
        results.append(named.select(F.lit(t).alias("election_type"), "district", "subdistrict", "party", "votes"))
    return results[0].unionByName(results[1])
