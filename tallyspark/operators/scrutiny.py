"""Checks of election results: votes split between ballots, odd last digits, recounts, doubtful outcomes and lead changes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.operators.audits import leading_candidates

AREA = ("year", "province", "area")


def _sums(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.sum(F.greatest("votes_received", F.lit(0))).alias("n"))


def _fitted(seed: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """`seed` with rows and columns scaled in turn until they add up to `rows` and `columns`."""
    flow = seed * (rows / seed.sum(axis=1))[:, None]
    for _ in range(100_000):
        flow *= columns / flow.sum(axis=0)
        off = rows / flow.sum(axis=1)
        flow *= off[:, None]
        if np.abs(off - 1).max() < 1e-9:
            break
    return flow


def split_ticket_flows(votes: DataFrame, locations: DataFrame, parties: DataFrame, candidates: DataFrame) -> DataFrame:
    """How many voters of each party list probably chose each candidate, per constituency.

    A location's party votes are first shared out as its candidates share their
    votes. One more voter for every pair keeps all flows positive; the table is
    then scaled until each party's flows add up to its votes and each
    candidate's to the votes in proportion. Contestants without votes have no flows.
    """
    places = locations.select("lid", *AREA)
    of_type = lambda t, key: votes.where((F.col("election_type") == t) & F.col(key).isNotNull())
    lists = _sums(of_type(labels.PARTY_LIST, "party_key"), "location_key", "party_key").withColumnRenamed("n", "list_votes")
    people = _sums(of_type(labels.CONSTITUENCY, "candidate_key"), "location_key", "candidate_key").where(F.col("n") > 0)
    here = lambda df: df.join(places, F.col("location_key") == F.col("lid"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("location_key"))
    shared = here(lists.where(F.col("list_votes") > 0).join(people.withColumn("share", share), "location_key"))
    met = shared.groupBy(*AREA, "party_key", "candidate_key").agg(F.sum(F.col("list_votes") * F.col("share")).alias("met"))
    # Totals come as pairs without the other side, so that contestants who never met are in the table too.
    none = lambda kind: F.lit(None).cast(kind)
    of_party = here(lists).groupBy(*AREA, "party_key").agg(F.sum("list_votes").cast("double").alias("met"))
    of_person = here(people).groupBy(*AREA, "candidate_key").agg(F.sum("n").cast("double").alias("met"))
    columns = (*AREA, "party_key", "candidate_key", "met")
    rows = met.select(*columns).unionByName(of_party.withColumn("candidate_key", none("string"))).unionByName(of_person.withColumn("party_key", none("long")))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        """One constituency: as many rows as it has pairs of a party and a candidate."""
        party, person = frame["party_key"].isna(), frame["candidate_key"].isna()
        lists = frame[person & (frame["met"] > 0)].sort_values("party_key")
        people = frame[party & (frame["met"] > 0)].sort_values("candidate_key")
        pids, cids = lists["party_key"].astype("int64").tolist(), people["candidate_key"].tolist()
        if not pids or not cids:
            return frame.iloc[:0].rename(columns={"met": "flow"})
        seed = np.ones((len(pids), len(cids)))
        row, column = {p: k for k, p in enumerate(pids)}, {c: k for k, c in enumerate(cids)}
        for r in frame[~party & ~person].itertuples():
            seed[row[int(r.party_key)], column[r.candidate_key]] += r.met
        wanted, chosen = lists["met"].to_numpy(), people["met"].to_numpy()
        flow = _fitted(seed, wanted, chosen * (wanted.sum() / chosen.sum()))
        place = {c: frame[c].iloc[0] for c in AREA}
        return pd.DataFrame({"party_key": np.repeat(pids, len(cids)), "candidate_key": cids * len(pids), "flow": flow.ravel()}).assign(**place)

    schema = "year string, province string, area string, party_key long, candidate_key string, flow double"
    flows = rows.groupBy(*AREA).applyInPandas(fit, schema)
    named = flows.join(parties.select(F.col("pid").alias("party_key"), F.col("name").alias("party")), "party_key", "left")
    named = named.join(candidates.select(F.col("cid").alias("candidate_key"), F.col("name").alias("candidate")), "candidate_key", "left")
    return named.select(*AREA, F.col("party_key").alias("pid"), "party", F.col("candidate_key").alias("cid"), "candidate", "flow")


def digit_pattern_tests(votes: DataFrame, locations: DataFrame, smallest: int = 100, false_share: float = 0.05) -> DataFrame:
    """Constituencies and ballot types with at least 50 counts from `smallest` on, and whether their last digits are uneven.

    A chi-square test gives `p_value`. Of the groups marked `suspicious` at most
    `false_share` are expected to be marked by chance.
    """
    digit = F.col("votes_received") % 10
    groups = (
        votes.where(F.col("votes_received") >= smallest)
        .join(locations.select("lid", *AREA), F.col("location_key") == F.col("lid"))
        .groupBy(*AREA, "election_type")
        .agg(F.count(F.lit(1)).alias("n_counts"), F.array(*[F.count_if(digit == d) for d in range(10)]).alias("digit_counts"))
        .where(F.col("n_counts") >= 50)
    )
    even = F.col("n_counts") / 10
    chi2 = F.aggregate("digit_counts", F.lit(0.0), lambda s, n: s + (n - even) * (n - even) / even)

    def chance(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Upper tail of the chi-square distribution with nine degrees of freedom."""
        for frame in frames:
            tail = lambda x: math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2) * (1 + x / 3 + x**2 / 15 + x**3 / 105)
            yield frame.assign(p_value=frame["chi2"].map(tail).astype(float))

    tested = groups.withColumn("chi2", chi2)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tested.schema)
    tested = tested.mapInPandas(chance, f"{fields}, p_value double")
    # One row for each constituency and ballot type from here on.
    up_to = Window.orderBy("p_value").rangeBetween(Window.unboundedPreceding, 0)
    from_here = Window.orderBy("p_value").rangeBetween(0, Window.unboundedFollowing)
    all_rows = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    ranked = tested.withColumn("scaled", F.col("p_value") * all_rows / F.count(F.lit(1)).over(up_to))
    ranked = ranked.withColumn("q_value", F.least(F.lit(1.0), F.min("scaled").over(from_here))).drop("scaled")
    return ranked.withColumn("suspicious", F.col("q_value") <= false_share)


def risk_limiting_audit(votes: DataFrame, locations: DataFrame, candidates: DataFrame, risk: float = 0.05) -> DataFrame:
    """How many randomly drawn ballots should confirm each winner over the runner-up.

    A wrong winner passes with a chance of at most `risk`. The number is what a
    sequential probability-ratio test takes on average if the totals are right.
    Where that is no fewer than all votes, all are counted.
    """
    facts = votes.where(F.col("election_type") == labels.CONSTITUENCY)
    per_location = facts.groupBy("location_key", "candidate_key").agg(F.sum("votes_received").alias("v"))
    known = per_location.join(candidates.select("cid"), F.col("candidate_key") == F.col("cid")).join(locations.select("lid", *AREA), F.col("location_key") == F.col("lid"))
    per_person = known.groupBy(*AREA, "cid").agg(F.sum("v").alias("v"))
    totals = per_person.groupBy(*AREA).agg(F.sum(F.greatest("v", F.lit(0))).alias("all"))
    same = lambda a, b: (a["year"].eqNullSafe(b["year"])) & (a["province"].eqNullSafe(b["province"])) & (a["area"].eqNullSafe(b["area"]))
    first = leading_candidates(votes, locations, candidates).alias("f")
    joined = first.join(totals, same(first, totals)).select("f.*", "all")
    w, l, t = F.greatest("votes", F.lit(0)), F.greatest("runner_up_votes", F.lit(0)), F.col("all")
    s = w / F.nullif(w + l, F.lit(0))
    lost = F.when(l > 0, l / t * F.log(2 - 2 * s)).otherwise(F.lit(0.0))
    steps = F.ceil((math.log(1 / risk) + F.log(2 * s) / 2) / F.nullif(w / F.nullif(t, F.lit(0)) * F.log(2 * s) + lost, F.lit(0.0)))
    alone, full = F.col("runner_up_votes").isNull(), (w == l) | F.coalesce(steps >= t, F.lit(True))
    return joined.select(
        *AREA,
        "cid",
        (F.col("votes") - F.col("runner_up_votes")).alias("margin"),
        F.when(alone, F.lit(0)).when(full, t).otherwise(steps).cast("bigint").alias("ballots"),
        (~alone & full).alias("full_count"),
    )


def outcome_at_risk(votes: DataFrame, ballot_stats: DataFrame, locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Whether the sheets whose votes and valid ballots disagree could have changed a constituency's winner."""
    cast = votes.where(F.col("election_type") == labels.CONSTITUENCY).select("location_key", F.col("votes_received").alias("n"))
    valid = ballot_stats.where(F.col("type") == labels.CONSTITUENCY).select("location_key", (-F.col("valid_ballots")).alias("n"))
    gaps = cast.unionByName(valid).groupBy("location_key").agg(F.abs(F.coalesce(F.sum("n"), F.lit(0))).alias("gap"))
    doubt = (
        gaps.join(locations.select("lid", *AREA), F.col("location_key") == F.col("lid"))
        .groupBy(*AREA)
        .agg(F.sum("gap").cast("bigint").alias("doubtful_votes"), F.count_if(F.col("gap") > 0).alias("doubtful_units"))
    )
    first = leading_candidates(votes, locations, candidates)
    won = first.select(*[F.col(c).alias(f"w_{c}") for c in AREA], "cid", "candidate", (F.col("votes") - F.col("runner_up_votes")).alias("margin"))
    here = F.lit(True)
    for c in AREA:
        here = here & F.col(c).eqNullSafe(F.col(f"w_{c}"))
    return doubt.join(won, here, "left").select(
        *AREA, "cid", "candidate", "margin", "doubtful_votes", "doubtful_units", (F.col("doubtful_votes") >= F.col("margin")).alias("at_risk")
    )


def lead_changes(votes: DataFrame, locations: DataFrame, candidates: DataFrame, batches: DataFrame) -> DataFrame:
    """Every batch with which another candidate took the lead in a constituency, counting batch by batch."""
    facts = votes.where(F.col("election_type") == labels.CONSTITUENCY)
    per_location = facts.groupBy("location_key", "candidate_key", "batch_id").agg(F.sum("votes_received").alias("v"))
    added = (
        per_location.join(locations.select("lid", *AREA), F.col("location_key") == F.col("lid"))
        .join(candidates.select("cid", F.col("name").alias("candidate")), F.col("candidate_key") == F.col("cid"))
        .groupBy(F.struct(*AREA).alias("place"), "cid", "candidate", "batch_id")
        .agg(F.sum("v").alias("v"))
    )
    # Every candidate of a constituency at each of its batches, 0 where nothing came.
    grid = added.select("place", "cid", "candidate").distinct().join(added.select("place", "batch_id").distinct(), "place")
    so_far = Window.partitionBy("place", "cid").orderBy("batch_id")
    sums = (
        grid.join(added, ["place", "cid", "candidate", "batch_id"], "left")
        .withColumn("votes", F.sum("v").over(so_far).cast("bigint"))
        .withColumn("counted", F.count("v").over(so_far))
        .where(F.col("counted") > 0)
    )
    order = Window.partitionBy("place", "batch_id").orderBy(F.desc("votes"), "candidate", "cid")
    leaders = sums.withColumns({"at": F.row_number().over(order), "second": F.lead("votes").over(order)}).where(F.col("at") == 1)
    before = F.lag("cid").over(Window.partitionBy("place").orderBy("batch_id"))
    changed = leaders.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("cid")))
    times = batches.groupBy("batch_id").agg(F.max("committed_at").alias("committed_at"))
    return changed.join(times, "batch_id", "left").select(
        "place.*", "batch_id", "committed_at", "cid", "candidate", "votes", (F.col("votes") - F.col("second")).alias("lead")
    )
