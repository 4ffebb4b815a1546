"""Result and store audits: constituency winners, party-list roll-ups, turnout
change, coverage gaps, referential integrity, ballot arithmetic and duplicate
sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import strip
from tallyspark.operators.geo import read_coordinates

STAT_COUNTS = ("total_voters", "voters_turnout", "valid_ballots", "invalid_ballots", "blank_ballots", "remaining_ballots")


def leading_candidates(votes: DataFrame, locations: DataFrame, candidates: DataFrame) -> DataFrame:
    """First candidate per (year, province, area), with `party_number`, `runner_up_votes` and `total_votes`."""
    facts = votes.where(F.col("election_type") == labels.CONSTITUENCY)
    # Reduce to one row per location and candidate before the joins.
    per_loc = facts.groupBy("location_key", "candidate_key").agg(F.sum("votes_received").alias("v"))
    locs = locations.select(F.col("lid"), "year", "province", "area")
    cands = candidates.select("cid", F.col("name").alias("candidate"), "party_number")
    joined = per_loc.join(locs, per_loc["location_key"] == locs["lid"]).join(cands, F.col("candidate_key") == cands["cid"])
    per_cand = joined.groupBy("year", "province", "area", "cid", "candidate", "party_number").agg(
        F.sum("v").cast("bigint").alias("votes")
    )
    area = Window.partitionBy("year", "province", "area")
    ordered = area.orderBy(F.desc("votes"), F.asc("candidate"), F.asc("cid"))
    return (
        per_cand.withColumn("__n", F.row_number().over(ordered))
        .withColumn("runner_up_votes", F.lead("votes").over(ordered))
        .withColumn("total_votes", F.sum("votes").over(area).cast("bigint"))
        .where(F.col("__n") == 1)
    )


def constituency_winners(votes: DataFrame, locations: DataFrame, candidates: DataFrame, parties: DataFrame) -> DataFrame:
    """Elected candidate per (year, province, area) with runner-up votes, margin and total."""
    ranked = leading_candidates(votes, locations, candidates)
    names = F.broadcast(parties.select(F.col("pid"), F.col("name").alias("party")))
    return ranked.join(names, ranked["party_number"] == names["pid"], "left").select(
        "year",
        "province",
        "area",
        "cid",
        "candidate",
        "party",
        "votes",
        "runner_up_votes",
        (F.col("votes") - F.col("runner_up_votes")).alias("margin"),
        "total_votes",
    )


def party_list_totals_by_province(votes: DataFrame, locations: DataFrame, parties: DataFrame) -> DataFrame:
    """Party-list votes and shares at constituency, province and year level (grouping sets)."""
    facts = votes.where(F.col("election_type") == labels.PARTY_LIST)
    per_loc = facts.groupBy("location_key", "party_key").agg(F.sum("votes_received").alias("v"))
    locs = locations.select("lid", "year", "province", "area")
    names = F.broadcast(parties.select(F.col("pid"), F.col("name").alias("party")))
    base = (
        per_loc.join(locs, per_loc["location_key"] == locs["lid"])
        .join(names, F.col("party_key") == names["pid"])
        .groupBy("year", "province", "area", "pid", "party")
        .agg(F.sum("v").alias("votes"))
    )
    sets = base.groupingSets(
        [["year", "province", "area", "pid", "party"], ["year", "province", "pid", "party"], ["year", "pid", "party"]],
        "year",
        "province",
        "area",
        "pid",
        "party",
    ).agg(F.sum("votes").cast("bigint").alias("votes"), F.grouping("area").alias("__ga"), F.grouping("province").alias("__gp"))
    level = F.when(F.col("__gp") == 1, F.lit("year")).when(F.col("__ga") == 1, F.lit("province")).otherwise(F.lit("area"))
    out = sets.withColumn("level", level)
    place = Window.partitionBy("level", "year", "province", "area")
    total = F.sum("votes").over(place)
    return out.select(
        "level",
        "year",
        "province",
        "area",
        "pid",
        "party",
        "votes",
        F.when(total != 0, F.col("votes") / total).alias("share"),
    )


def turnout_change_by_place(
    ballot_stats: DataFrame, locations: DataFrame, y1: str = "2562", y2: str = "2566", t: str = labels.PARTY_LIST
) -> DataFrame:
    """Turnout per place in two years and its change."""
    stats = ballot_stats.where(F.col("type") == t)
    locs = locations.where(F.col("district").isNotNull() & F.col("subdistrict").isNotNull() & F.col("year").isin(y1, y2)).select(
        "lid", "year", "province", strip("district").alias("district"), strip("subdistrict").alias("subdistrict")
    )
    rows = stats.join(locs, stats["location_key"] == locs["lid"])

    def year_sum(year, c):
        return F.sum(F.when(F.col("year") == year, F.col(c)))

    def year_rate(year):
        num, den = year_sum(year, "voters_turnout"), year_sum(year, "total_voters")
        return F.when(den > 0, num.cast("double") / den.cast("double") * 100.0)

    per = rows.groupBy("province", "district", "subdistrict").agg(
        year_rate(y1).alias("turnout_y1"), year_rate(y2).alias("turnout_y2")
    )
    return per.withColumn("change", F.col("turnout_y2") - F.col("turnout_y1"))


def coverage_gaps(locations: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Stored places with no coordinate row, or only rows with a NULL position."""
    places = (
        locations.select(strip("district").alias("district"), strip("subdistrict").alias("subdistrict"))
        .where(F.col("district").isNotNull() & F.col("subdistrict").isNotNull())
        .groupBy("district", "subdistrict")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_locations"))
    )
    coords = (
        read_coordinates(coordinates)
        .groupBy(F.col("district").alias("__d"), F.col("subdistrict").alias("__s"))
        .agg(F.max(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("usable"))
    )
    joined = places.join(
        F.broadcast(coords), (places["district"] == coords["__d"]) & (places["subdistrict"] == coords["__s"]), "left"
    )
    reason = F.when(F.col("__d").isNull(), F.lit("no_row")).when(~F.col("usable"), F.lit("null_position"))
    return joined.select("district", "subdistrict", "n_locations", reason.alias("reason")).where(F.col("reason").isNotNull())


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("check_name"), "n_rows")


def store_integrity_audit(
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    ballot_stats: DataFrame,
    votes: DataFrame,
    ledger: DataFrame,
) -> DataFrame:
    """Counts of broken references and inconsistencies, one row per check."""
    lids = locations.select(F.col("lid").alias("__k"))
    pids = parties.select(F.col("pid").alias("__k"))
    cids = candidates.select(F.col("cid").alias("__k"))
    files = ledger.select(F.col("filename").alias("__k"))

    def unknown(df, key, keys, check):
        # Facts are counted per key first, so one key of very many facts is one row of the join.
        per_key = df.groupBy(F.col(key).alias("__f")).agg(F.count(F.lit(1)).alias("n"))
        # Anti join on the key drops matches; NULL keys never match and stay.
        left = per_key.join(keys, per_key["__f"] == keys["__k"], "left_anti")
        return left.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows")).select(F.lit(check).alias("check_name"), "n_rows")

    facts_files = ballot_stats.select("source_file").unionByName(votes.select("source_file"))
    party_votes = votes.where(F.col("election_type") == labels.PARTY_LIST)
    other_votes = votes.where(F.col("election_type") != labels.PARTY_LIST)
    fact_keys = facts_files.where(F.col("source_file").isNotNull()).select(F.col("source_file").alias("__k")).distinct()
    fact_locs = (
        ballot_stats.select(F.col("location_key").alias("__k"))
        .unionByName(votes.select(F.col("location_key").alias("__k")))
        .where(F.col("__k").isNotNull())
        .distinct()
    )
    checks = [
        unknown(votes, "location_key", lids, "vote_unknown_location"),
        unknown(ballot_stats, "location_key", lids, "stat_unknown_location"),
        unknown(party_votes, "party_key", pids, "vote_unknown_party"),
        unknown(other_votes, "candidate_key", cids, "vote_unknown_candidate"),
        _count(votes.where(F.col("party_key").isNull() == F.col("candidate_key").isNull()), "vote_key_conflict"),
        unknown(candidates.where(F.col("party_number").isNotNull()), "party_number", pids, "candidate_unknown_party"),
        unknown(facts_files, "source_file", files, "fact_not_in_ledger"),
        _count(ledger.join(fact_keys, ledger["filename"] == fact_keys["__k"], "left_anti"), "ledger_without_facts"),
        _count(locations.join(fact_locs, locations["lid"] == fact_locs["__k"], "left_anti"), "location_without_facts"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def ballot_arithmetic_audit(ballot_stats: DataFrame, votes: DataFrame) -> DataFrame:
    """Ballot statistics whose counts do not add up or disagree with the unit's stored votes."""
    sums = votes.groupBy(F.col("location_key").alias("__l"), F.col("election_type").alias("__t")).agg(
        F.sum("votes_received").cast("bigint").alias("votes_sum")
    )
    joined = ballot_stats.join(
        sums, (ballot_stats["location_key"] == sums["__l"]) & (ballot_stats["type"] == sums["__t"]), "left"
    )
    sum_mismatch = (F.col("valid_ballots") + F.col("invalid_ballots") + F.col("blank_ballots")) != F.col("voters_turnout")
    over = F.col("voters_turnout") > F.col("total_voters")
    negative = F.greatest(*[(F.col(c) < 0) for c in STAT_COUNTS])
    votes_mismatch = F.col("votes_sum").isNotNull() & (F.col("votes_sum") != F.col("valid_ballots"))
    out = joined.select(
        "source_file",
        "location_key",
        "type",
        sum_mismatch.alias("sum_mismatch"),
        over.alias("over_turnout"),
        negative.alias("negative"),
        "votes_sum",
        votes_mismatch.alias("votes_mismatch"),
    )
    flags = F.coalesce(F.col("sum_mismatch"), F.lit(False)) | F.coalesce(F.col("over_turnout"), F.lit(False))
    flags = flags | F.coalesce(F.col("negative"), F.lit(False)) | F.col("votes_mismatch")
    return out.where(flags)


def duplicate_unit_sheets(ballot_stats: DataFrame, votes: DataFrame) -> DataFrame:
    """Locations with more than one differently named file of one ballot type and sheet kind."""
    check_files = (
        ballot_stats.where(F.col("location_key").isNotNull() & F.col("source_file").isNotNull())
        .groupBy("location_key", F.col("type").alias("election_type"), "source_file")
        .agg(F.array_sort(F.collect_list(F.struct(*STAT_COUNTS))).cast("string").alias("fp"))
        .withColumn("kind", F.lit(labels.CHECK))
    )
    # A file's fingerprint is the sorted multiset of its rows, bounded by the sheet's length.
    score_files = (
        votes.where(F.col("location_key").isNotNull() & F.col("source_file").isNotNull())
        .groupBy("location_key", "election_type", "source_file")
        .agg(F.array_sort(F.collect_list(F.struct("party_key", "candidate_key", "votes_received"))).cast("string").alias("fp"))
        .withColumn("kind", F.lit(labels.SCORES))
    )
    files = check_files.unionByName(score_files)
    per = files.groupBy("location_key", "election_type", "kind").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_files"),
        F.array_sort(F.collect_list("source_file")).alias("files"),
        (F.count_distinct("fp") == 1).alias("same_counts"),
    )
    return per.where(F.col("n_files") >= 2)


def unit_vote_shares(votes: DataFrame, locations: DataFrame, parties: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each contestant's share of every stored unit's votes, per ballot type.

    Facts are first reduced to one row per (unit, type, contestant key), so a
    unit's share window holds at most its contestants however many sheets it has.
    """
    facts = votes.join(locations.select(F.col("lid").alias("location_key")), "location_key", "left_semi")
    key = F.when(F.col("election_type") == labels.PARTY_LIST, F.col("party_key").cast("string")).otherwise(F.col("candidate_key"))
    per = facts.groupBy("location_key", "election_type", key.alias("key")).agg(F.sum("votes_received").alias("votes"))
    names = F.broadcast(parties.select(F.col("pid").cast("string").alias("key"), F.col("name").alias("party_name")))
    cands = candidates.select(F.col("cid").alias("key"), F.col("name").alias("candidate_name"))
    named = per.join(names, "key", "left").join(cands, "key", "left")
    contestant = F.when(F.col("election_type") == labels.PARTY_LIST, F.col("party_name")).otherwise(F.col("candidate_name"))
    unit = Window.partitionBy("location_key", "election_type")
    total = F.sum("votes").over(unit)
    return named.select(
        "location_key",
        "election_type",
        "key",
        contestant.alias("contestant"),
        F.col("votes").cast("bigint").alias("votes"),
        F.when(total != 0, F.col("votes") / total).alias("share"),
    )
