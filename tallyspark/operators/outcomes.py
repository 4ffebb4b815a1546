"""Seats, ballot gaps between the two ballot types, and units that vote unlike their constituency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.operators.audits import leading_candidates


def seats_by_party(votes: DataFrame, locations: DataFrame, parties: DataFrame, candidates: DataFrame, n: int = 100) -> DataFrame:
    """Constituencies won and `n` party-list seats a year, shared by largest remainder.

    Remainders are whole numbers over one denominator, so ties are exact; they
    go to more votes, then the lower party number. Winners without a known
    party are one row a year with a null party.
    """
    locs = locations.select("lid", "year")
    known = parties.select("pid", F.col("name").alias("party"))
    per_location = (
        votes.where(F.col("election_type") == labels.PARTY_LIST)
        .groupBy("location_key", F.col("party_key").alias("pid"))
        .agg(F.sum("votes_received").alias("v"))
    )
    lists = per_location.join(locs, F.col("location_key") == F.col("lid")).join(known.select("pid"), "pid").select("year", "pid", "v", F.lit(0).alias("won"))
    winners = leading_candidates(votes, locations, candidates)
    won = winners.join(known.select("pid"), F.col("party_number") == F.col("pid"), "left").select("year", "pid", F.lit(0).alias("v"), F.lit(1).alias("won"))
    sums = lists.unionByName(won).groupBy("year", "pid").agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("list_votes"), F.sum("won").cast("bigint").alias("constituency_seats")
    )
    # From here on there is one row for each year and party.
    year = Window.partitionBy("year")
    shared = F.greatest("list_votes", F.lit(0))
    shares = (
        sums.withColumn("total", F.sum(shared).over(year))
        .withColumn("whole", F.when(F.col("total") > 0, F.expr(f"{n} * greatest(list_votes, 0) div total")).otherwise(F.lit(0)))
        .withColumn("over", F.when(F.col("total") > 0, n * shared % F.col("total")))
        .withColumn("left", n - F.sum("whole").over(year))
        .withColumn("place", F.row_number().over(year.orderBy(F.desc_nulls_last("over"), F.desc("list_votes"), F.asc_nulls_last("pid"))))
    )
    extra = F.when((F.col("list_votes") > 0) & (F.col("place") <= F.col("left")), F.lit(1)).otherwise(F.lit(0))
    return (
        shares.withColumn("list_seats", (F.col("whole") + extra).cast("bigint"))
        .join(known, "pid", "left")
        .select("year", "pid", "party", "list_votes", "constituency_seats", "list_seats", (F.col("constituency_seats") + F.col("list_seats")).alias("seats"))
    )


def ballot_type_gaps(ballot_stats: DataFrame) -> DataFrame:
    """Locations whose party-list and constituency sheets account for different numbers of ballots."""
    ballots = F.col("valid_ballots") + F.col("invalid_ballots") + F.col("blank_ballots")
    of = lambda t, value: F.when(F.col("type") == t, value)
    sums = (
        ballot_stats.where(F.col("location_key").isNotNull() & F.col("type").isin(labels.PARTY_LIST, labels.CONSTITUENCY))
        .groupBy("location_key")
        .agg(
            F.sum(of(labels.PARTY_LIST, ballots)).cast("bigint").alias("party_list_ballots"),
            F.sum(of(labels.CONSTITUENCY, ballots)).cast("bigint").alias("constituency_ballots"),
            F.count(of(labels.PARTY_LIST, F.lit(1))).alias("party_list_sheets"),
            F.count(of(labels.CONSTITUENCY, F.lit(1))).alias("constituency_sheets"),
        )
    )
    return sums.where(~F.col("party_list_ballots").eqNullSafe(F.col("constituency_ballots")) | (F.col("party_list_sheets") == 0) | (F.col("constituency_sheets") == 0)).select(
        "location_key",
        "party_list_ballots",
        "constituency_ballots",
        (F.col("party_list_ballots") - F.col("constituency_ballots")).alias("diff"),
        "party_list_sheets",
        "constituency_sheets",
    )


def unusual_units(votes: DataFrame, locations: DataFrame) -> DataFrame:
    """How far each location's vote shares lie from its constituency's, 0 (equal) to 1 (nothing in common).

    Contestants without votes at a location add their whole share. That part
    comes from the constituency's total less the contestants that are there,
    so no location is paired with every contestant. Sums are exact decimals.
    """
    whole = "decimal(18,0)"
    contestant = F.when(F.col("election_type") == labels.PARTY_LIST, F.col("party_key").cast("string")).otherwise(F.col("candidate_key"))
    area = ["year", "province", "area", "election_type"]
    per_unit = (
        votes.select("location_key", "election_type", contestant.alias("contestant"), "votes_received")
        .where(F.col("contestant").isNotNull())
        .groupBy("location_key", "election_type", "contestant")
        .agg(F.coalesce(F.sum("votes_received"), F.lit(0)).cast(whole).alias("v"))
        .join(locations.select(F.col("lid").alias("location_key"), "year", "province", "area"), "location_key")
    )
    units = per_unit.groupBy(*area, "location_key").agg(F.sum("v").cast(whole).alias("votes"))
    per_area = per_unit.groupBy(*area, "contestant").agg(F.sum("v").cast(whole).alias("area_v"))
    areas = per_area.groupBy(*area).agg(F.sum("area_v").cast(whole).alias("area_votes"), F.sum(F.abs("area_v")).cast(whole).alias("area_sizes"))

    def with_area(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        """Join that takes equal nulls as equal, since parts of a place's name may be missing."""
        named = right.select(*[F.col(k).alias(f"__{k}") for k in keys], *[c for c in right.columns if c not in keys])
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
        return left.join(named, same).drop(*[f"__{k}" for k in keys])

    totals = with_area(units, areas, *area)
    rows = with_area(with_area(per_unit, per_area, *area, "contestant"), totals, *area, "location_key")
    here = F.abs(F.col("v") * F.col("area_votes") - F.col("area_v") * F.col("votes")) - F.abs("area_v") * F.col("votes")
    sums = rows.groupBy(*area, "location_key", "votes", "area_votes", "area_sizes").agg(F.sum(here).alias("here"))
    apart = (F.col("here") + F.col("area_sizes") * F.col("votes")).cast("double")
    both = F.col("votes").cast("double") * F.col("area_votes").cast("double")
    distance = F.when((F.col("votes") > 0) & (F.col("area_votes") > 0), apart / both / 2)
    return sums.select("year", "province", "area", "location_key", "election_type", F.col("votes").cast("bigint").alias("votes"), distance.alias("distance"))
