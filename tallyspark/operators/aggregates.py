"""Dashboard aggregations over the stored facts: totals, rates, per-place
measures, level rankings, party and candidate totals and reconciliation.

Every function takes the stored tables as DataFrames, a ballot type `t` and a
location filter `f`, and returns a lazy DataFrame. Facts are reduced before
they meet the small name tables, and sums run as partial (map-side) plus final
aggregation, so a hot location key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.columns import pct_or_null, pct_or_zero, round2_half_even, strip
from tallyspark.operators.filters import Filter, filter_facts, filter_stats

COUNT_COLUMNS = ("total_voters", "voters_turnout", "valid_ballots", "invalid_ballots", "blank_ballots")
MEASURE_COLUMNS = {
    "turnout": "voters_turnout",
    "valid": "valid_ballots",
    "invalid": "invalid_ballots",
    "blank": "blank_ballots",
}
LEVEL_COLUMNS = ("unit", "subdistrict", "district", "area")


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _place_columns() -> list[Column]:
    return [strip("district").alias("district"), strip("subdistrict").alias("subdistrict")]


def _votes_per_location(votes: DataFrame, *keys: str) -> DataFrame:
    """Votes summed per ballot type, location and `keys`, so that a hot location is small before it meets its name."""
    return votes.groupBy("election_type", "location_key", *keys).agg(F.sum("votes_received").alias("votes_received"))


# ---------------------------------------------------------------- totals


def ballot_totals(ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None) -> DataFrame:
    """One row of summed eligible voters, turnout, valid, invalid and blank ballots."""
    stats = filter_stats(ballot_stats, locations, t, f)
    return stats.agg(*[_sum0(c).alias(c) for c in COUNT_COLUMNS])


def rates_from_totals(totals: DataFrame) -> DataFrame:
    """Turnout and ballot rates (percent) of a one-row totals frame."""
    return totals.select(
        pct_or_zero("voters_turnout", "total_voters").alias("turnout_rate"),
        pct_or_zero("valid_ballots", "voters_turnout").alias("valid_rate"),
        pct_or_zero("invalid_ballots", "voters_turnout").alias("invalid_rate"),
        pct_or_zero("blank_ballots", "voters_turnout").alias("blank_rate"),
        (F.col("valid_ballots") + F.col("invalid_ballots") + F.col("blank_ballots")).alias("sum_turnout"),
    ).withColumn("sum_rate", F.col("valid_rate") + F.col("invalid_rate") + F.col("blank_rate"))


def ballot_rates(ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None) -> DataFrame:
    """Turnout, valid, invalid and blank rates with a recheck sum; exactly one row."""
    return rates_from_totals(ballot_totals(ballot_stats, locations, t, f))


def ballot_composition(ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None) -> DataFrame:
    """Valid, invalid and blank totals as three labelled rows."""
    totals = ballot_totals(ballot_stats, locations, t, f)
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("type"), F.col(c).alias("count")) for label, c in labels.COMPOSITION_LABELS])
        ).alias("r")
    ).select("r.type", "r.count")


# ---------------------------------------------------------------- contestants


def party_totals(votes: DataFrame, locations: DataFrame, parties: DataFrame, f: Filter | None = None) -> DataFrame:
    """Party-list votes per party name, ranked by votes then name."""
    facts = filter_facts(_votes_per_location(votes, "party_key"), locations, labels.PARTY_LIST, f)
    per_key = facts.groupBy("party_key").agg(F.sum("votes_received").alias("votes"))
    # Parties are bounded by the ballot numbers on the form.
    names = F.broadcast(parties.select(F.col("pid"), F.col("name").alias("party")))
    per_party = (
        per_key.join(names, per_key["party_key"] == names["pid"], "inner")
        .groupBy("party")
        .agg(F.sum("votes").cast("bigint").alias("votes"))
    )
    return per_party.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("votes"), F.asc("party"))))


def candidate_totals(
    votes: DataFrame, locations: DataFrame, candidates: DataFrame, parties: DataFrame, f: Filter | None = None
) -> DataFrame:
    """Constituency votes per (candidate name, party name); candidates without a known party drop out."""
    facts = filter_facts(_votes_per_location(votes, "candidate_key"), locations, labels.CONSTITUENCY, f)
    per_key = facts.groupBy("candidate_key").agg(F.sum("votes_received").alias("votes"))
    cands = candidates.select("cid", F.col("name").alias("candidate"), "party_number")
    names = F.broadcast(parties.select(F.col("pid"), F.col("name").alias("party")))
    joined = per_key.join(cands, per_key["candidate_key"] == cands["cid"], "inner").join(
        names, F.col("party_number") == names["pid"], "inner"
    )
    per_pair = joined.groupBy("candidate", "party").agg(F.sum("votes").cast("bigint").alias("votes"))
    order = Window.orderBy(F.desc("votes"), F.asc("candidate"), F.asc("party"))
    return per_pair.withColumn("rank", F.row_number().over(order))


def ranking_table(
    votes: DataFrame,
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    t: str,
    f: Filter | None = None,
) -> DataFrame:
    """Party or candidate totals numbered 1..n by votes, then name, then party."""
    if t == labels.PARTY_LIST:
        ranked = party_totals(votes, locations, parties, f).select(
            "rank", F.col("party").alias("name"), F.lit(None).cast("string").alias("party"), "votes"
        )
    else:
        ranked = candidate_totals(votes, locations, candidates, parties, f).select(
            "rank", F.col("candidate").alias("name"), "party", "votes"
        )
    return ranked


def top_contestants(
    votes: DataFrame,
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    t: str,
    f: Filter | None = None,
    k: int = 10,
) -> DataFrame:
    """The first k rows of the ranking table."""
    return ranking_table(votes, locations, parties, candidates, t, f).where(F.col("rank") <= k)


# ---------------------------------------------------------------- per place


def party_votes_by_place(
    votes: DataFrame,
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    t: str,
    f: Filter | None = None,
) -> DataFrame:
    """Votes per (district, subdistrict, party name); constituency votes go to the candidate's party."""
    key = "party_key" if t == labels.PARTY_LIST else "candidate_key"
    facts = filter_facts(_votes_per_location(votes, key), locations, t, f)
    # Reduce facts to one row per place and key before resolving names.
    per_key = facts.groupBy(*_place_columns(), F.col(key).alias("key")).agg(F.sum("votes_received").alias("votes"))
    return votes_by_party(per_key, parties, candidates, t)


def votes_by_party(per_key: DataFrame, parties: DataFrame, candidates: DataFrame, t: str) -> DataFrame:
    """Votes per (district, subdistrict, party name) from `votes` per place and `key`, a party number or candidate."""
    names = F.broadcast(parties.select(F.col("pid"), strip(F.col("name")).alias("party")))
    if t == labels.PARTY_LIST:
        named = per_key.join(names, per_key["key"] == names["pid"], "inner")
    else:
        cands = candidates.select("cid", "party_number")
        named = per_key.join(cands, per_key["key"] == cands["cid"], "inner").join(
            names, F.col("party_number") == names["pid"], "inner"
        )
    return named.groupBy("district", "subdistrict", "party").agg(F.sum("votes").cast("bigint").alias("votes"))


def winner_by_place(per_place: DataFrame) -> DataFrame:
    """Highest-voted party per place; ties go to the smaller party name. NULL places drop out."""
    w = Window.partitionBy("district", "subdistrict").orderBy(F.desc("votes"), F.asc("party"))
    return (
        per_place.where(F.col("district").isNotNull() & F.col("subdistrict").isNotNull())
        .withColumn("__n", F.row_number().over(w))
        .where(F.col("__n") == 1)
        .select("district", "subdistrict", "party", "votes")
    )


def ballot_surplus(ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None) -> DataFrame:
    """Per place: ballots prepared (turnout + remaining) against eligible voters."""
    stats = filter_stats(ballot_stats, locations, t, f)
    per_place = stats.groupBy(*_place_columns()).agg(
        F.sum("total_voters").cast("bigint").alias("total_voters"),
        (F.sum("voters_turnout") + F.sum("remaining_ballots")).cast("bigint").alias("prepared_ballots"),
    )
    diff = F.col("prepared_ballots") - F.col("total_voters")
    n = F.format_number(F.col("abs_diff"), 0)
    return (
        per_place.withColumn("diff", diff)
        .withColumn("abs_diff", F.abs(F.col("diff")))
        .withColumn(
            "outcome_text",
            F.when(F.col("diff") > 0, F.concat(F.lit(labels.SURPLUS_OVER + " "), n))
            .when(F.col("diff") < 0, F.concat(F.lit(labels.SURPLUS_SHORT + " "), n))
            .otherwise(F.lit(labels.SURPLUS_EXACT + " 0")),
        )
    )


def _rate_parts(measure: str) -> tuple[str, str]:
    if measure == "turnout":
        return "voters_turnout", "total_voters"
    if measure in ("valid", "invalid", "blank"):
        return MEASURE_COLUMNS[measure], "voters_turnout"
    raise ValueError(f"unknown rate measure: {measure}")


def rates_by_place(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, measure: str = "turnout"
) -> DataFrame:
    """One rate per place as a ratio of sums, rounded to two decimals (ties to even)."""
    num, den = _rate_parts(measure)
    stats = filter_stats(ballot_stats, locations, t, f)
    per_place = stats.groupBy(*_place_columns()).agg(
        F.sum(num).cast("bigint").alias("num"), F.sum(den).cast("bigint").alias("den")
    )
    value = F.when(F.col("den") > 0, round2_half_even(pct_or_zero("num", "den"))).otherwise(F.lit(0.0))
    return per_place.withColumn("value", value)


def counts_by_place(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, measure: str = "turnout"
) -> DataFrame:
    """Raw turnout, valid, invalid or blank sum per place."""
    if measure not in MEASURE_COLUMNS:
        raise ValueError(f"unknown count measure: {measure}")
    stats = filter_stats(ballot_stats, locations, t, f)
    return stats.groupBy(*_place_columns()).agg(F.sum(MEASURE_COLUMNS[measure]).cast("bigint").alias("value"))


# ---------------------------------------------------------------- by level


def _level(level: str) -> str:
    return level if level in LEVEL_COLUMNS else "unit"


def _by_level(stats: DataFrame, level: str, value: Column) -> DataFrame:
    grouped = stats.groupBy(strip(_level(level)).alias("name")).agg(value.cast("bigint").alias("votes"))
    order = Window.orderBy(F.desc("votes"), F.asc_nulls_last("name"))
    return grouped.withColumn("rank", F.row_number().over(order))


def blank_ballots_by_level(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, level: str = "unit"
) -> DataFrame:
    """Blank ballots per bare level label (unit, subdistrict, district or area), ranked."""
    stats = filter_stats(ballot_stats, locations, t, f)
    return _by_level(stats, level, F.sum("blank_ballots"))


def no_shows_by_level(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, level: str = "unit"
) -> DataFrame:
    """Eligible voters minus turnout per bare level label, ranked; may be negative."""
    stats = filter_stats(ballot_stats, locations, t, f)
    return _by_level(stats, level, F.sum("total_voters") - F.sum("voters_turnout"))


def unit_counts(ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None) -> DataFrame:
    """Exact number of distinct unit labels with statistics per subdistrict name."""
    stats = filter_stats(ballot_stats, locations, t, f)
    return stats.groupBy(strip("subdistrict").alias("subdistrict")).agg(
        F.count_distinct("unit").cast("bigint").alias("unit_count")
    )


# ---------------------------------------------------------------- reconciliation


def contestant_vote_sum(
    votes: DataFrame,
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    t: str,
    f: Filter | None = None,
) -> DataFrame:
    """One row: total votes of the party or candidate totals."""
    if t == labels.PARTY_LIST:
        totals = party_totals(votes, locations, parties, f)
    else:
        totals = candidate_totals(votes, locations, candidates, parties, f)
    return totals.agg(_sum0("votes").alias("sum_scores"))


def reconcile_totals(
    ballot_stats: DataFrame,
    votes: DataFrame,
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    t: str,
    f: Filter | None = None,
) -> DataFrame:
    """Summed contestant votes against total valid ballots; exactly one row."""
    valid = ballot_totals(ballot_stats, locations, t, f).select("valid_ballots", F.lit(None).cast("bigint").alias("sum_scores"))
    scores = contestant_vote_sum(votes, locations, parties, candidates, t, f).select(
        F.lit(None).cast("bigint").alias("valid_ballots"), "sum_scores"
    )
    # Two one-row aggregates combined by a union and a global aggregate.
    both = valid.unionByName(scores).agg(_sum0("valid_ballots").alias("valid_ballots"), _sum0("sum_scores").alias("sum_scores"))
    return both.select(
        "valid_ballots",
        "sum_scores",
        (F.col("sum_scores") - F.col("valid_ballots")).alias("diff"),
        pct_or_null("sum_scores", "valid_ballots").alias("percent"),
    )


def reconcile_by_level(
    ballot_stats: DataFrame,
    votes: DataFrame,
    locations: DataFrame,
    t: str,
    f: Filter | None = None,
    level: str = "district",
) -> DataFrame:
    """Summed votes against valid ballots per district, subdistrict or unit label.

    Both sides are reduced per label and combined with a union and one
    aggregation, so a label missing on one side counts 0 and NULL labels form
    their own group.
    """
    if level not in ("district", "subdistrict", "unit"):
        level = None
    name = strip(level or "unit").alias("name")
    scores = filter_facts(_votes_per_location(votes), locations, t, f).select(
        name, F.lit(0).cast("bigint").alias("v"), F.col("votes_received").cast("bigint").alias("s")
    )
    valid = filter_stats(ballot_stats, locations, t, f).select(
        name, F.col("valid_ballots").cast("bigint").alias("v"), F.lit(0).cast("bigint").alias("s")
    )
    both = scores.unionByName(valid)
    if level is None:
        both = both.where(F.lit(False))
    per = both.groupBy("name").agg(F.sum("v").cast("bigint").alias("valid_ballots"), F.sum("s").cast("bigint").alias("sum_scores"))
    per = per.withColumn("diff", F.col("sum_scores") - F.col("valid_ballots")).withColumn(
        "percent", F.when(F.col("valid_ballots") > 0, round2_half_even(pct_or_null("sum_scores", "valid_ballots")))
    )
    order = Window.orderBy(F.desc_nulls_last("percent"), F.asc_nulls_last("name"))
    return per.withColumn("rank", F.row_number().over(order))
