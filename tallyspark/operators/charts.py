"""Top-ten charts of units and subdistricts, and the one-row dashboard summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.columns import pct_or_null, pct_or_zero, round2_half_even, thai_to_ascii_digits
from tallyspark.operators import aggregates as agg
from tallyspark.operators.filters import Filter

TOP_TYPE = "array<struct<rank:int,name:string,party:string,votes:bigint>>"


def _measure_by_level(ballot_stats, locations, t, f, measure, level):
    if measure == "blank":
        return agg.blank_ballots_by_level(ballot_stats, locations, t, f, level)
    if measure == "no_show":
        return agg.no_shows_by_level(ballot_stats, locations, t, f, level)
    raise ValueError(f"unknown chart measure: {measure}")


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    # orderBy + limit plans as a distributed top-k (TakeOrderedAndProject).
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_units(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, measure: str = "blank", k: int = 10
) -> DataFrame:
    """Ten unit labels with the most blank ballots or no-shows, ignoring any unit filter."""
    f_no_unit = {lv: v for lv, v in (f or {}).items() if lv != "unit"}
    per_unit = _measure_by_level(ballot_stats, locations, t, f_no_unit, measure, "unit")
    digits = F.regexp_extract(thai_to_ascii_digits(F.col("name")), r"([0-9]+)", 1)
    unit_order = F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0)).cast("bigint")
    ranked = per_unit.select(F.col("name").alias("unit"), "votes", unit_order.alias("unit_order"))
    order = [F.desc("votes"), F.asc("unit_order"), F.asc_nulls_last("unit")]
    return _top(ranked, order, k).select("position", "unit", "votes", "unit_order")


def top_subdistricts_per_unit(
    ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None, measure: str = "blank", k: int = 10
) -> DataFrame:
    """Ten subdistricts with the most blank ballots or no-shows per counted unit, rounded before sorting."""
    per_sub = _measure_by_level(ballot_stats, locations, t, f, measure, "subdistrict")
    counts = agg.unit_counts(ballot_stats, locations, t, f)
    joined = per_sub.join(counts, per_sub["name"].eqNullSafe(counts["subdistrict"]), "left")
    unit_count = F.coalesce(F.col("unit_count"), F.lit(0)).cast("bigint")
    value = F.when(unit_count > 0, F.col("votes") / unit_count).otherwise(F.col("votes").cast("double"))
    rows = joined.select(F.col("name").alias("subdistrict"), round2_half_even(value).alias("value"), unit_count.alias("unit_count"))
    order = [F.desc("value"), F.asc_nulls_last("subdistrict")]
    return _top(rows, order, k).select("position", "subdistrict", "value", "unit_count")


def unit_charts(ballot_stats: DataFrame, locations: DataFrame, t: str, f: Filter | None = None) -> DataFrame:
    """The four top-ten charts as (chart, position, name, value)."""
    parts = []
    for chart, measure in (("blank_units", "blank"), ("no_show_units", "no_show")):
        parts.append(
            top_units(ballot_stats, locations, t, f, measure).select(
                F.lit(chart).alias("chart"), "position", F.col("unit").alias("name"), F.col("votes").cast("double").alias("value")
            )
        )
    for chart, measure in (("blank_per_unit", "blank"), ("no_show_per_unit", "no_show")):
        parts.append(
            top_subdistricts_per_unit(ballot_stats, locations, t, f, measure).select(
                F.lit(chart).alias("chart"), "position", F.col("subdistrict").alias("name"), "value"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_summary(
    ballot_stats: DataFrame,
    votes: DataFrame,
    locations: DataFrame,
    parties: DataFrame,
    candidates: DataFrame,
    t: str,
    f: Filter | None = None,
    k: int = 10,
) -> DataFrame:
    """One row: totals, rates, reconciliation and the ranked top contestants."""
    totals = agg.ballot_totals(ballot_stats, locations, t, f)
    scores = agg.contestant_vote_sum(votes, locations, parties, candidates, t, f)
    top = (
        agg.top_contestants(votes, locations, parties, candidates, t, f, k)
        .agg(F.array_sort(F.collect_list(F.struct("rank", "name", "party", "votes"))).alias("top"))
    )
    null_long = F.lit(None).cast("bigint")
    parts = [
        totals.select(*[F.col(c) for c in agg.COUNT_COLUMNS], null_long.alias("sum_scores"), F.lit(None).cast(TOP_TYPE).alias("top")),
        scores.select(*[null_long.alias(c) for c in agg.COUNT_COLUMNS], "sum_scores", F.lit(None).cast(TOP_TYPE).alias("top")),
        top.select(*[null_long.alias(c) for c in agg.COUNT_COLUMNS], null_long.alias("sum_scores"), "top"),
    ]
    # Three one-row aggregates merged by a union and a global aggregate.
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    one = merged.agg(
        *[F.max(c).alias(c) for c in agg.COUNT_COLUMNS],
        F.max("sum_scores").alias("sum_scores"),
        F.first("top", ignorenulls=True).alias("top"),
    )
    return one.select(
        *agg.COUNT_COLUMNS,
        pct_or_zero("voters_turnout", "total_voters").alias("turnout_rate"),
        pct_or_zero("valid_ballots", "voters_turnout").alias("valid_rate"),
        pct_or_zero("invalid_ballots", "voters_turnout").alias("invalid_rate"),
        pct_or_zero("blank_ballots", "voters_turnout").alias("blank_rate"),
        "sum_scores",
        (F.col("sum_scores") - F.col("valid_ballots")).alias("diff"),
        pct_or_null("sum_scores", "valid_ballots").alias("percent"),
        F.coalesce(F.col("top"), F.array().cast(TOP_TYPE)).alias("top"),
    )
