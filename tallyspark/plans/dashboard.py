"""Ready-to-run dashboard and audit jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding `<table>.parquet` and
returns a lazy DataFrame. Parameterised analyses run with the dashboard's
opening state: party-list ballots, no location filter, so every job covers
the whole store; callers wanting other choices use `tallyspark.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark import labels
from tallyspark.operators import aggregates as agg
from tallyspark.operators import audits, charts, clusters, estimates, filters, geo, history, neighbours, outcomes, scrutiny
from tallyspark.sources.tables import Tables, open_tables

T = labels.PARTY_LIST
F_ALL: dict = {}


def filter_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return filters.filter_facts(t.votes, t.locations, T, F_ALL)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return filters.facet_values(t.locations, "subdistrict", F_ALL)


def cascading_facets(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return filters.cascading_facets(t.locations, labels.DOMESTIC, F_ALL)


def ballot_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.ballot_totals(t.ballot_stats, t.locations, T, F_ALL)


def ballot_rates(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.ballot_rates(t.ballot_stats, t.locations, T, F_ALL)


def ballot_composition(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.ballot_composition(t.ballot_stats, t.locations, T, F_ALL)


def party_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.party_totals(t.votes, t.locations, t.parties, F_ALL)


def candidate_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.candidate_totals(t.votes, t.locations, t.candidates, t.parties, F_ALL)


def party_votes_by_place(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.party_votes_by_place(t.votes, t.locations, t.parties, t.candidates, T, F_ALL)


def constituency_votes_by_place(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.party_votes_by_place(t.votes, t.locations, t.parties, t.candidates, labels.CONSTITUENCY, F_ALL)


def winner_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return agg.winner_by_place(party_votes_by_place(spark, folder))


def ballot_surplus(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.ballot_surplus(t.ballot_stats, t.locations, T, F_ALL)


def rates_by_place(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.rates_by_place(t.ballot_stats, t.locations, T, F_ALL, "turnout")


def counts_by_place(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.counts_by_place(t.ballot_stats, t.locations, T, F_ALL, "turnout")


def blank_ballots_by_level(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.blank_ballots_by_level(t.ballot_stats, t.locations, T, F_ALL, "unit")


def no_shows_by_level(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.no_shows_by_level(t.ballot_stats, t.locations, T, F_ALL, "unit")


def unit_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.unit_counts(t.ballot_stats, t.locations, T, F_ALL)


def reconcile_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.reconcile_totals(t.ballot_stats, t.votes, t.locations, t.parties, t.candidates, T, F_ALL)


def reconcile_by_level(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.reconcile_by_level(t.ballot_stats, t.votes, t.locations, T, F_ALL, "district")


def ranking_table(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.ranking_table(t.votes, t.locations, t.parties, t.candidates, T, F_ALL)


def top_contestants(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return agg.top_contestants(t.votes, t.locations, t.parties, t.candidates, T, F_ALL)


def top_units(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return charts.top_units(t.ballot_stats, t.locations, T, F_ALL, "blank")


def top_subdistricts_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return charts.top_subdistricts_per_unit(t.ballot_stats, t.locations, T, F_ALL, "blank")


def unit_charts(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return charts.unit_charts(t.ballot_stats, t.locations, T, F_ALL)


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return charts.dashboard_summary(t.ballot_stats, t.votes, t.locations, t.parties, t.candidates, T, F_ALL)


# ---------------------------------------------------------------- maps


def read_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_coordinates(open_tables(spark, folder).coordinates)


def read_party_icons(spark: SparkSession, folder: str) -> DataFrame:
    return geo.read_party_icons(open_tables(spark, folder).icons)


def _winners(tables: Tables, t: str, f: filters.Filter) -> DataFrame:
    return agg.winner_by_place(agg.party_votes_by_place(tables.votes, tables.locations, tables.parties, tables.candidates, t, f))


def attach_coordinates(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    tables = open_tables(spark, folder)
    return geo.attach_coordinates(agg.ballot_surplus(tables.ballot_stats, tables.locations, t, f), tables.coordinates)


def attach_party_icons(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    tables = open_tables(spark, folder)
    kept, _missing = geo.attach_party_icons(_winners(tables, t, f), tables.coordinates, tables.icons)
    return kept


def winning_parties_without_icon(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    """Parties that win a mapped place and so are missing from `winner_map` for lack of a logo."""
    tables = open_tables(spark, folder)
    _kept, missing = geo.attach_party_icons(_winners(tables, t, f), tables.coordinates, tables.icons)
    return missing


def winner_map(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    """The winning party of each mapped place for ballot type `t` and filter `f`.

    `geo_join_audit` counts the places left at each stage and
    `winning_parties_without_icon` names the parties left out, for the same choice.
    """
    kept = attach_party_icons(spark, folder, t, f)
    return kept.select("district", "subdistrict", "area", "lat", "lon", "party", "votes", kept["icon.url"].alias("icon"))


def surplus_map(spark: SparkSession, folder: str, scale: float = 20.0, t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    placed = attach_coordinates(spark, folder, t, f)
    marked = geo.surplus_markers(placed, scale)
    return marked.select(
        "district", "subdistrict", "area", "lat", "lon", "total_voters", "prepared_ballots", "diff", "abs_diff", "outcome_text", "radius", "color"
    )


def surplus_markers(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    marked = geo.surplus_markers(attach_coordinates(spark, folder, t, f))
    return marked.select("district", "subdistrict", "lat", "lon", "diff", "abs_diff", "radius", "color")


def _rate_layer(spark: SparkSession, folder: str, t: str, f: filters.Filter, measure: str, scale: float) -> DataFrame:
    tables = open_tables(spark, folder)
    placed = geo.attach_coordinates(agg.rates_by_place(tables.ballot_stats, tables.locations, t, f, measure), tables.coordinates)
    return geo.rate_markers(placed, measure, scale, "rate", "all")


def rate_markers(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL, measure: str = "turnout", scale: float = 20.0) -> DataFrame:
    return _rate_layer(spark, folder, t, f, measure, scale).select("district", "subdistrict", "lat", "lon", "value", "radius", "color")


def map_center(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL, measure: str = "turnout") -> DataFrame:
    return geo.map_center(_rate_layer(spark, folder, t, f, measure, 20.0))


def rate_map(spark: SparkSession, folder: str, t: str = T, f: filters.Filter = F_ALL, measure: str = "turnout", scale: float = 20.0) -> DataFrame:
    """Rate `measure` (turnout, valid, invalid or blank) of each mapped place, with its marker and the layer's centre."""
    layer = _rate_layer(spark, folder, t, f, measure, scale)
    return geo.with_center(layer).select(
        "district", "subdistrict", "area", "lat", "lon", "num", "den", "value", "radius", "color", "center_lat", "center_lon"
    )


def geo_join_audit(spark: SparkSession, folder: str, mode: str = "winner", t: str = T, f: filters.Filter = F_ALL) -> DataFrame:
    """Rows at each stage of a map layer; `mode` is `winner`, `surplus` or a rate measure."""
    tables = open_tables(spark, folder)
    if mode != "winner":
        if mode == "surplus":
            raw = agg.ballot_surplus(tables.ballot_stats, tables.locations, t, f)
        else:
            raw = agg.rates_by_place(tables.ballot_stats, tables.locations, t, f, mode)
        merged = geo.join_coordinates(raw, tables.coordinates)
        return geo.stage_counts([("raw", raw), ("merged", merged), ("final", geo.drop_unplaced(merged))])
    raw = agg.party_votes_by_place(tables.votes, tables.locations, tables.parties, tables.candidates, t, f)
    winners = agg.winner_by_place(raw)
    merged = geo.join_coordinates(winners, tables.coordinates)
    final, _missing = geo.attach_party_icons(winners, tables.coordinates, tables.icons)
    return geo.stage_counts([("raw", raw), ("winners", winners), ("merged", merged), ("final", final)])


# ---------------------------------------------------------------- audits and estimates


def constituency_winners(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.constituency_winners(t.votes, t.locations, t.candidates, t.parties)


def party_list_totals_by_province(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.party_list_totals_by_province(t.votes, t.locations, t.parties)


def turnout_change_by_place(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.turnout_change_by_place(t.ballot_stats, t.locations)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.coverage_gaps(t.locations, t.coordinates)


def store_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.store_integrity_audit(t.locations, t.parties, t.candidates, t.ballot_stats, t.votes, t.ledger)


def ballot_arithmetic_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.ballot_arithmetic_audit(t.ballot_stats, t.votes)


def duplicate_unit_sheets(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.duplicate_unit_sheets(t.ballot_stats, t.votes)


def approx_unit_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return estimates.approx_unit_counts(t.ballot_stats, t.locations, T, F_ALL)


def approx_turnout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return estimates.approx_turnout_quantiles(t.ballot_stats, t.locations)


def recount_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return estimates.recount_audit_sample(t.ballot_stats, t.locations, k=5, seed=2566)


def candidate_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.candidate_name_clusters(open_tables(spark, folder).candidates)


def unit_vote_shares(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return audits.unit_vote_shares(t.votes, t.locations, t.parties, t.candidates)


def seats_by_party(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return outcomes.seats_by_party(t.votes, t.locations, t.parties, t.candidates)


def ballot_type_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.ballot_type_gaps(open_tables(spark, folder).ballot_stats)


def unusual_units(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return outcomes.unusual_units(t.votes, t.locations)


def nearest_mapped_places(spark: SparkSession, folder: str, t: str = T, f: filters.Filter | None = F_ALL, k: int = 5) -> DataFrame:
    """Winners of each mapped place and of the `k` places nearest to it."""
    tables = open_tables(spark, folder)
    return neighbours.nearest_mapped_places(tables.coordinates, _winners(tables, t, f), k)


# ---------------------------------------------------------------- scrutiny of results


def split_ticket_flows(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return scrutiny.split_ticket_flows(t.votes, t.locations, t.parties, t.candidates)


def digit_pattern_tests(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return scrutiny.digit_pattern_tests(t.votes, t.locations)


def risk_limiting_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return scrutiny.risk_limiting_audit(t.votes, t.locations, t.candidates)


def outcome_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return scrutiny.outcome_at_risk(t.votes, t.ballot_stats, t.locations, t.candidates)


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return scrutiny.lead_changes(t.votes, t.locations, t.candidates, t.batches)


# ---------------------------------------------------------------- store logs


def failure_log(spark: SparkSession, folder: str) -> DataFrame:
    return history.failure_log(open_tables(spark, folder).failures)


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return history.load_history(t.batches, t.batch_changes)
