"""Dashboard and audit jobs against their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tallyspark.plans import dashboard
from tallyspark.plans import dashboard_sql as sql

from .conftest import assert_same, duck_for

PAIRS = [
    (dashboard.filter_facts, sql.FILTER_FACTS_SQL),
    (dashboard.facet_values, sql.FACET_VALUES_SQL),
    (dashboard.ballot_totals, sql.BALLOT_TOTALS_SQL),
    (dashboard.ballot_rates, sql.BALLOT_RATES_SQL),
    (dashboard.ballot_composition, sql.BALLOT_COMPOSITION_SQL),
    (dashboard.party_totals, sql.PARTY_TOTALS_SQL),
    (dashboard.candidate_totals, sql.CANDIDATE_TOTALS_SQL),
    (dashboard.party_votes_by_place, sql.PARTY_VOTES_BY_PLACE_SQL),
    (dashboard.constituency_votes_by_place, sql.CONSTITUENCY_VOTES_BY_PLACE_SQL),
    (dashboard.winner_by_place, sql.WINNER_BY_PLACE_SQL),
    (dashboard.ballot_surplus, sql.BALLOT_SURPLUS_SQL),
    (dashboard.rates_by_place, sql.RATES_BY_PLACE_SQL),
    (dashboard.counts_by_place, sql.COUNTS_BY_PLACE_SQL),
    (dashboard.blank_ballots_by_level, sql.BLANK_BALLOTS_BY_LEVEL_SQL),
    (dashboard.no_shows_by_level, sql.NO_SHOWS_BY_LEVEL_SQL),
    (dashboard.unit_counts, sql.UNIT_COUNTS_SQL),
    (dashboard.reconcile_totals, sql.RECONCILE_TOTALS_SQL),
    (dashboard.reconcile_by_level, sql.RECONCILE_BY_LEVEL_SQL),
    (dashboard.ranking_table, sql.RANKING_TABLE_SQL),
    (dashboard.top_contestants, sql.TOP_CONTESTANTS_SQL),
    (dashboard.top_units, sql.TOP_UNITS_SQL),
    (dashboard.top_subdistricts_per_unit, sql.TOP_SUBDISTRICTS_PER_UNIT_SQL),
    (dashboard.read_coordinates, sql.READ_COORDINATES_SQL),
    (dashboard.attach_coordinates, sql.ATTACH_COORDINATES_SQL),
    (dashboard.constituency_winners, sql.CONSTITUENCY_WINNERS_SQL),
    (dashboard.party_list_totals_by_province, sql.PARTY_LIST_TOTALS_BY_PROVINCE_SQL),
    (dashboard.turnout_change_by_place, sql.TURNOUT_CHANGE_BY_PLACE_SQL),
    (dashboard.coverage_gaps, sql.COVERAGE_GAPS_SQL),
    (dashboard.store_integrity_audit, sql.STORE_INTEGRITY_AUDIT_SQL),
    (dashboard.ballot_arithmetic_audit, sql.BALLOT_ARITHMETIC_AUDIT_SQL),
    (dashboard.cascading_facets, sql.CASCADING_FACETS_SQL),
    (dashboard.map_center, sql.MAP_CENTER_SQL),
    (dashboard.geo_join_audit, sql.GEO_JOIN_AUDIT_SQL),
    (dashboard.unit_vote_shares, sql.UNIT_VOTE_SHARES_SQL),
    (dashboard.winning_parties_without_icon, sql.WINNING_PARTIES_WITHOUT_ICON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, query):
    path = f"{data_dir}/{folder}"
    got = job(spark, path).toPandas()
    want = duck_for(path).execute(query).df()
    assert_same(got, want)
