"""Plan properties of the analytics: JVM-only evaluation, pushed filters, partition-independent results."""

from __future__ import annotations

import pytest

from tallyspark import labels
from tallyspark.operators import aggregates, audits, charts
from tallyspark.plans import dashboard, sheet_jobs
from tallyspark.sources.tables import open_tables

JOBS = [
    dashboard.party_totals,
    dashboard.candidate_totals,
    dashboard.winner_by_place,
    dashboard.ballot_surplus,
    dashboard.reconcile_by_level,
    dashboard.dashboard_summary,
    dashboard.constituency_winners,
    dashboard.party_list_totals_by_province,
]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_filters_pushed(spark, data_dir, job):
    text = _plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "PushedFilters: [IsNotNull(election_type), EqualTo(election_type," in text or "PushedFilters: [IsNotNull(type), EqualTo(type," in text


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    t = open_tables(spark, f"{data_dir}/sf0.01")
    shuffled = {
        "votes": t.votes.repartition(7, "source_file"),
        "locations": t.locations.repartition(3),
        "ballot_stats": t.ballot_stats.repartition(5),
    }
    cases = [
        lambda v, l, b: aggregates.party_totals(v, l, t.parties),
        lambda v, l, b: aggregates.winner_by_place(aggregates.party_votes_by_place(v, l, t.parties, t.candidates, labels.PARTY_LIST)),
        lambda v, l, b: aggregates.reconcile_by_level(b, v, l, labels.CONSTITUENCY, None, "subdistrict"),
        lambda v, l, b: charts.top_units(b, l, labels.PARTY_LIST, None, "no_show"),
        lambda v, l, b: audits.constituency_winners(v, l, t.candidates, t.parties),
    ]
    for case in cases:
        a = case(t.votes, t.locations, t.ballot_stats)
        b = case(shuffled["votes"], shuffled["locations"], shuffled["ballot_stats"])
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_votes_are_summed_before_they_meet_locations(spark, data_dir):
    for job in (dashboard.party_totals, dashboard.party_votes_by_place, dashboard.reconcile_by_level):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        join = plan.index("Join Inner, (location_key")
        assert "Aggregate [election_type" in plan[join:]


def test_integrity_audit_joins_keys_not_facts(spark, data_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = dashboard.store_integrity_audit(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString().split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    counted = [below for line, below in zip(plan, plan[1:]) if "Join LeftAnti" in line and "Aggregate" in below]
    assert len(counted) == 6


def test_names_of_loaded_files_are_not_broadcast(spark, data_dir):
    """The ledger grows with every load, and each load looks for its files there."""
    assert "Broadcast" not in _plan_text(sheet_jobs.skip_processed_files(spark, f"{data_dir}/sf0.001"))
