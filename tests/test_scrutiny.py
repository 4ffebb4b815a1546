"""Checks of results against SQL, and their laws on small rows."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark import labels
from tallyspark.operators import scrutiny
from tallyspark.plans import dashboard, sheet_jobs
from tallyspark.plans import scrutiny_sql as sql

from .conftest import assert_same, duck_for

PAIRS = [
    (dashboard.risk_limiting_audit, sql.RISK_LIMITING_AUDIT_SQL),
    (dashboard.outcome_at_risk, sql.OUTCOME_AT_RISK_SQL),
    (dashboard.lead_changes, sql.LEAD_CHANGES_SQL),
    (sheet_jobs.failure_resolution, sql.FAILURE_RESOLUTION_SQL),
]
VOTES = "location_key string, election_type string, candidate_key string, party_key long, votes_received long"
PLACES = "lid string, year string, province string, area string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, query):
    path = f"{data_dir}/{folder}"
    assert_same(job(spark, path).toPandas(), duck_for(path).execute(query).df())


def test_flows_keep_totals_and_proportions(spark):
    lists = {"a": {1: 30, 2: 10}, "b": {1: 5, 2: 55, 3: 0}, "c": {4: 7}}
    people = {"a": {"x": 20, "y": 25}, "b": {"x": 10, "y": 40, "z": -3}}
    rows = [(k, labels.PARTY_LIST, None, p, n) for k, v in lists.items() for p, n in v.items()]
    rows += [(k, labels.CONSTITUENCY, c, None, n) for k, v in people.items() for c, n in v.items()] + [("a", labels.PARTY_LIST, None, None, 9)]
    votes, places = spark.createDataFrame(rows, VOTES), spark.createDataFrame([(k, "66", "P", None) for k in "abc"], PLACES)
    parties = spark.createDataFrame([(1, "one")], "pid long, name string")
    found = scrutiny.split_ticket_flows(votes, places, parties, spark.createDataFrame([("x", "X")], "cid string, name string")).collect()
    flow = {(r.pid, r.cid): r.flow for r in found}
    assert {(r.pid, r.party) for r in found} == {(1, "one"), (2, None), (4, None)} and len(found) == 6
    for pid, n in {1: 35, 2: 65, 4: 7}.items():
        assert flow[pid, "x"] + flow[pid, "y"] == pytest.approx(n, rel=1e-6)
    assert sum(flow[p, "x"] for p in (1, 2, 4)) == pytest.approx(30 / 95 * 107, rel=1e-6)
    # Scaling rows and columns leaves the cross ratios of the first estimate.
    met = lambda p, c: 1 + sum(lists[k].get(p, 0) * people[k][c] / sum(max(n, 0) for n in people[k].values()) for k in "ab")
    for p in (2, 4):
        assert flow[1, "x"] * flow[p, "y"] / flow[1, "y"] / flow[p, "x"] == pytest.approx(met(1, "x") * met(p, "y") / met(1, "y") / met(p, "x"), rel=1e-6)


def test_last_digits(spark):
    even = [("even", 100 + k) for k in range(200)]
    mild = [("mild", 100 + k % 10 if k % 3 else 105) for k in range(90)]
    invented = [("invented", 1000 + 5 * k) for k in range(60)] + [("few", 105)] * 49 + [("even", 95)] * 70
    votes = spark.createDataFrame([(k, "t", None, 1, n) for k, n in even + mild + invented], VOTES)
    places = spark.createDataFrame([(k, "66", "P", k) for k in ("even", "mild", "invented", "few")], PLACES)
    got = {r.area: r for r in scrutiny.digit_pattern_tests(votes, places).collect()}
    assert set(got) == {"even", "mild", "invented"}
    assert got["even"].digit_counts == [20] * 10 and got["even"].p_value == 1 and not got["even"].suspicious
    assert got["invented"].chi2 == pytest.approx(240) and got["invented"].suspicious
    assert got["invented"].q_value == pytest.approx(3 * got["invented"].p_value) and got["mild"].q_value == pytest.approx(1.5 * got["mild"].p_value)
    # The share of simulated uniform digits with a statistic at least as large.
    counts = np.random.default_rng(1).multinomial(100, [0.1] * 10, size=40_000)
    sample = ((counts - 10) ** 2 / 10).sum(axis=1)
    one = spark.createDataFrame([(k, "t", None, 1, 100 + d) for d, n in enumerate([5, 15, 10, 6, 14, 10, 12, 8, 13, 7]) for k in ["even"] * n], VOTES)
    row = scrutiny.digit_pattern_tests(one, places).first()
    assert row.p_value == pytest.approx((sample >= row.chi2 - 1e-9).mean(), abs=0.02)
