"""Seats, ballot gaps, unusual units and store logs against SQL; their laws on small rows."""

from __future__ import annotations

import pytest

from tallyspark import labels
from tallyspark.operators.outcomes import seats_by_party, unusual_units
from tallyspark.plans import dashboard
from tallyspark.plans import outcomes_sql as sql

from .conftest import assert_same, duck_for

PAIRS = [
    (dashboard.seats_by_party, sql.SEATS_BY_PARTY_SQL),
    (dashboard.ballot_type_gaps, sql.BALLOT_TYPE_GAPS_SQL),
    (dashboard.unusual_units, sql.UNUSUAL_UNITS_SQL),
    (dashboard.failure_log, sql.FAILURE_LOG_SQL),
    (dashboard.load_history, sql.LOAD_HISTORY_SQL),
]
VOTES = "location_key string, election_type string, candidate_key string, party_key long, votes_received long"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, query):
    path = f"{data_dir}/{folder}"
    assert_same(job(spark, path).toPandas(), duck_for(path).execute(query).df())


def test_largest_remainder_and_ties(spark):
    votes = spark.createDataFrame([("a", labels.PARTY_LIST, None, p, n) for p, n in ((1, 50), (2, 25), (3, 25), (4, 0))] + [("a", labels.CONSTITUENCY, "x", None, 3)], VOTES)
    places = spark.createDataFrame([("a", "2566", "P", "1")], "lid string, year string, province string, area string")
    parties = spark.createDataFrame([(p, f"party {p}") for p in range(1, 5)], "pid long, name string")
    people = spark.createDataFrame([("x", "X", 99)], "cid string, name string, party_number long")
    got = {r.pid: (r.list_seats, r.constituency_seats) for r in seats_by_party(votes, places, parties, people, 2).collect()}
    assert got == {1: (1, 0), 2: (1, 0), 3: (0, 0), 4: (0, 0), None: (0, 1)}


def test_distance_of_units(spark):
    rows = [("a", 1, 10), ("b", 2, 10), ("alone", 1, 3), ("alone", 2, 7), ("none", 1, 0)]
    votes = spark.createDataFrame([(k, labels.PARTY_LIST, None, p, n) for k, p, n in rows], VOTES)
    places = [("a", "1"), ("b", "1"), ("alone", None), ("none", "3")]
    places = spark.createDataFrame([(k, "2566", "P", area) for k, area in places], "lid string, year string, province string, area string")
    got = {r.location_key: r.distance for r in unusual_units(votes, places).collect()}
    assert got == {"a": 0.5, "b": 0.5, "alone": 0.0, "none": None}
