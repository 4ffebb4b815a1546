"""Map markers, party icons, stage counts and party relinking on small rows."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyspark import labels
from tallyspark.operators import geo
from tallyspark.operators.load import relink_candidate_parties
from tallyspark.plans import dashboard
from tallyspark.sources.sheets import sheet_records
from tallyspark.sources.tables import open_tables

from .test_loading import sheet_rows


def test_surplus_markers(spark):
    placed = spark.createDataFrame([("a", 100, 100), ("b", -25, 25), ("c", 0, 0)], "district string, diff long, abs_diff long")
    got = {r.district: (r.radius, tuple(r.color)) for r in geo.surplus_markers(placed, 20.0).collect()}
    assert got == {"a": (2400.0, tuple(labels.COLOR_OVER)), "b": (1200.0, tuple(labels.COLOR_SHORT)), "c": (0.0, tuple(labels.COLOR_EXACT))}
    level = placed.where("diff = 0")
    assert [r.radius for r in geo.surplus_markers(level, 20.0).collect()] == [400.0]


def test_rate_and_count_markers(spark):
    placed = spark.createDataFrame([("a", 50.0)], "district string, value double")
    rate = geo.rate_markers(placed, "turnout", 20.0).first()
    assert (rate.radius, tuple(rate.color)) == (5000.0, tuple(labels.COLOR_RATE))
    count = geo.rate_markers(placed, "invalid", 20.0, "count").first()
    assert (count.radius, tuple(count.color)) == (100.0, tuple(labels.COLOR_INVALID_RATE))


def test_icons_and_winners_without_one(spark):
    winners = spark.createDataFrame([("d", "s", "A", 5), ("d", "t", "B", 4), ("x", "x", "C", 3)], "district string, subdistrict string, party string, votes long")
    places = spark.createDataFrame([(" d ", "s", "1", 1.0, 2.0), ("d", "t", "1", 1.0, 2.0)], "d string, s string, a string, lat double, lon double")
    icons = spark.createDataFrame([("A", bytearray(b"ab")), ("B", None)], "party string, content binary")
    kept, missing = geo.attach_party_icons(winners, places, icons)
    assert [(r.party, r.icon.url) for r in kept.collect()] == [("A", "data:image/jpeg;base64,YWI=")]
    assert [r.party for r in missing.collect()] == ["B"]


@pytest.mark.parametrize("mode,layer", [("surplus", dashboard.surplus_map), ("turnout", dashboard.rate_map), ("winner", dashboard.winner_map)])
def test_last_stage_is_the_layer(spark, data_dir, mode, layer):
    folder = f"{data_dir}/odd"
    counts = {r.stage: r.n_rows for r in dashboard.geo_join_audit(spark, folder, mode).collect()}
    assert counts["final"] == layer(spark, folder).count() <= counts["merged"]
    assert set(counts) == {"raw", "merged", "final"} | ({"winners"} if mode == "winner" else set())


def test_relink_fills_only_missing_parties(spark):
    header = ",".join((labels.NUMBER_COL, labels.CANDIDATE_NAME_COL, labels.PARTY_COL, labels.SCORE_COL))
    files = sheet_rows(spark, [("/x/a.csv", f"{header}\n1,N,{labels.PARTY_WORD}Blue,5\n2,M,Red,5\n")])
    people = spark.createDataFrame([("n", 1, "N", None), ("m", 2, "M", 9), ("o", 3, "O", None)], "cid string, candidate_number int, name string, party_number long")
    parties = spark.createDataFrame([(7, "Blue Sky"), (8, "Red")], "pid long, name string")
    got = {r.cid: r.party_number for r in relink_candidate_parties(people, parties, sheet_records(files)).collect()}
    assert got == {"n": 7, "o": None}


@pytest.mark.parametrize("kind", [labels.PARTY_LIST, labels.CONSTITUENCY])
def test_winner_map_of_one_province(spark, data_dir, kind):
    folder = f"{data_dir}/sf0.001"
    t = open_tables(spark, folder)
    one = {"province": [t.locations.agg({"province": "min"}).first()[0]]}
    votes = Counter()
    names = {r.pid: r.name for r in t.parties.collect()}
    people = {r.cid: r.party_number for r in t.candidates.collect()}
    places = {r.lid: (r.district, r.subdistrict) for r in t.locations.where(t.locations.province == one["province"][0]).collect() if r.district and r.subdistrict}
    for r in t.votes.where(t.votes.election_type == kind).collect():
        party = names.get(r.party_key if kind == labels.PARTY_LIST else people.get(r.candidate_key))
        if r.location_key in places and party:
            votes[places[r.location_key], party] += r.votes_received
    got = dashboard.winner_map(spark, folder, kind, one).collect()
    most = {}
    for (place, _), n in votes.items():
        most[place] = max(n, most.get(place, n))
    assert got
    for r in got:
        assert r.votes == votes[(r.district, r.subdistrict), r.party] == most[r.district, r.subdistrict]
    stages = {r.stage: r.n_rows for r in dashboard.geo_join_audit(spark, folder, "winner", kind, one).collect()}
    assert stages["final"] == len(got)


def test_rate_map_of_a_measure(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = dashboard.rate_map(spark, folder, labels.CONSTITUENCY, {}, "invalid", 10.0).collect()
    assert rows and all(r.radius == pytest.approx(r.value * 50) and tuple(r.color) == tuple(labels.COLOR_INVALID_RATE) for r in rows)
    assert {(r.center_lat, r.center_lon) for r in rows} == {tuple(dashboard.map_center(spark, folder, labels.CONSTITUENCY, {}, "invalid").first())}
