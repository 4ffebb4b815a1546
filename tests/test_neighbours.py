"""Nearest places against the distances of all pairs."""

from __future__ import annotations

import math
import random

from tallyspark.operators.neighbours import nearest_mapped_places


def _km(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in c] for c in (a, b))
    return 12742 * math.asin(min(1, math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_equal_all_pairs(spark):
    rng = random.Random(9)
    rows = [(f"d{k % 7}", f"s{k}", "1", 15 + rng.gauss(0, 0.4), 100 + rng.gauss(0, 0.4)) for k in range(60)]
    rows += [(" d0 ", "s0", "1", 16.0, 101.0), ("d0", "far", "1", -17.0, 179.95), ("d0", "fiji", "1", -17.0, -179.95), ("d0", "pole", "1", 90.0, 5.0)]
    rows += [("d0", "none", "1", None, 5.0), (None, "s", "1", 1.0, 1.0), ("d0", "off", "1", 91.0, 5.0), ("d1", "twin", "1", *rows[3][3:])]
    table = spark.createDataFrame(rows, "a string, b string, c string, d double, e double")
    winners = spark.createDataFrame([("d0", "s0", "P", 3)], "district string, subdistrict string, party string, votes long")
    got = {}
    for r in nearest_mapped_places(table, winners, 5).collect():
        got.setdefault((r.district, r.subdistrict), {})[r.rank] = (r.distance_km, r.near_district, r.near_subdistrict)
        assert r.party == ("P" if r.subdistrict == "s0" else None) and r.near_party == ("P" if r.near_subdistrict == "s0" else None)
    spots = {}
    for a, b, _, lat, lon in rows:
        if a and lat is not None and lat <= 90:
            spots.setdefault((a.strip(), b), []).append((lat, lon))
    assert set(got) == set(spots)
    for place, own in spots.items():
        near = sorted((min(_km(x, y) for x in own for y in other), *name) for name, other in spots.items() if name != place)[:5]
        assert [got[place][k][1:] for k in range(1, 6)] == [n[1:] for n in near]
        assert all(abs(got[place][k][0] - n[0]) < 1e-6 for k, n in enumerate(near, 1))


def test_fewer_places_than_asked_for(spark):
    table = spark.createDataFrame([("a", "x", "", 1.0, 2.0), ("a", "y", "", -1.0, -178.0)], "a string, b string, c string, d double, e double")
    winners = spark.createDataFrame([], "district string, subdistrict string, party string, votes long")
    assert [(r.subdistrict, r.rank) for r in nearest_mapped_places(table, winners).orderBy("subdistrict").collect()] == [("x", 1), ("y", 1)]
