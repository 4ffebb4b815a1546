"""Approximate and sampled results against brute-force answers on the stored tables."""

from __future__ import annotations

import pandas as pd

from tallyspark import labels
from tallyspark.operators import aggregates, clusters, estimates
from tallyspark.sources.tables import open_tables


def test_approx_unit_counts_within_bounds(spark, data_dir):
    t = open_tables(spark, f"{data_dir}/sf0.01")
    exact = {r.subdistrict: r.unit_count for r in aggregates.unit_counts(t.ballot_stats, t.locations, labels.PARTY_LIST).collect()}
    approx = {r.subdistrict: r.unit_count_estimate for r in estimates.approx_unit_counts(t.ballot_stats, t.locations, labels.PARTY_LIST).collect()}
    assert set(exact) == set(approx)
    errors = []
    for k, n in exact.items():
        if n <= 1:
            assert approx[k] == n
        else:
            errors.append(abs(approx[k] - n) / n)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_bounds(spark, data_dir):
    t = open_tables(spark, f"{data_dir}/sf0.01")
    got = estimates.approx_turnout_quantiles(t.ballot_stats, t.locations).toPandas()
    stats = t.ballot_stats.toPandas()
    locs = t.locations.select("lid", "year", "province").toPandas()
    rows = stats[stats.total_voters > 0].merge(locs, left_on="location_key", right_on="lid")
    rows["ratio"] = rows.voters_turnout / rows.total_voters
    for _, g in got.iterrows():
        ratios = sorted(rows[(rows.year == g.year) & (rows.province == g.province) & (rows.type == g.type)].ratio)
        n = len(ratios)
        assert g.n == n
        for q, v in ((0.05, g.p05), (0.5, g.p50), (0.95, g.p95)):
            ranks = [i + 1 for i, r in enumerate(ratios) if r == v]
            assert ranks, "reported value must be one of the group's ratios"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_recount_sample_laws(spark, data_dir):
    t = open_tables(spark, f"{data_dir}/sf0.01")
    a = estimates.recount_audit_sample(t.ballot_stats, t.locations, k=5, seed=7).toPandas()
    b = estimates.recount_audit_sample(t.ballot_stats.repartition(3), t.locations.repartition(5), k=5, seed=7).toPandas()
    assert sorted(a.lid) == sorted(b.lid)
    assert a.lid.is_unique
    units = t.locations.join(t.ballot_stats.selectExpr("location_key as lid").distinct(), "lid", "left_semi").toPandas()
    sizes = units.groupby(["year", "province", "area"]).size()
    drawn = a.groupby(["year", "province", "area"]).size()
    for key, n in sizes.items():
        assert drawn[key] == min(5, n)
        assert set(a[(a.year == key[0]) & (a.province == key[1]) & (a.area == key[2])].weight) == {n / min(5, n)}


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_name_clusters_match_pairwise_components(spark, data_dir):
    cands = open_tables(spark, f"{data_dir}/sf0.01").candidates.select("cid", "candidate_number", "name")
    got = {r.cid: (r.cluster_id, r.cluster_size) for r in clusters.candidate_name_clusters(cands).collect()}
    pdf = cands.toPandas()
    pdf["key"] = pdf.name.str.replace(r"\s", "", regex=True)
    parent = {c: c for c in pdf.cid}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    for _, grp in pdf.groupby("candidate_number"):
        recs = list(grp.itertuples())
        for i in range(len(recs)):
            for j in range(i + 1, len(recs)):
                if _levenshtein(recs[i].key, recs[j].key) <= 2:
                    ra, rb = find(recs[i].cid), find(recs[j].cid)
                    parent[max(ra, rb)] = min(ra, rb)
    comp = pd.Series({c: find(c) for c in pdf.cid})
    members = comp.groupby(comp).apply(lambda s: sorted(s.index))
    want = {c: (min(members[comp[c]]), len(members[comp[c]])) for c in pdf.cid}
    assert got == want
    assert any(size > 1 for _, size in got.values())
