"""Reference SQL (DuckDB) of the checks of results and of the log of failed files."""

from __future__ import annotations

from tallyspark.labels import CONSTITUENCY
from tallyspark.plans.dashboard_sql import CONSTITUENCY_WINNERS_SQL

_PERSON_VOTES = f"""
SELECT l.year, l.province, l.area, c.cid, c.name AS candidate, v.batch_id, SUM(v.votes_received) AS n
FROM votes v JOIN locations l ON v.location_key = l.lid JOIN candidates c ON v.candidate_key = c.cid
WHERE v.election_type = '{CONSTITUENCY}' GROUP BY ALL
"""

RISK_LIMITING_AUDIT_SQL = f"""
WITH winners AS ({CONSTITUENCY_WINNERS_SQL}),
person AS (SELECT year, province, area, cid, SUM(n) AS n FROM ({_PERSON_VOTES}) GROUP BY ALL),
total AS (SELECT year, province, area, SUM(GREATEST(n, 0)) AS t FROM person GROUP BY ALL),
w AS (SELECT *, GREATEST(votes, 0)::DOUBLE AS a, GREATEST(runner_up_votes, 0)::DOUBLE AS b FROM winners JOIN total USING (year, province, area)),
s AS (SELECT *, CASE WHEN a = b OR runner_up_votes IS NULL THEN NULL ELSE
  CEIL((LN(20) + LN(2 * a / (a + b)) / 2) / (a / t * LN(2 * a / (a + b)) + CASE WHEN b > 0 THEN b / t * LN(2 * b / (a + b)) ELSE 0 END)) END AS steps FROM w)
SELECT year, province, area, cid, margin,
       CASE WHEN runner_up_votes IS NULL THEN 0 WHEN steps < t THEN steps ELSE t END AS ballots,
       runner_up_votes IS NOT NULL AND NOT COALESCE(steps < t, FALSE) AS full_count
FROM s
"""

OUTCOME_AT_RISK_SQL = f"""
WITH winners AS ({CONSTITUENCY_WINNERS_SQL}),
cast_ AS (SELECT location_key AS k, SUM(votes_received) AS n FROM votes WHERE election_type = '{CONSTITUENCY}' GROUP BY 1),
valid AS (SELECT location_key AS k, SUM(valid_ballots) AS n FROM ballot_stats WHERE type = '{CONSTITUENCY}' GROUP BY 1),
gap AS (SELECT COALESCE(c.k, v.k) AS k, ABS(COALESCE(c.n, 0) - COALESCE(v.n, 0)) AS gap FROM cast_ c FULL JOIN valid v ON c.k = v.k),
d AS (SELECT year, province, area, SUM(gap) AS votes, COUNT(*) FILTER (gap > 0) AS units FROM gap JOIN locations ON k = lid GROUP BY ALL)
SELECT d.year, d.province, d.area, w.cid, w.candidate, w.margin, d.votes AS doubtful_votes, d.units AS doubtful_units, d.votes >= w.margin AS at_risk
FROM d LEFT JOIN winners w ON w.year = d.year AND w.province = d.province AND w.area = d.area
"""

LEAD_CHANGES_SQL = f"""
WITH p AS ({_PERSON_VOTES}),
moments AS (SELECT DISTINCT year, province, area, batch_id FROM p),
state AS (SELECT m.*, p.cid, p.candidate, SUM(p.n) AS votes FROM moments m JOIN p
          ON p.year = m.year AND p.province = m.province AND p.area = m.area AND p.batch_id <= m.batch_id GROUP BY ALL),
ranked AS (SELECT *, ROW_NUMBER() OVER w AS nth, LEAD(votes) OVER w AS second FROM state
           WINDOW w AS (PARTITION BY year, province, area, batch_id ORDER BY votes DESC, candidate, cid)),
leader AS (SELECT *, LAG(cid) OVER (PARTITION BY year, province, area ORDER BY batch_id) AS before FROM ranked WHERE nth = 1)
SELECT l.year, l.province, l.area, l.batch_id, b.committed_at, l.cid, l.candidate, l.votes, l.votes - l.second AS lead
FROM leader l LEFT JOIN batches b ON b.batch_id = l.batch_id WHERE l.before IS DISTINCT FROM l.cid
"""

FAILURE_RESOLUTION_SQL = """
WITH f AS (SELECT DISTINCT filename, ts, path, error FROM failures),
g AS (SELECT filename, COUNT(*) AS n_failures, MIN(ts) AS first_failed_at, MAX(ts) AS last_failed_at FROM f GROUP BY 1),
e AS (SELECT g.*, (SELECT MAX(error) FROM f WHERE f.filename = g.filename AND f.ts = g.last_failed_at) AS last_error, l.filename IS NOT NULL AS stored,
             CASE WHEN l.processed_at > last_failed_at THEN l.processed_at END AS loaded_at
      FROM g LEFT JOIN ledger l ON l.filename = g.filename)
SELECT filename, n_failures, first_failed_at, last_failed_at, last_error,
       CASE WHEN loaded_at IS NOT NULL THEN 'loaded' WHEN stored THEN 'outdated' ELSE 'open' END AS state, loaded_at,
       (epoch_us(loaded_at) - epoch_us(first_failed_at)) // 1000000 AS delay_seconds
FROM e
"""
