"""Reference SQL of seats, ballot gaps, unusual units and the store's logs."""

from tallyspark import labels
from tallyspark.plans.dashboard_sql import CONSTITUENCY_WINNERS_SQL

_PL, _CON = f"'{labels.PARTY_LIST}'", f"'{labels.CONSTITUENCY}'"

SEATS_BY_PARTY_SQL = f"""
WITH won AS (
  SELECT w.year, p.pid, 0 AS lv, 1 AS n
  FROM ({CONSTITUENCY_WINNERS_SQL}) w JOIN candidates c ON w.cid = c.cid LEFT JOIN parties p ON c.party_number = p.pid),
lists AS (
  SELECT l.year, p.pid, v.votes_received AS lv, 0 AS n
  FROM votes v JOIN locations l ON v.location_key = l.lid JOIN parties p ON v.party_key = p.pid WHERE v.election_type = {_PL}),
s AS (SELECT year, pid, COALESCE(SUM(lv), 0) AS lv, SUM(n) AS n FROM (FROM won UNION ALL FROM lists) GROUP BY ALL),
t AS (SELECT *, GREATEST(lv, 0) * 100 AS share, SUM(GREATEST(lv, 0)) OVER (PARTITION BY year) AS total FROM s),
q AS (SELECT *, CASE WHEN total > 0 THEN share // total ELSE 0 END AS whole, CASE WHEN total > 0 THEN share % total ELSE 0 END AS rest FROM t),
r AS (SELECT *, 100 - SUM(whole) OVER (PARTITION BY year) AS spare,
             ROW_NUMBER() OVER (PARTITION BY year ORDER BY lv > 0 DESC, rest DESC, lv DESC, pid) AS place FROM q),
f AS (SELECT *, whole + CASE WHEN lv > 0 AND place <= spare THEN 1 ELSE 0 END AS seats FROM r)
SELECT f.year, f.pid, p.name AS party, f.lv AS list_votes, f.n AS constituency_seats, f.seats AS list_seats, f.n + f.seats AS seats
FROM f LEFT JOIN parties p ON f.pid = p.pid
"""

BALLOT_TYPE_GAPS_SQL = f"""
WITH b AS (SELECT location_key, type, valid_ballots + invalid_ballots + blank_ballots AS n FROM ballot_stats WHERE location_key IS NOT NULL),
s AS (SELECT location_key, SUM(n) FILTER (type = {_PL}) AS p, SUM(n) FILTER (type = {_CON}) AS c,
             COUNT(*) FILTER (type = {_PL}) AS ps, COUNT(*) FILTER (type = {_CON}) AS cs FROM b GROUP BY 1)
SELECT location_key, p AS party_list_ballots, c AS constituency_ballots, p - c AS diff, ps AS party_list_sheets, cs AS constituency_sheets
FROM s WHERE ps + cs > 0 AND (p IS DISTINCT FROM c OR ps = 0 OR cs = 0)
"""

UNUSUAL_UNITS_SQL = f"""
WITH f AS (
  SELECT l.year, l.province, l.area, v.location_key, v.election_type, v.votes_received AS n,
         CASE WHEN v.election_type = {_PL} THEN CAST(v.party_key AS VARCHAR) ELSE v.candidate_key END AS who
  FROM votes v JOIN locations l ON v.location_key = l.lid),
k AS (SELECT *, md5(concat_ws('/', coalesce(year, '-'), coalesce(province, '-'), coalesce(area, '-'), coalesce(election_type, '-'))) AS place
      FROM f WHERE who IS NOT NULL),
a AS (SELECT place, who, SUM(n) AS n, SUM(SUM(n)) OVER (PARTITION BY place) AS total FROM k GROUP BY place, who),
u AS (SELECT year, province, area, location_key, election_type, place, SUM(n) AS votes FROM k GROUP BY ALL),
o AS (SELECT location_key, election_type, who, SUM(n) AS n FROM k GROUP BY ALL)
SELECT u.year, u.province, u.area, u.location_key, u.election_type, u.votes,
       CASE WHEN u.votes > 0 AND MAX(a.total) > 0 THEN SUM(ABS(COALESCE(o.n, 0) / u.votes - a.n / a.total)) / 2 END AS distance
FROM u JOIN a ON u.place = a.place
LEFT JOIN o ON o.location_key = u.location_key AND o.election_type IS NOT DISTINCT FROM u.election_type AND o.who = a.who
GROUP BY u.year, u.province, u.area, u.location_key, u.election_type, u.votes
"""

FAILURE_LOG_SQL = "SELECT ts, filename, path, error FROM failures ORDER BY ts DESC"

LOAD_HISTORY_SQL = """
WITH n AS (SELECT DISTINCT * FROM batch_changes)
SELECT b.batch_id, b.action, b.committed_at, n.table_name,
       COALESCE(SUM(n.n_rows) FILTER (n.change = 'add'), 0) AS rows_added, COALESCE(SUM(n.n_rows) FILTER (n.change = 'hide'), 0) AS rows_hidden
FROM batches b LEFT JOIN n ON b.batch_id = n.batch_id WHERE b.committed_at IS NOT NULL
GROUP BY b.batch_id, b.action, b.committed_at, n.table_name
"""
