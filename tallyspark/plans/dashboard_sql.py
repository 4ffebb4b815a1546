"""Reference SQL (DuckDB dialect) for the dashboard jobs in `plans.dashboard`.

Each constant states, over views named after the stored tables, what the job
of the same name returns with its default parameters (party-list ballots, no
location filter). Tests run them in DuckDB and compare with the Spark jobs.
"""

# Python's str.strip() removes the Unicode White_Space characters, which in
# RE2 are \s plus \x0B, \x85 and the separators \p{Z}.
_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


_PL = "'แบบบัญชีรายชื่อ'"
_CON = "'แบบแบ่งเขต'"

FILTER_FACTS_SQL = f"""
SELECT v.location_key, v.election_type, v.candidate_key, v.party_key, v.votes_received, v.source_file, v.row_no,
       v.batch_id, l.year, l.province, l.area, l.unit, l.location_type, l.district, l.subdistrict
FROM votes v JOIN locations l ON v.location_key = l.lid
WHERE v.election_type = {_PL}
"""

FACET_VALUES_SQL = f"""
WITH v AS (
  SELECT DISTINCT {_trim('subdistrict')} AS value FROM locations
)
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM v WHERE value IS NOT NULL AND value <> '' AND lower(value) <> 'nan'
"""

_STATS = f"""
  SELECT s.*, l.year, l.province, l.area, l.unit, l.location_type, l.district, l.subdistrict
  FROM ballot_stats s JOIN locations l ON s.location_key = l.lid WHERE s.type = {_PL}
"""

BALLOT_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(total_voters), 0) AS BIGINT) AS total_voters,
       CAST(COALESCE(SUM(voters_turnout), 0) AS BIGINT) AS voters_turnout,
       CAST(COALESCE(SUM(valid_ballots), 0) AS BIGINT) AS valid_ballots,
       CAST(COALESCE(SUM(invalid_ballots), 0) AS BIGINT) AS invalid_ballots,
       CAST(COALESCE(SUM(blank_ballots), 0) AS BIGINT) AS blank_ballots
FROM ({_STATS}) s
"""


def _pct0(num: str, den: str) -> str:
    return f"CASE WHEN {den} > 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) * 100 ELSE 0.0 END"


BALLOT_RATES_SQL = f"""
WITH t AS ({BALLOT_TOTALS_SQL}), r AS (
  SELECT {_pct0('voters_turnout', 'total_voters')} AS turnout_rate,
         {_pct0('valid_ballots', 'voters_turnout')} AS valid_rate,
         {_pct0('invalid_ballots', 'voters_turnout')} AS invalid_rate,
         {_pct0('blank_ballots', 'voters_turnout')} AS blank_rate,
         valid_ballots + invalid_ballots + blank_ballots AS sum_turnout
  FROM t)
SELECT turnout_rate, valid_rate, invalid_rate, blank_rate, CAST(sum_turnout AS BIGINT) AS sum_turnout,
       valid_rate + invalid_rate + blank_rate AS sum_rate
FROM r
"""

BALLOT_COMPOSITION_SQL = f"""
WITH t AS ({BALLOT_TOTALS_SQL})
SELECT 'บัตรดี' AS type, valid_ballots AS count FROM t
UNION ALL SELECT 'บัตรเสีย', invalid_ballots FROM t
UNION ALL SELECT 'ไม่ลงคะแนน', blank_ballots FROM t
"""

PARTY_TOTALS_SQL = f"""
SELECT p.name AS party, CAST(SUM(v.votes_received) AS BIGINT) AS votes,
       CAST(row_number() OVER (ORDER BY SUM(v.votes_received) DESC, p.name) AS INTEGER) AS rank
FROM votes v JOIN locations l ON v.location_key = l.lid JOIN parties p ON v.party_key = p.pid
WHERE v.election_type = {_PL}
GROUP BY p.name
"""

CANDIDATE_TOTALS_SQL = f"""
SELECT c.name AS candidate, p.name AS party, CAST(SUM(v.votes_received) AS BIGINT) AS votes,
       CAST(row_number() OVER (ORDER BY SUM(v.votes_received) DESC, c.name, p.name) AS INTEGER) AS rank
FROM votes v JOIN locations l ON v.location_key = l.lid
     JOIN candidates c ON v.candidate_key = c.cid JOIN parties p ON c.party_number = p.pid
WHERE v.election_type = {_CON}
GROUP BY c.name, p.name
"""

PARTY_VOTES_BY_PLACE_SQL = f"""
SELECT {_trim('l.district')} AS district, {_trim('l.subdistrict')} AS subdistrict, p.name AS party,
       CAST(SUM(v.votes_received) AS BIGINT) AS votes
FROM votes v JOIN locations l ON v.location_key = l.lid JOIN parties p ON v.party_key = p.pid
WHERE v.election_type = {_PL}
GROUP BY 1, 2, 3
"""

CONSTITUENCY_VOTES_BY_PLACE_SQL = f"""
SELECT {_trim('l.district')} AS district, {_trim('l.subdistrict')} AS subdistrict, p.name AS party,
       CAST(SUM(v.votes_received) AS BIGINT) AS votes
FROM votes v JOIN locations l ON v.location_key = l.lid
     JOIN candidates c ON v.candidate_key = c.cid JOIN parties p ON c.party_number = p.pid
WHERE v.election_type = {_CON}
GROUP BY 1, 2, 3
"""

WINNER_BY_PLACE_SQL = f"""
SELECT district, subdistrict, party, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY district, subdistrict ORDER BY votes DESC, party) AS n
  FROM ({PARTY_VOTES_BY_PLACE_SQL}) x WHERE district IS NOT NULL AND subdistrict IS NOT NULL
) WHERE n = 1
"""

BALLOT_SURPLUS_SQL = f"""
WITH p AS (
  SELECT {_trim('district')} AS district, {_trim('subdistrict')} AS subdistrict,
         CAST(SUM(total_voters) AS BIGINT) AS total_voters,
         CAST(SUM(voters_turnout) + SUM(remaining_ballots) AS BIGINT) AS prepared_ballots
  FROM ({_STATS}) s GROUP BY 1, 2)
SELECT district, subdistrict, total_voters, prepared_ballots,
       prepared_ballots - total_voters AS diff, abs(prepared_ballots - total_voters) AS abs_diff,
       CASE WHEN prepared_ballots > total_voters THEN 'เกิน ' || format('{{:,}}', abs(prepared_ballots - total_voters))
            WHEN prepared_ballots < total_voters THEN 'ขาด ' || format('{{:,}}', abs(prepared_ballots - total_voters))
            ELSE 'พอดี 0' END AS outcome_text
FROM p
"""

RATES_BY_PLACE_SQL = f"""
WITH p AS (
  SELECT {_trim('district')} AS district, {_trim('subdistrict')} AS subdistrict,
         CAST(SUM(voters_turnout) AS BIGINT) AS num, CAST(SUM(total_voters) AS BIGINT) AS den
  FROM ({_STATS}) s GROUP BY 1, 2)
SELECT district, subdistrict, num, den,
       CASE WHEN den > 0 THEN round_even(CAST(num AS DOUBLE) / CAST(den AS DOUBLE) * 100 * 100, 0) / 100 ELSE 0.0 END AS value
FROM p
"""

COUNTS_BY_PLACE_SQL = f"""
SELECT {_trim('district')} AS district, {_trim('subdistrict')} AS subdistrict, CAST(SUM(voters_turnout) AS BIGINT) AS value
FROM ({_STATS}) s GROUP BY 1, 2
"""


def _by_level(level: str, value: str) -> str:
    return f"""
SELECT name, votes, CAST(row_number() OVER (ORDER BY votes DESC, name ASC NULLS LAST) AS INTEGER) AS rank FROM (
  SELECT {_trim(level)} AS name, CAST({value} AS BIGINT) AS votes FROM ({_STATS}) s GROUP BY 1)
"""


BLANK_BALLOTS_BY_LEVEL_SQL = _by_level("unit", "SUM(blank_ballots)")
NO_SHOWS_BY_LEVEL_SQL = _by_level("unit", "SUM(total_voters) - SUM(voters_turnout)")

UNIT_COUNTS_SQL = f"""
SELECT {_trim('subdistrict')} AS subdistrict, CAST(COUNT(DISTINCT unit) AS BIGINT) AS unit_count
FROM ({_STATS}) s GROUP BY 1
"""

RECONCILE_TOTALS_SQL = f"""
WITH t AS ({BALLOT_TOTALS_SQL}), s AS (SELECT CAST(COALESCE(SUM(votes), 0) AS BIGINT) AS sum_scores FROM ({PARTY_TOTALS_SQL}) x)
SELECT t.valid_ballots, s.sum_scores, s.sum_scores - t.valid_ballots AS diff,
       CASE WHEN t.valid_ballots > 0 THEN CAST(s.sum_scores AS DOUBLE) / CAST(t.valid_ballots AS DOUBLE) * 100 END AS percent
FROM t, s
"""

RECONCILE_BY_LEVEL_SQL = f"""
WITH sc AS (
  SELECT {_trim('l.district')} AS name, SUM(v.votes_received) AS s
  FROM votes v JOIN locations l ON v.location_key = l.lid WHERE v.election_type = {_PL} GROUP BY 1),
va AS (SELECT {_trim('district')} AS name, SUM(valid_ballots) AS v FROM ({_STATS}) s GROUP BY 1),
j AS (
  SELECT COALESCE(va.name, sc.name) AS name, CAST(COALESCE(va.v, 0) AS BIGINT) AS valid_ballots,
         CAST(COALESCE(sc.s, 0) AS BIGINT) AS sum_scores
  FROM va FULL OUTER JOIN sc ON va.name IS NOT DISTINCT FROM sc.name),
p AS (
  SELECT name, valid_ballots, sum_scores, sum_scores - valid_ballots AS diff,
         CASE WHEN valid_ballots > 0
              THEN round_even(CAST(sum_scores AS DOUBLE) / CAST(valid_ballots AS DOUBLE) * 100 * 100, 0) / 100 END AS percent
  FROM j)
SELECT *, CAST(row_number() OVER (ORDER BY percent DESC NULLS LAST, name ASC NULLS LAST) AS INTEGER) AS rank FROM p
"""

RANKING_TABLE_SQL = f"""
SELECT rank, party AS name, CAST(NULL AS VARCHAR) AS party, votes FROM ({PARTY_TOTALS_SQL}) x
"""

TOP_CONTESTANTS_SQL = f"SELECT * FROM ({RANKING_TABLE_SQL}) r WHERE rank <= 10"

TOP_UNITS_SQL = f"""
WITH u AS (
  SELECT name AS unit, votes,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(translate(name, '๐๑๒๓๔๕๖๗๘๙', '0123456789'), '([0-9]+)', 1), '') AS BIGINT), 0)
           AS unit_order
  FROM ({BLANK_BALLOTS_BY_LEVEL_SQL}) b)
SELECT CAST(row_number() OVER (ORDER BY votes DESC, unit_order, unit NULLS LAST) AS INTEGER) AS position, unit, votes, unit_order
FROM u ORDER BY position LIMIT 10
"""


def _per_unit(by_level_sql: str) -> str:
    return f"""
WITH b AS ({by_level_sql}), c AS ({UNIT_COUNTS_SQL}),
j AS (
  SELECT b.name AS subdistrict, b.votes, CAST(COALESCE(c.unit_count, 0) AS BIGINT) AS unit_count
  FROM b LEFT JOIN c ON b.name IS NOT DISTINCT FROM c.subdistrict),
r AS (
  SELECT subdistrict, unit_count,
         round_even(CASE WHEN unit_count > 0 THEN CAST(votes AS DOUBLE) / unit_count ELSE CAST(votes AS DOUBLE) END * 100, 0) / 100
           AS value
  FROM j)
SELECT CAST(row_number() OVER (ORDER BY value DESC, subdistrict NULLS LAST) AS INTEGER) AS position, subdistrict, value, unit_count
FROM r ORDER BY position LIMIT 10
"""


TOP_SUBDISTRICTS_PER_UNIT_SQL = _per_unit(_by_level("subdistrict", "SUM(blank_ballots)"))

_COORDS = f"""
  SELECT {_trim('district')} AS district, {_trim('subdistrict')} AS subdistrict, area, lat, lon FROM coordinates
"""

READ_COORDINATES_SQL = _COORDS

ATTACH_COORDINATES_SQL = f"""
SELECT b.*, c.area, c.lat, c.lon
FROM ({BALLOT_SURPLUS_SQL}) b JOIN ({_COORDS}) c ON b.district = c.district AND b.subdistrict = c.subdistrict
WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
"""

CONSTITUENCY_WINNERS_SQL = f"""
WITH pc AS (
  SELECT l.year, l.province, l.area, c.cid, c.name AS candidate, c.party_number, CAST(SUM(v.votes_received) AS BIGINT) AS votes
  FROM votes v JOIN locations l ON v.location_key = l.lid JOIN candidates c ON v.candidate_key = c.cid
  WHERE v.election_type = {_CON}
  GROUP BY 1, 2, 3, 4, 5, 6),
r AS (
  SELECT *, row_number() OVER w AS n, lead(votes) OVER w AS runner_up_votes,
         CAST(SUM(votes) OVER (PARTITION BY year, province, area) AS BIGINT) AS total_votes
  FROM pc WINDOW w AS (PARTITION BY year, province, area ORDER BY votes DESC, candidate, cid))
SELECT r.year, r.province, r.area, r.cid, r.candidate, p.name AS party, r.votes, r.runner_up_votes,
       r.votes - r.runner_up_votes AS margin, r.total_votes
FROM r LEFT JOIN parties p ON r.party_number = p.pid WHERE n = 1
"""

PARTY_LIST_TOTALS_BY_PROVINCE_SQL = f"""
WITH b AS (
  SELECT l.year, l.province, l.area, p.pid, p.name AS party, SUM(v.votes_received) AS votes
  FROM votes v JOIN locations l ON v.location_key = l.lid JOIN parties p ON v.party_key = p.pid
  WHERE v.election_type = {_PL} GROUP BY 1, 2, 3, 4, 5),
g AS (
  SELECT 'area' AS level, year, province, area, pid, party, votes FROM b
  UNION ALL SELECT 'province', year, province, NULL, pid, party, SUM(votes) FROM b GROUP BY year, province, pid, party
  UNION ALL SELECT 'year', year, NULL, NULL, pid, party, SUM(votes) FROM b GROUP BY year, pid, party)
SELECT level, year, province, area, pid, party, CAST(votes AS BIGINT) AS votes,
       CASE WHEN SUM(votes) OVER (PARTITION BY level, year, province, area) <> 0
            THEN CAST(votes AS DOUBLE) / CAST(SUM(votes) OVER (PARTITION BY level, year, province, area) AS DOUBLE) END AS share
FROM g
"""

TURNOUT_CHANGE_BY_PLACE_SQL = f"""
WITH r AS (
  SELECT l.province, {_trim('l.district')} AS district, {_trim('l.subdistrict')} AS subdistrict, l.year,
         s.voters_turnout, s.total_voters
  FROM ballot_stats s JOIN locations l ON s.location_key = l.lid
  WHERE s.type = {_PL} AND l.district IS NOT NULL AND l.subdistrict IS NOT NULL AND l.year IN ('2562', '2566')),
p AS (
  SELECT province, district, subdistrict,
    CASE WHEN SUM(CASE WHEN year = '2562' THEN total_voters END) > 0
         THEN CAST(SUM(CASE WHEN year = '2562' THEN voters_turnout END) AS DOUBLE)
              / CAST(SUM(CASE WHEN year = '2562' THEN total_voters END) AS DOUBLE) * 100 END AS turnout_y1,
    CASE WHEN SUM(CASE WHEN year = '2566' THEN total_voters END) > 0
         THEN CAST(SUM(CASE WHEN year = '2566' THEN voters_turnout END) AS DOUBLE)
              / CAST(SUM(CASE WHEN year = '2566' THEN total_voters END) AS DOUBLE) * 100 END AS turnout_y2
  FROM r GROUP BY 1, 2, 3)
SELECT *, turnout_y2 - turnout_y1 AS change FROM p
"""

COVERAGE_GAPS_SQL = f"""
WITH pl AS (
  SELECT {_trim('district')} AS district, {_trim('subdistrict')} AS subdistrict, CAST(COUNT(*) AS BIGINT) AS n_locations
  FROM locations WHERE district IS NOT NULL AND subdistrict IS NOT NULL GROUP BY 1, 2),
c AS (SELECT district, subdistrict, bool_or(lat IS NOT NULL AND lon IS NOT NULL) AS usable FROM ({_COORDS}) x GROUP BY 1, 2)
SELECT pl.district, pl.subdistrict, pl.n_locations,
       CASE WHEN c.district IS NULL THEN 'no_row' ELSE 'null_position' END AS reason
FROM pl LEFT JOIN c ON pl.district = c.district AND pl.subdistrict = c.subdistrict
WHERE c.district IS NULL OR NOT c.usable
"""

STORE_INTEGRITY_AUDIT_SQL = f"""
SELECT 'vote_unknown_location' AS check_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM votes
  WHERE location_key IS NULL OR location_key NOT IN (SELECT lid FROM locations WHERE lid IS NOT NULL)
UNION ALL SELECT 'stat_unknown_location', COUNT(*) FROM ballot_stats
  WHERE location_key IS NULL OR location_key NOT IN (SELECT lid FROM locations WHERE lid IS NOT NULL)
UNION ALL SELECT 'vote_unknown_party', COUNT(*) FROM votes WHERE election_type = {_PL}
  AND (party_key IS NULL OR party_key NOT IN (SELECT pid FROM parties WHERE pid IS NOT NULL))
UNION ALL SELECT 'vote_unknown_candidate', COUNT(*) FROM votes WHERE election_type <> {_PL}
  AND (candidate_key IS NULL OR candidate_key NOT IN (SELECT cid FROM candidates WHERE cid IS NOT NULL))
UNION ALL SELECT 'vote_key_conflict', COUNT(*) FROM votes WHERE (party_key IS NULL) = (candidate_key IS NULL)
UNION ALL SELECT 'candidate_unknown_party', COUNT(*) FROM candidates
  WHERE party_number IS NOT NULL AND party_number NOT IN (SELECT pid FROM parties WHERE pid IS NOT NULL)
UNION ALL SELECT 'fact_not_in_ledger', COUNT(*) FROM (SELECT source_file FROM ballot_stats UNION ALL SELECT source_file FROM votes) f
  WHERE source_file IS NULL OR source_file NOT IN (SELECT filename FROM ledger WHERE filename IS NOT NULL)
UNION ALL SELECT 'ledger_without_facts', COUNT(*) FROM ledger WHERE filename IS NULL OR filename NOT IN (
  SELECT source_file FROM ballot_stats WHERE source_file IS NOT NULL UNION SELECT source_file FROM votes WHERE source_file IS NOT NULL)
UNION ALL SELECT 'location_without_facts', COUNT(*) FROM locations WHERE lid IS NULL OR lid NOT IN (
  SELECT location_key FROM ballot_stats WHERE location_key IS NOT NULL
  UNION SELECT location_key FROM votes WHERE location_key IS NOT NULL)
"""

BALLOT_ARITHMETIC_AUDIT_SQL = """
WITH vs AS (SELECT location_key, election_type, CAST(SUM(votes_received) AS BIGINT) AS votes_sum FROM votes GROUP BY 1, 2),
f AS (
  SELECT s.source_file, s.location_key, s.type,
         s.valid_ballots + s.invalid_ballots + s.blank_ballots <> s.voters_turnout AS sum_mismatch,
         s.voters_turnout > s.total_voters AS over_turnout,
         (s.total_voters < 0 OR s.voters_turnout < 0 OR s.valid_ballots < 0 OR s.invalid_ballots < 0
          OR s.blank_ballots < 0 OR s.remaining_ballots < 0) AS negative,
         vs.votes_sum,
         vs.votes_sum IS NOT NULL AND vs.votes_sum <> s.valid_ballots AS votes_mismatch
  FROM ballot_stats s LEFT JOIN vs ON s.location_key = vs.location_key AND s.type = vs.election_type)
SELECT * FROM f WHERE sum_mismatch OR over_turnout OR negative OR votes_mismatch
"""


def _facet(level: str, where: str = "") -> str:
    return f"SELECT '{level}' AS level, {_trim(level)} AS value FROM locations {where}"


_DOMESTIC = "WHERE location_type = 'ในเขต'"

CASCADING_FACETS_SQL = f"""
WITH c AS (
  {_facet('year', _DOMESTIC)} UNION ALL {_facet('province', _DOMESTIC)} UNION ALL {_facet('area', _DOMESTIC)}
  UNION ALL {_facet('district')} UNION ALL {_facet('subdistrict')} UNION ALL {_facet('unit')}),
d AS (SELECT DISTINCT level, value FROM c WHERE value IS NOT NULL AND value <> '' AND lower(value) <> 'nan')
SELECT level, value, CAST(row_number() OVER (PARTITION BY level ORDER BY value) AS INTEGER) AS position FROM d
"""

_RATE_POINTS = f"""
  SELECT r.*, c.area, c.lat, c.lon
  FROM ({RATES_BY_PLACE_SQL}) r JOIN ({_COORDS}) c ON r.district = c.district AND r.subdistrict = c.subdistrict
  WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL
"""

MAP_CENTER_SQL = f"SELECT avg(lat) AS lat, avg(lon) AS lon FROM ({_RATE_POINTS}) p"

GEO_JOIN_AUDIT_SQL = f"""
WITH w AS ({WINNER_BY_PLACE_SQL}),
m AS (SELECT w.*, c.lat, c.lon FROM w JOIN ({_COORDS}) c ON w.district = c.district AND w.subdistrict = c.subdistrict)
SELECT 'raw' AS stage, CAST(COUNT(*) AS BIGINT) AS n_rows FROM ({PARTY_VOTES_BY_PLACE_SQL}) x
UNION ALL SELECT 'winners', COUNT(*) FROM w
UNION ALL SELECT 'merged', COUNT(*) FROM m
UNION ALL SELECT 'final', COUNT(*) FROM m JOIN icons i ON m.party = i.party WHERE m.lat IS NOT NULL AND m.lon IS NOT NULL
"""

UNIT_VOTE_SHARES_SQL = f"""
WITH f AS (
  SELECT v.location_key, v.election_type,
         CASE WHEN v.election_type = {_PL} THEN CAST(v.party_key AS VARCHAR) ELSE v.candidate_key END AS key, v.votes_received
  FROM votes v WHERE v.location_key IN (SELECT lid FROM locations)),
p AS (SELECT location_key, election_type, key, SUM(votes_received) AS votes FROM f GROUP BY 1, 2, 3)
SELECT p.location_key, p.election_type, p.key,
       CASE WHEN p.election_type = {_PL} THEN pa.name ELSE c.name END AS contestant,
       CAST(p.votes AS BIGINT) AS votes,
       CASE WHEN SUM(p.votes) OVER w <> 0 THEN CAST(p.votes AS DOUBLE) / CAST(SUM(p.votes) OVER w AS DOUBLE) END AS share
FROM p LEFT JOIN parties pa ON p.key = CAST(pa.pid AS VARCHAR) LEFT JOIN candidates c ON p.key = c.cid
WINDOW w AS (PARTITION BY p.location_key, p.election_type)
"""

WINNING_PARTIES_WITHOUT_ICON_SQL = f"""
SELECT DISTINCT w.party
FROM ({WINNER_BY_PLACE_SQL}) w JOIN ({_COORDS}) c ON w.district = c.district AND w.subdistrict = c.subdistrict
WHERE w.party NOT IN (SELECT party FROM icons WHERE content IS NOT NULL)
"""
