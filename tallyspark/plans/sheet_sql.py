"""Reference SQL (DuckDB dialect) for the file-level loading jobs in `plans.sheet_jobs`.

Each constant states, over views named after the tables, what the job of the
same name returns. Tests run them in DuckDB and compare with the Spark jobs.
"""

from tallyspark.plans.dashboard_sql import _trim

_MARK = "'ล่วงหน้านอกเขตและนอกราชอาณาจักร'"

DISCOVER_SHEETS_SQL = """
SELECT path, regexp_extract(path, '([^/]*)$', 1) AS source_file,
       CAST(CASE WHEN contains(regexp_extract(path, '([^/]*)$', 1), 'แบบบัญชีรายชื่อ_ผลคะแนน') THEN 0
                 WHEN contains(regexp_extract(path, '([^/]*)$', 1), 'แบบบัญชีรายชื่อ') THEN 1 ELSE 2 END AS INTEGER) AS priority
FROM sheet_files WHERE ends_with(path, '.csv')
"""

SKIP_PROCESSED_FILES_SQL = f"""
SELECT source_file, min(path) AS path, min(priority) AS priority
FROM ({DISCOVER_SHEETS_SQL}) d
WHERE source_file NOT IN (SELECT filename FROM ledger WHERE filename IS NOT NULL)
GROUP BY source_file
"""


def _minus(x: str, *tokens: str) -> str:
    for t in tokens:
        x = f"replace({x}, '{t}', '')"
    return _trim(x)


PARSE_SHEET_NAMES_SQL = f"""
WITH s AS (
  SELECT path, source_file, string_split(regexp_replace(source_file, '\\.csv$', ''), '_') AS p
  FROM ({DISCOVER_SHEETS_SQL}) d),
f AS (SELECT *, len(p) >= 5 AS ok, p[3] = {_MARK} AS outside FROM s)
SELECT path, source_file, ok,
  CASE WHEN ok THEN {_minus('p[1]', 'จังหวัด')} END AS province,
  CASE WHEN ok THEN {_minus('p[2]', 'เขตเลือกตั้งที่', 'เขตเลือกตั้ง', 'เขต')} END AS area,
  CASE WHEN ok THEN CASE WHEN outside THEN '' ELSE {_minus('p[3]', 'อำเภอ')} END END AS district,
  CASE WHEN ok THEN CASE WHEN outside THEN '' ELSE {_minus('p[4]', 'ตำบล')} END END AS subdistrict,
  CASE WHEN ok THEN CASE WHEN outside THEN {_minus('p[len(p) - 2]', 'ชุดที่')} ELSE {_minus('p[5]', 'หน่วยที่')} END END AS unit,
  CASE WHEN ok THEN {_trim('p[len(p) - 1]')} END AS election_type,
  CASE WHEN ok THEN {_trim('p[len(p)]')} END AS file_type,
  CASE WHEN ok THEN outside END AS is_outside,
  CASE WHEN ok THEN '2566' END AS year,
  ok AND NOT outside AND len(p) < 7 AS suspect
FROM f
"""

ROUTE_DOCUMENTS_SQL = """
WITH m AS (SELECT DISTINCT unit_id, path, n_pages FROM manifest WHERE n_pages IS NOT NULL),
t AS (SELECT unit_id, path, CASE WHEN n_pages = 4 THEN 'แบบบัญชีรายชื่อ' ELSE 'แบบแบ่งเขต' END AS election_type FROM m),
c AS (SELECT unit_id, election_type, max(path) AS path FROM t GROUP BY 1, 2)
SELECT unit_id || '_' || election_type AS form_id, unit_id, election_type, path, CAST(page_no AS INTEGER) AS page_no
FROM c, unnest(CASE WHEN election_type = 'แบบบัญชีรายชื่อ' THEN [1, 2, 3] ELSE [1] END) AS u(page_no)
"""

OCR_REQUEST_STATUS_SQL = f"""
WITH r AS ({ROUTE_DOCUMENTS_SQL}),
a AS (
  SELECT form_id, page_no, COUNT(*) AS attempts,
         bool_or(status = 200 AND body IS NOT NULL AND json_valid(body)) AS usable, max(requested_at) AS last_requested_at
  FROM ocr_responses GROUP BY 1, 2),
p AS (SELECT form_id, page_no FROM r UNION SELECT form_id, page_no FROM a)
SELECT p.form_id, p.page_no, CAST(COALESCE(a.attempts, 0) AS BIGINT) AS attempts,
       CASE WHEN a.usable THEN 'ok' WHEN a.attempts > 0 THEN 'failed' ELSE 'missing' END AS state,
       a.last_requested_at
FROM p LEFT JOIN a ON p.form_id = a.form_id AND p.page_no = a.page_no
"""
