"""Edge cases of sheet reading and set-based loading, on small rows built here."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.counts import coerce_count, count_was_coerced
from tallyspark.operators import load as L
from tallyspark.plans.loading import LoadPlan
from tallyspark.sources import sheets

PL, CON = labels.PARTY_LIST, labels.CONSTITUENCY
BOM = "\ufeff"
T0 = dt.datetime(2023, 5, 14, 8, 0, 0)


def sheet_rows(spark, files):
    """(path, text or bytes) pairs as a sheet_files table."""
    rows = []
    for i, (path, body) in enumerate(files):
        data = body if isinstance(body, bytes) else body.encode("utf-8")
        rows.append((path, len(data), T0 + dt.timedelta(minutes=i), bytearray(data)))
    return spark.createDataFrame(rows, "path string, size long, modified_at timestamp, content binary")


def test_coerce_counts(spark):
    values = ["1,200", "12.9", "-3.7", "1e3", "๑๒", None, "", "abc", "12d", "inf", " 7 ", "1_000", "9" * 30]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", coerce_count("v").alias("c"), count_was_coerced("v").alias("k"))
    got = {r.v: (r.c, r.k) for r in df.collect()}
    assert got["1,200"] == (1200, False)
    assert got["12.9"] == (12, False)
    assert got["-3.7"] == (-3, False)
    assert got["1e3"] == (1000, False)
    assert got["๑๒"] == (12, False)
    assert got[None] == (0, True)
    assert got[""] == (0, True)
    assert got["abc"] == (0, True)
    assert got["12d"] == (0, True)
    assert got["inf"] == (0, True)
    assert got[" 7 "] == (7, False)
    assert got["1_000"] == (1000, False)
    assert got["9" * 30] == (0, True)


def test_parse_sheet_names(spark):
    names = [
        f"ก_เขต10_อำเภอข_ตำบลค_หน่วยที่18_{CON}_check.csv",
        f"ก_เขต10_{labels.OUTSIDE_MARK}_ชุดที่3_{CON}_check.csv",
        f"จังหวัดก_เขตเลือกตั้งที่2_{labels.OUTSIDE_MARK}_ศูนย์หนึ่ง_ชุดที่4_{PL}_ผลคะแนน.csv",
        "a_b_c_check.csv",
        f"ก_เขต1_อำเภอข_{PL}_check.csv",
    ]
    df = spark.createDataFrame([(f"/x/{n}", n) for n in names], "path string, source_file string")
    got = {r.source_file: r for r in sheets.parse_sheet_names(df).collect()}
    a = got[names[0]]
    assert (a.ok, a.province, a.area, a.district, a.subdistrict, a.unit, a.election_type, a.file_type) == (
        True, "ก", "10", "ข", "ค", "18", CON, "check"
    )
    b = got[names[1]]
    assert (b.is_outside, b.district, b.subdistrict, b.unit) == (True, "", "", "3")
    c = got[names[2]]
    assert (c.province, c.area, c.unit, c.election_type, c.file_type) == ("ก", "2", "4", PL, labels.SCORES)
    assert got[names[3]].ok is False and got[names[3]].province is None
    assert got[names[4]].suspect is True


def test_read_sheets_binds_by_header(spark):
    name = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{CON}_{labels.SCORES}.csv"
    # Columns reordered, a quoted newline, CRLF endings and a blank line.
    body = BOM + 'คะแนน,พรรค,หมายเลข,ชื่อผู้สมัคร\r\n12,พรรคก,1,"นายก\r\nข"\r\n\r\n,พรรคข,2,นางค\r\n'
    df = sheets.read_sheets(sheet_rows(spark, [(f"/t/{name}", body)])).orderBy("row_no").collect()
    assert [(r.row_no, r.number, r.name, r.party, r.value) for r in df] == [
        (0, "1", "นายก\r\nข", "พรรคก", "12"),
        (1, "2", "นางค", "พรรคข", None),
    ]


def test_undecodable_and_unknown_kinds_give_no_lines(spark):
    tis620 = "รายการ,ตัวเลข\nบัตรดี,5\n".encode("tis-620")
    files = [
        (f"/t/ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{PL}_check.csv", tis620),
        (f"/t/ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{PL}_other.csv", "a,b\n1,2\n"),
        ("/t/notes.CSV", "x\n1\n"),
    ]
    assert sheets.read_sheets(sheet_rows(spark, files)).count() == 0
    assert sheets.discover_sheets(sheet_rows(spark, files)).count() == 2


def _plan(spark, files, ledger=(), parties=(), candidates=()):
    sf = sheet_rows(spark, files)
    led = spark.createDataFrame([(n, T0) for n in ledger], "filename string, processed_at timestamp")
    locs = spark.createDataFrame([], "lid string, year string, province string, area string, unit string, location_type string, district string, subdistrict string")
    par = spark.createDataFrame(list(parties), "pid long, name string")
    cand = spark.createDataFrame(list(candidates), "cid string, candidate_number int, name string, party_number long")
    return LoadPlan(sf, led, locs, par, cand)


def check_sheet(lines):
    return BOM + "รายการ,ตัวเลข\n" + "".join(f"{a},{b}\n" for a, b in lines)


def test_pivot_check_sheets_label_rules(spark):
    eligible_main, eligible_alt = labels.CHECK_ITEMS[0][1]
    name = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{PL}_check.csv"
    lines = [(eligible_main, ""), (eligible_alt, "500"), ("บัตรดี", "10"), ("บัตรดี", "20"), ("บัตรเสีย", '"1,205"')]
    plan = _plan(spark, [(f"/t/{name}", check_sheet(lines))])
    row = plan.check_pivot.collect()[0]
    # A present label with an empty value wins over the alternative; the last duplicate wins.
    assert (row.eligible, row.valid, row.invalid, row.blank) == (0, 20, 1205, 0)


def test_ballot_stats_turnout_rules(spark):
    showed = labels.CHECK_ITEMS[1][1][0]
    used = labels.CHECK_ITEMS[3][1][0]
    eligible = labels.CHECK_ITEMS[0][1][0]
    dom = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{PL}_check.csv"
    out = f"ก_เขต1_{labels.OUTSIDE_MARK}_ชุดที่2_{PL}_check.csv"
    files = [
        (f"/t/{dom}", check_sheet([(eligible, "400"), (showed, "0"), (used, "300")])),
        (f"/t/{out}", check_sheet([(eligible, "900"), (used, "300")])),
    ]
    got = {r.source_file: r for r in _plan(spark, files).ballot_stats.collect()}
    assert (got[dom].voters_turnout, got[dom].total_voters, got[dom].location_key) == (300, 400, "2566-ก-1-ข-ค-1")
    assert (got[out].voters_turnout, got[out].total_voters, got[out].location_key) == (300, 300, "2566-ก-1-2")


def test_resolve_party_names_prefers_exact_then_shortest(spark):
    parties = spark.createDataFrame([(1, "พรรคคกข"), (2, "พรรคกข"), (3, "พรรคขค")], "pid long, name string")
    texts = spark.createDataFrame([("กข",), ("พรรคขค",), ("",), ("ซ%",)], "party_text string")
    got = {r.party_text: (r.pid, r.match_kind) for r in L.resolve_party_texts(texts, parties).collect()}
    assert got["กข"] == (2, "contains")
    assert got["พรรคขค"] == (3, "exact")
    assert got[""] == (None, "none")
    assert got["ซ%"] == (None, "none")


def cand_sheet(rows):
    return BOM + "หมายเลข,ชื่อผู้สมัคร,พรรค,คะแนน\n" + "".join(f"{n},{c},{p},{v}\n" for n, c, p, v in rows)


def test_very_long_party_names(spark):
    long = "ก" * 60_000 + "พลัง" + "ข" * 60_000
    texts = spark.createDataFrame([(long,), ("พลัง",), ("พรรคไทย",)], "party_text string")
    parties = spark.createDataFrame([(5, long), (7, "ไทยเดิม")], "pid long, name string")
    got = {r.party_text: (r.pid, r.match_kind) for r in L.resolve_party_texts(texts, parties).collect()}
    assert got == {long: (5, "exact"), "พลัง": (5, "contains"), "พรรคไทย": (7, "contains")}


def test_build_candidates_first_party_wins_and_fills(spark):
    a = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{CON}_{labels.SCORES}.csv"
    b = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่2_{CON}_{labels.SCORES}.csv"
    files = [
        (f"/t/{a}", cand_sheet([(1, "นายหนึ่ง", "ไม่มี", 5), (2, "นางสอง", "พรรคจ", 3)])),
        (f"/t/{b}", cand_sheet([(1, "นายหนึ่ง", "พรรคง", 4), (1, " นายหนึ่ง ", "พรรคจ", 1), (3, "นายสาม", "พรรคง", 2)])),
    ]
    parties = [(4, "พรรคง"), (5, "พรรคจ")]
    stored = [("c3", 3, "นายสาม", None)]
    plan = _plan(spark, files, parties=parties, candidates=stored)
    got = {(r.name, r.candidate_number): r for r in plan.candidate_changes.collect()}
    assert got[("นายหนึ่ง", 1)].party_number == 4 and got[("นายหนึ่ง", 1)].action == "new"
    assert got[("นางสอง", 2)].party_number == 5
    assert got[("นายสาม", 3)].cid == "c3" and got[("นายสาม", 3)].action == "filled"
    votes = plan.candidate_votes.collect()
    assert len(votes) == 5 and all(v.candidate_key is not None for v in votes)


def test_quarantine_and_status(spark):
    good = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{PL}_{labels.SCORES}.csv"
    nocol = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่2_{PL}_{labels.SCORES}.csv"
    header_only = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่3_{PL}_{labels.SCORES}.csv"
    done = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่4_{PL}_check.csv"
    files = [
        (f"/a/{good}", BOM + "หมายเลข,ชื่อพรรค,คะแนน\n1,พรรคก,3\n2,พรรคข,0\n"),
        (f"/b/{good}", BOM + "หมายเลข,ชื่อพรรค,คะแนน\n1,พรรคก,9\n"),
        (f"/a/{nocol}", BOM + "หมายเลข,ชื่อพรรค\n1,พรรคก\n"),
        (f"/a/{header_only}", BOM + "หมายเลข,ชื่อพรรค\n"),
        ("/a/a_b_c_check.csv", check_sheet([])),
        (f"/a/{done}", check_sheet([])),
    ]
    plan = _plan(spark, files, ledger=[done])
    status = {r.path: (r.status, r.n_rows) for r in plan.status.collect()}
    assert status[f"/a/{good}"] == ("loaded", 2)
    assert status[f"/b/{good}"] == ("duplicate", 0)
    assert status[f"/a/{nocol}"] == ("failed", 0)
    assert status[f"/a/{header_only}"] == ("loaded", 0)
    assert status["/a/a_b_c_check.csv"] == ("rejected", 0)
    assert status[f"/a/{done}"] == ("skipped", 0)
    assert {r.filename for r in plan.ledger_rows.collect()} == {good, header_only}
    assert {r.filename for r in plan.failures.collect()} == {nocol, "a_b_c_check.csv"}
    votes = plan.votes.orderBy("row_no").collect()
    assert [(v.party_key, v.votes_received) for v in votes] == [(1, 3), (2, 0)]


def test_csv_records_as_python_reads_them(spark):
    """Files with and without quotes give the records of Python's csv module, few files at a time in Python."""
    texts = ["", "\n", "a,b\r\nc,\r\r,\n\n , x\n", "a\x0b,b\x85c ,d\n\te", "a,\"b,\nc\"\r\n\"\"\"q\"\"\",x\n\n", "a\"b,c", None, ",", "\x00,1\n2"]
    want = [None if t is None else [r for r in csv.reader(io.StringIO(t, newline="")) if r] for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", sheets.csv_records(F.col("text")).alias("r"))
    assert [r.r for r in df.orderBy("k").collect()] == want
    assert "ArrowEvalPython" not in df._jdf.queryExecution().executedPlan().toString()
