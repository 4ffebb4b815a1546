"""OCR reading and validation on small forms built here (all names and counts are made up)."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark import labels
from tallyspark.functions.thai_numbers import correct_number_word, spell_number, words_to_number
from tallyspark.operators import ocr, validate
from tallyspark.plans import ocr_jobs
from tallyspark.plans.ocr_jobs import OcrPlan
from tallyspark.session import work_root

PL, CON = labels.PARTY_LIST, labels.CONSTITUENCY
UNIT = "ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1"

PAGE1 = """ผู้มีสิทธิ จำนวน 1,205 คน (หนึ่งพันสองร้อยห้า)
มาแสดงตน จำนวน ๗๕๗ คน (เจ็ดร้อยห้าสิบเจ็ค)
<table><tr><th>หมายเลข</th><th>พรรค</th><th>คะแนน</th></tr>
<tr><td>๑.</td><td>พรรคก</td><td colspan="2">๑๒ (สิบสอง)</td></tr>
<tr><td>2</td><td>พรรคข</td><td>21</td><td>(ยี่สิบเอ็ด)</td></tr>
<tr><td>3</td><td>พรรคค</td><td colspan="2">- (ห้า)</td></tr>
<tr><td>4</td><td>พรรคง</td><td>1O</td><td>(สิบ)</td></tr>
<tr><td>รวม</td><td></td><td>33</td></tr></table>"""


def body(text, success=True, natural=False):
    content = json.dumps({"natural_text": text}) if natural else text
    return json.dumps({"results": [{"success": success, "filename": "page_1.jpg", "error": None if success else "blurred",
                                    "message": {"choices": [{"message": {"content": content}}]} if success else None}]})


def templates(spark):
    rows = [(PL, None, None, labels.CHECK, i + 1, lbls[0], None) for i, (_, lbls) in enumerate(labels.CHECK_ITEMS)]
    rows += [(PL, None, None, labels.SCORES, n, f"พรรค{n}", f"พรรค{n}") for n in range(1, 6)]
    return spark.createDataFrame(rows, "election_type string, province string, area string, section string, item_no int, label string, party string")


def responses(spark, rows):
    return spark.createDataFrame(rows, "form_id string, page_no int, status int, requested_at timestamp, body string")


T = dt.datetime(2023, 5, 20, 10, 0)


def test_unwrap_and_latest_text(spark):
    fid = f"{UNIT}_{PL}"
    rows = [
        (fid, 1, 500, T, '{"error": "rate limit"}'),
        (fid, 1, 200, T + dt.timedelta(minutes=1), body("old")),
        (fid, 1, 200, T + dt.timedelta(minutes=2), body(PAGE1, natural=True)),
        (fid, 2, 200, T, body("x", success=False)),
        (fid, 3, 200, T, "not json"),
    ]
    un = ocr.unwrap_ocr_responses(responses(spark, rows))
    got = sorted((r.page_no, r.text is None, list(r.errors)) for r in un.collect())
    assert got[0] == (1, False, []) and got[2] == (1, True, [])
    assert (2, False, ["page_1.jpg: blurred"]) in got
    assert (3, True, []) in got
    latest = {r.page_no: r.text for r in ocr.latest_page_text(un).collect()}
    assert latest[1] == PAGE1 and latest[2] == ""


def _plan(spark, text=PAGE1):
    fid = f"{UNIT}_{PL}"
    resp = responses(spark, [(fid, 1, 200, T, body(text))])
    manifest = spark.createDataFrame([(UNIT, "/s/a.pdf", 4)], "unit_id string, path string, n_pages int")
    return OcrPlan(resp, manifest, templates(spark))


def test_example_page_readings(spark):
    p = _plan(spark)
    checks = {r.item_no: (r.digit, r.word, r.n_matches) for r in p.check_items.collect()}
    assert checks[1] == (1205, "หนึ่งพันสองร้อยห้า", 2) and checks[2][0] == 757
    scores = {r.item_no: (r.digit_text, r.word) for r in p.scores.collect()}
    assert scores == {1: ("12", "สิบสอง"), 2: ("21", "ยี่สิบเอ็ด"), 3: ("", ""), 4: ("1O", "สิบ")}
    entries = {(r.section, r.item_no): (r.digit, r.word, r.recovered) for r in p.recovered.collect()}
    assert entries[(labels.CHECK, 2)][1] == "เจ็ดร้อยห้าสิบเจ็ด"
    assert entries[(labels.SCORES, 3)] == (0, "", False)
    assert entries[(labels.SCORES, 4)] == (10, "สิบ", True)
    assert entries[(labels.SCORES, 5)] == (0, "", False)
    assert entries[(labels.CHECK, 8)] == (0, "", False)
    assert len(entries) == 8 + 5


def test_digit_word_mismatches(spark):
    rows = [("f", labels.SCORES, 1, "12", "สิบสาม"), ("f", labels.SCORES, 2, "12", ""), ("f", labels.SCORES, 3, "0", "ห้า"),
            ("f", labels.SCORES, 4, "12", "สิบสอง")]
    entries = spark.createDataFrame(rows, "form_id string, section string, item_no int, digit_text string, word string")
    entries = entries.selectExpr("*", "'x' as label", "'y' as party")
    got = {r.item_no: r.expected for r in validate.digit_word_mismatches(validate.checked_entries(entries)).collect()}
    assert got == {1: "สิบสอง", 2: "สิบสอง"}


def test_cells_of_unusual_markup(spark):
    page = (
        "<TABLE ><TR><TD >7.</TD ><td class='a'><b>พรรค</b>&nbsp;ก &amp; ข\u3000</td ><td ColSpan = '2'>\u00a05 (ห้า)</td>after</tr>"
        "<tr><td>8<td>พรรค<td>9</tr>x</table> <tr><td>1</td></table><td>2</td><td>3</td>"
    )
    pages = spark.createDataFrame([(f"{UNIT}_{PL}", 1, page)], "form_id string, page_no int, html string")
    rows = {r.item_no: (r.cells, r.colspans) for r in ocr.extract_table_rows(pages).collect()}
    assert rows == {7: (["7.", "พรรค ก & ข", "5 (ห้า)"], [1, 1, 2]), 8: (["8", "พรรค", "9"], [1, 1, 1])}


def test_ballot_type_is_read_in_one_step(spark):
    """A pattern that looks for the end of the id from each of its characters takes most of a job's time."""
    rows = spark.createDataFrame([(f"{UNIT}_{PL}",)], "form_id string").select(ocr.form_type(F.col("form_id")).alias("t"))
    assert rows.first().t == PL
    assert "regexp" not in rows._jdf.queryExecution().analyzed().toString()


def test_counts_are_spelled_once_each(spark):
    checked = _plan(spark).checked
    plan = validate.digit_word_mismatches(checked)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("lpad(" in line for line in filters)  # spelling starts with padding


def _verdict_entries(spark, valid, invalid, vote_sum, form):
    # allocated 120, remaining 20, used 100, blank 4
    check = {3: 120, 4: 100, 5: valid, 6: invalid, 7: 4, 8: 20, 1: 200, 2: 100}
    rows = [(form, labels.CHECK, k, str(v), "") for k, v in check.items()]
    rows += [(form, labels.SCORES, 1, str(vote_sum), "")]
    return rows


def test_few_words_and_forms_are_worked_on_by_several_tasks(spark):
    words = spark.createDataFrame([(f"หนึ่งร้อย{w}",) for w in labels.DIGIT_WORDS for _ in range(3)], "word string")
    assert validate.word_corrections(words).select(F.spark_partition_id()).distinct().count() > 1
    p = _plan(spark)
    p.__dict__["pages"] = spark.createDataFrame([(f"{UNIT}_{PL}", 1, "", "")], "form_id string, page_no int, head string, html string")
    assert "REPARTITION_BY_NUM" in p.entries._jdf.queryExecution().executedPlan().toString()


def test_verdicts(spark):
    cases = [(90, 6, 90, "OK", "OK"), (80, 6, 90, "case3", "case1"), (90, 6, 85, "case2", "case2"),
             (90, 9, 90, "case1", "case3"), (80, 6, 70, "case3", "case4")]
    rows = []
    for i, (v, inv, s, _, _) in enumerate(cases):
        rows += _verdict_entries(spark, v, inv, s, f"u{i}_{PL}")
        rows += _verdict_entries(spark, v, inv, s, f"u{i}_{CON}")
    entries = spark.createDataFrame(rows, "form_id string, section string, item_no int, digit_text string, word string")
    rec = validate.recover_digits(validate.checked_entries(entries.selectExpr("*", "'l' as label", "'p' as party")))
    party = {r.form_id: r.verdict for r in validate.diagnose_party_forms(rec).collect()}
    cand = {r.form_id: (r.verdict, r.suggested_valid) for r in validate.diagnose_candidate_forms(rec).collect()}
    for i, (_, _, _, pv, cv) in enumerate(cases):
        assert party[f"u{i}_{PL}"] == pv
        assert cand[f"u{i}_{CON}"][0] == cv
    assert cand[f"u1_{CON}"][1] == 90


def test_repair_candidates(spark):
    rows = _verdict_entries(spark, 300, 6, 1205, f"u_{PL}")
    entries = spark.createDataFrame(rows, "form_id string, section string, item_no int, digit_text string, word string")
    rec = validate.recover_digits(validate.checked_entries(entries.selectExpr("*", "'l' as label", "'p' as party")))
    repairs = validate.suggest_digit_repairs(rec, validate.diagnose_party_forms(rec)).collect()
    assert [list(r.candidates) for r in repairs] == [[1, 5, 12, 120, 205]]


def test_word_corrections(spark):
    words = ["(ศูนธ์)", "……", "หนึ่งรอยเจ็ดสิบสี่", "หมึ่งสอง", "สี่สิบ ห้า"]
    df = spark.createDataFrame([(w,) for w in words], "w string").select("w", correct_number_word("w").alias("c"))
    got = {r.w: r.c for r in df.collect()}
    assert got == {"(ศูนธ์)": "ศูนย์", "……": "……", "หนึ่งรอยเจ็ดสิบสี่": "หนึ่งร้อยเจ็ดสิบสี่", "หมึ่งสอง": "หมื่นสอง", "สี่สิบ ห้า": "สี่สิบห้า"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**62), min_size=20, max_size=60))
def test_spelling_round_trip(spark, numbers):
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    back = df.select("n", words_to_number(spell_number("n")).alias("m")).collect()
    assert all(r.n == r.m for r in back)


def test_words_to_number_rejects_malformed(spark):
    cases = {"เอ็ด": None, "ล้าน": None, "สิบสิบ": None, "ร้อยสิบเอ็ด": 111, "หนึ่งล้านเอ็ด": 1000001, "": None, "abc": None}
    df = spark.createDataFrame([(k,) for k in cases], "w string").select("w", words_to_number("w").alias("v"))
    assert {r.w: r.v for r in df.collect()} == cases


def test_exported_sheets_load_back_as_counts(spark):
    from tallyspark.operators import export
    from tallyspark.plans.loading import LoadPlan

    p = _plan(spark)
    entries = p.read_entries
    # The two rendered sheets are tiny; loading them starts from their text.
    sheets = [(r.source_file, r.content) for r in export.export_sheets(entries).collect()]
    files = spark.createDataFrame(
        [(f"/exported/{name}", len(text.encode()), T, bytearray(text.encode())) for name, text in sheets],
        "path string, size long, modified_at timestamp, content binary",
    )
    empty = {
        "ledger": "filename string, processed_at timestamp",
        "locations": "lid string, year string, province string, area string, unit string, location_type string, district string, subdistrict string",
        "parties": "pid long, name string",
        "candidates": "cid string, candidate_number int, name string, party_number long",
    }
    tables = {k: spark.createDataFrame([], v) for k, v in empty.items()}
    plan = LoadPlan(files, tables["ledger"], tables["locations"], tables["parties"], tables["candidates"])
    digits = {(r.section, r.item_no): r.digit for r in entries.collect()}
    votes = {r.party_key: r.votes_received for r in plan.votes.collect()}
    assert votes == {n: digits[(labels.SCORES, n)] or 0 for n in range(1, 6)}
    stats = plan.ballot_stats.collect()
    assert len(stats) == 1
    assert (stats[0].total_voters, stats[0].voters_turnout) == (digits[(labels.CHECK, 1)], digits[(labels.CHECK, 2)])
    assert {r.status for r in plan.status.collect()} == {"loaded"}


def _long_unit_files(spark, tmp_path, job):
    """Names of the sheets that `job` reports as found, and those on disk, for a made-up unit whose sheet names exceed 255 bytes."""
    unit = f"ก_เขต1_อำเภอ{'ข' * 40}_ตำบลค_หน่วยที่1"
    responses(spark, [(f"{unit}_{PL}", 1, 200, T, body(PAGE1))]).write.parquet(f"{tmp_path}/ocr_responses.parquet")
    spark.createDataFrame([(unit, "/s/a.pdf", 4)], "unit_id string, path string, n_pages int").write.parquet(f"{tmp_path}/manifest.parquet")
    templates(spark).write.parquet(f"{tmp_path}/templates.parquet")
    before = set(Path(work_root(spark).removeprefix("file:")).glob("*"))
    found = {r.source_file for r in job(spark, str(tmp_path)).where("found").collect()}
    made = set(Path(work_root(spark).removeprefix("file:")).glob("*")) - before
    paths = [str(f).replace("+/", "") for folder in made for f in folder.rglob("*.csv") if f.is_file()]
    return found, {p.rsplit("/", 1)[1] for p in paths}


def test_publishing_sheets_with_long_names(spark, tmp_path):
    found, on_disk = _long_unit_files(spark, tmp_path, ocr_jobs.publish_sheets)
    assert len(found) == 2 and max(len(n.encode()) for n in found) > 255 and on_disk == found


def test_exporting_forms_with_long_names(spark, tmp_path):
    found, on_disk = _long_unit_files(spark, tmp_path, ocr_jobs.ocr_forms_to_sheets)
    assert len(found) == 2 and max(len(n.encode()) for n in found) > 255 and on_disk == found
