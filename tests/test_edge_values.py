"""Odd values that must neither stop a job nor shift its results. All rows are made up for the test."""

from __future__ import annotations

from tallyspark import labels
from tallyspark.operators import aggregates, load, ocr
from tallyspark.sources import files, sheets


def test_cell_longer_than_csv_default(spark):
    cell = "x" * 200_000
    path = f"/a/ก_เขต1_อำเภอข_ตำบลค_หน่วยที่1_{labels.PARTY_LIST}_{labels.CHECK}.csv"
    content = f'{labels.CHECK_LABEL_COL},{labels.CHECK_VALUE_COL}\n"{cell}",7\n'.encode()
    df = spark.createDataFrame([(path, content)], "path string, content binary")
    assert [(r.label, r.value) for r in sheets.read_sheets(df).collect()] == [(cell, "7")]


def test_page_split_after_emoji(spark):
    pages = spark.createDataFrame([("f", 1, "😀😀 a\nb<TABLE x><tr>")], "form_id string, page_no int, text string")
    row = ocr.split_ocr_pages(pages).first()
    assert (row["head"], row["html"]) == ("😀😀 a\nb", "<TABLE x><tr>")


def test_large_candidate_number_is_zero(spark):
    df = spark.createDataFrame([("99999999999",), ("12",), (None,)], "number string")
    assert [r[0] for r in df.select(load.candidate_number("number")).collect()] == [0, 12, 0]


def test_files_written_under_file_uri(spark, tmp_path):
    df = spark.createDataFrame([("d/a.csv", "é")], "target_path string, content string")
    for k, root in enumerate((f"{tmp_path}/0", f"file:{tmp_path}/1", f"file://{tmp_path}/2")):
        assert files.write_text_files(df, root).count() == 1
        assert (tmp_path / str(k) / "d" / "a.csv").read_text() == "é"


def test_party_names_merge_without_outer_space(spark):
    votes = spark.createDataFrame(
        [("l", labels.PARTY_LIST, None, 1, 5), ("l", labels.PARTY_LIST, None, 2, 6)],
        "location_key string, election_type string, candidate_key string, party_key long, votes_received long",
    )
    places = spark.createDataFrame(
        [("l", "66", "p", "1", "d", "s", "1", labels.DOMESTIC)],
        "lid string, year string, province string, area string, district string, subdistrict string, unit string, location_type string",
    )
    parties = spark.createDataFrame([(1, "A"), (2, "A ")], "pid long, name string")
    got = aggregates.party_votes_by_place(votes, places, parties, parties.limit(0), labels.PARTY_LIST).collect()
    assert [tuple(r) for r in got] == [("d", "s", "A", 11)]
