"""Files of any name are found at any depth, and sheets found in a folder load once."""

from __future__ import annotations

from pathlib import Path

from tallyspark import labels
from tallyspark.operators import geo
from tallyspark.plans import sheet_jobs
from tallyspark.sources import files as source_files
from tallyspark.sources.files import list_files, read_files, write_text_files


def _write(root: Path, files: dict[str, bytes]) -> None:
    for name, data in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)


def test_names_that_readers_hide(spark, tmp_path):
    files = {"a.csv": b"1", "_b/c d%20.csv": b"", ".e/f/*g.csv": b"\xff\x00", "ก/_h.csv.gz": b"\x1f\x8b"}
    _write(tmp_path, files)
    (tmp_path / "empty").mkdir()
    found = read_files(list_files(spark, str(tmp_path)), str(tmp_path)).collect()
    assert {r.path: bytes(r.content) for r in found} == files
    assert all(r.size == len(r.content) and r.modified_at for r in found) and len(found) == len(files)
    assert list_files(spark, str(tmp_path / "empty")).count() == 0


def test_large_folder_is_passed_on_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source_files, "LISTED_ROWS", 2)
    _write(tmp_path, {f"a/{k}.csv": b"" for k in range(5)})
    assert sorted(r.path for r in list_files(spark, str(tmp_path)).collect()) == [f"a/{k}.csv" for k in range(5)]


def test_names_longer_than_a_disk_takes(spark, tmp_path):
    names = ["a/" + "ก" * 85, "a/" + "ก" * 84 + "xyz.csv", "a/" + "ก" * 84 + "xyw.csv", "ข" * 200]
    df = spark.createDataFrame([(n, n) for n in names], "target_path string, content string")
    written = {r.path: r.n_bytes for r in write_text_files(df, str(tmp_path / "out")).collect()}
    found = read_files(list_files(spark, str(tmp_path / "out")), str(tmp_path / "out")).collect()
    assert {r.path: r.size for r in found} == written and names[0] in written
    assert {r.path.replace("+/", ""): bytes(r.content).decode() for r in found} == {n: n for n in names}


def test_logos_of_parties_with_any_name(spark, tmp_path):
    _write(tmp_path, {"_A.jpg": b"ab", ".B.jpg": b"ab", "x/C.jpg": b"ab"})
    parties = spark.createDataFrame([(1, "_A"), (2, ".B"), (3, "C")], "pid long, name string")
    got = {r.pid: r.icon_data for r in geo.read_party_logos(spark, str(tmp_path), parties).collect()}
    assert got == {1: "data:image/jpeg;base64,YWI=", 2: "data:image/jpeg;base64,YWI=", 3: None}


def test_sheet_folder_loads_once(spark, data_dir, tmp_path):
    # Made up for the test: one check sheet in two places, one without data and one whose name says nothing.
    name = f"ก_เขต1_อำเภอข_ตำบลค_หน่วยที่9_{labels.PARTY_LIST}_{labels.CHECK}.csv"
    header = "รายการ,ตัวเลข\n".encode()
    _write(tmp_path / "in", {f"_x/{name}": header, f"y/{name}": header, "z.csv": header, "z.txt": b"", f".w/q{name}": b"\xff"})
    run = lambda: {r.path: (r.source_file, r.status) for r in sheet_jobs.import_sheet_folder(spark, f"{data_dir}/sf0.001", str(tmp_path / "in"), str(tmp_path / "store")).collect()}
    first = run()
    assert first == {f"_x/{name}": (name, "loaded"), f"y/{name}": (name, "duplicate"), "z.csv": ("z.csv", "rejected"), f".w/q{name}": (f"q{name}", "failed")}
    again = run()
    assert again.keys() == first.keys() and "loaded" not in {status for _, status in again.values()}
