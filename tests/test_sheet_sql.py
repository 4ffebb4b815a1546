"""File-level loading and routing jobs against their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tallyspark.plans import ocr_jobs, sheet_jobs
from tallyspark.plans import sheet_sql as sql

from .conftest import assert_same, duck_for

PAIRS = [
    (sheet_jobs.discover_sheets, sql.DISCOVER_SHEETS_SQL),
    (sheet_jobs.skip_processed_files, sql.SKIP_PROCESSED_FILES_SQL),
    (sheet_jobs.parse_sheet_names, sql.PARSE_SHEET_NAMES_SQL),
    (ocr_jobs.route_documents, sql.ROUTE_DOCUMENTS_SQL),
    (ocr_jobs.ocr_request_status, sql.OCR_REQUEST_STATUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,query", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_dir, folder, job, query):
    path = f"{data_dir}/{folder}"
    assert_same(job(spark, path).toPandas(), duck_for(path).execute(query).df())
