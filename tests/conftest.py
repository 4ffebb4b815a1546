from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tallyspark.session import build_session

TABLES = (
    "sheet_files ocr_responses manifest templates parties candidates locations ballot_stats votes ledger coordinates icons failures batches batch_changes"
).split()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        "local[4]",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "4g"},
    )
    # Local runs have no shared checkpoint folder configured, so tests set one.
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyspark-test-"))
    yield s
    s.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = f"{folder}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    import math

    import numpy as np
    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return None if isinstance(v, float) and math.isnan(v) else round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        return str(v.tolist())
    if isinstance(v, (list, tuple, dict)):
        return str(v)
    return v


def sorted_rows(pdf) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_pdf, sql_pdf) -> None:
    assert list(spark_pdf.columns) == list(sql_pdf.columns)
    assert sorted_rows(spark_pdf) == sorted_rows(sql_pdf)
