"""Shared fixtures: one local Spark session and DuckDB views over the sample tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ("subscribers", "user_properties", "quiz_answers", "payment_attempts", "purchases")


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="retention-test-ckpt-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("retention-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, doubles within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _norm(actual), _norm(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    e = e.sort_values(keys, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)
    for c in keys:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if _missing(x) and _missing(y):
                continue
            if isinstance(x, datetime.date) or isinstance(y, datetime.date):
                x, y = pd.Timestamp(x), pd.Timestamp(y)
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
