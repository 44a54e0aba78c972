"""Shared fixtures: one local Spark session, the test-data folder, DuckDB comparison."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[4]").appName("tablecraft-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablecraft-tests-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tablecraft-case-", dir="/tmp")


def duck_query(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.sql(sql).df()


def _norm(x):
    if isinstance(x, (list, tuple)):
        return str([_norm(v) for v in x])
    if hasattr(x, "tolist") and not isinstance(x, (str, bytes)):
        return _norm(x.tolist())
    if x is None:
        return "None"
    if isinstance(x, float):
        if math.isnan(x):
            return "None"
        return f"{x:.6g}"
    if isinstance(x, pd.Timestamp) or hasattr(x, "isoformat"):
        t = pd.Timestamp(x)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    try:
        if pd.isna(x):
            return "None"
    except (TypeError, ValueError):
        pass
    if isinstance(x, (int,)) or (hasattr(x, "dtype") and getattr(x, "dtype").kind in "iu"):
        return str(int(x))
    return str(x)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def assert_same_rows(sdf, expected: pd.DataFrame) -> None:
    got = sdf.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected[list(got.columns)])
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
