"""Shared fixtures: a local Spark session and access to the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from corpuslab.session import build_session
from corpuslab.sources.tables import SCHEMAS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "corpuslab-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'")
    return con


def _plain(v, digits):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x, digits)) for k, x in v.items()))
    return v


def normalize(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = [tuple(_plain(v, digits) for v in rec) for rec in frame.itertuples(index=False)]
    return sorted(rows, key=repr)


def assert_same_rows(df, sql: str, data_dir: str, digits: int = 6) -> int:
    """Compare a Spark result with DuckDB SQL over the same tables, as multisets."""
    got = df.toPandas()
    want = duck(data_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    g, w = normalize(got, digits), normalize(want, digits)
    assert len(g) == len(w), (len(g), len(w))
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:5]
        raise AssertionError(f"first differences: {diff}")
    return len(g)
