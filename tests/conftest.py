"""Shared fixtures: one local Spark session, the test-data folder from
TEST_DATA_DIR, and a DuckDB connection with the input tables as views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tessera.session import local_session

TABLES = ["netlog_train", "netlog_test", "claim_rows", "claim_queue", "corpus_lines",
          "digit_lines", "stop_terms"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="tessera-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(data_dir)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(float(r[i]) if hasattr(r[i], "as_tuple") else r[i]) for i in idx))
    return sorted(out, key=repr)


def assert_same(df, data_dir: str, sql: str):
    """The Spark result and the DuckDB reference hold the same rows."""
    got = rows_of(df)
    want = sql_rows(data_dir, sql, df.columns)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:3]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b
