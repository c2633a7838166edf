"""Shared fixtures: one local Spark session, the data folders and DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = [
    "product_reviews",
    "bank_transactions",
    "labelled_sets",
    "matrix_rows",
    "target_items",
]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("starling-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starling-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.4g}")
        if isinstance(v, tuple):
            return (2, str([k(x) for x in v]))
        return (3, str(v))

    return [k(v) for v in row]


def _close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-6, abs_=1e-9):
    """Compare two results as multisets of rows, floats within a tolerance."""
    left = sorted((_norm(r) for r in spark_rows), key=_sort_key)
    right = sorted((_norm(r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), f"rows differ on {columns}:\n spark  {a}\n duckdb {b}"


def assert_same_large_table(result, con, sql, places: int = 9):
    """Compare a large flat result with a DuckDB statement inside DuckDB:
    both multiset differences (doubles rounded to ``places``) must be empty."""
    got = result.toArrow()
    con.register("got_rows", got)
    con.execute(f"CREATE OR REPLACE TEMP VIEW want_rows AS {sql}")
    doubles = {f.name for f in got.schema if str(f.type) == "double"}
    cols = ", ".join(f"round({c}, {places}) AS {c}" if c in doubles else c for c in got.column_names)
    n_got = con.execute("SELECT count(*) FROM got_rows").fetchall()[0][0]
    n_want = con.execute("SELECT count(*) FROM want_rows").fetchall()[0][0]
    assert n_got == n_want, f"row counts differ: spark {n_got} duckdb {n_want}"
    for a, b in (("got_rows", "want_rows"), ("want_rows", "got_rows")):
        extra = con.execute(f"SELECT {cols} FROM {a} EXCEPT ALL SELECT {cols} FROM {b} LIMIT 5").fetchall()
        assert not extra, f"rows only in {a}: {extra}"
