"""Shared fixtures: one local Spark session and access to the sample tables
(the folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR)."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from lakeworks.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "lakeworks-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g",
                                        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="lakeworks-wh-")})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeworks-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lakeworks-case-")


def duck(sql: str, data_dir: str, tables: list[str]):
    """Run reference SQL in DuckDB over the Parquet tables of ``data_dir``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    return v


def rows_equal(spark_rows, duck_rows, rel=1e-6):
    """Order-insensitive comparison of two result sets with a relative
    tolerance on floating values."""
    def key(r):
        return tuple((0, "") if x is None else (1, str(_norm(x))) for x in r)

    a = sorted((tuple(r) for r in spark_rows), key=key)
    b = sorted((tuple(r) for r in duck_rows), key=key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (ra, rb)
            elif isinstance(x, (float, int)) and isinstance(y, (float, int)) or \
                    hasattr(x, "as_tuple") or hasattr(y, "as_tuple"):
                fx, fy = float(x), float(y)
                assert math.isclose(fx, fy, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)
