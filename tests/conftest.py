import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest

from ledgerlake.session import build_session

LANDING_TABLES = ["stores", "products", "pos_transactions", "pos_feed_lines"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="ledgerlake-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g"},
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck_for(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDING_TABLES:
        path = os.path.join(landing_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v) for v in row)


def normalised_rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, rel=1e-9):
    """Compare two row lists as multisets, with float tolerance."""
    a = [tuple(r) for r in actual]
    e = [tuple(r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a_sorted = sorted(a, key=lambda r: _key(tuple(_norm(v) for v in r)))
    e_sorted = sorted(e, key=lambda r: _key(tuple(_norm(v) for v in r)))
    for ra, re_ in zip(a_sorted, e_sorted):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                elif math.isnan(float(va)) or math.isnan(float(ve)):
                    assert math.isnan(float(va)) and math.isnan(float(ve)), (ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert _norm(va) == _norm(ve), (ra, re_)
