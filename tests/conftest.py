import math
import os
import tempfile

import duckdb
import pytest

from stockyard.operators.cleaning import prepare_merged
from stockyard.session import build_session, new_run_dir
from stockyard.sources.sinks import write_merged_csv
from stockyard.sources.tables import read_prices, read_stocks


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01, sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="stockyard-test-")
    session = build_session(
        master="local[4]",
        app_name="stockyard-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str, tables=("prices", "stocks", "feed_lines")):
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def from_merged_file(job):
    """A job that takes the path of a merged table, as one that takes a data folder."""

    def run(spark, data_dir):
        path = new_run_dir(spark, "merged_file")
        write_merged_csv(prepare_merged(read_prices(spark, data_dir), read_stocks(spark, data_dir)), path)
        return job(spark, path)

    return run


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def approx_equal_rows(got, want, tol=1e-9):
    """Multiset comparison of row tuples; floats compared with a relative tolerance."""

    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    def key(r):
        return tuple((x is None, str(norm(x))) for x in r)

    g = sorted(got, key=key)
    w = sorted(want, key=key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                elif math.isnan(x) or math.isnan(y):
                    assert math.isnan(x) and math.isnan(y), (a, b)
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, b)
            elif isinstance(x, (list, tuple)) or isinstance(y, (list, tuple)):
                assert list(x) == list(y), (a, b)
            else:
                assert x == y, (a, b)
