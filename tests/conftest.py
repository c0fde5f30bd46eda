import os
import tempfile

import duckdb
import pytest

from vaultmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vaultmart-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def duck(folder):
    con = duckdb.connect()
    for name in ("order_lines", "order_returns", "region_managers", "product_prices"):
        if os.path.exists(f"{folder}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
