"""Shared fixtures: a local Spark session, the test tables and a DuckDB connection over them for checking results."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from roastery.session import local_session

RAW_TABLES = (
    "raw_customers", "customer_address_log", "raw_products", "raw_orders",
    "order_status_log", "raw_order_items", "raw_payments", "raw_events",
    "run_results", "country_codes", "payment_methods",
)


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, under ``$TEST_DATA_DIR`` (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roastery-test-")
    session = local_session("roastery-tests", cores="4", shuffle_partitions=4, scratch_dir=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="roastery-run-")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
