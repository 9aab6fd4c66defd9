"""Shared fixtures: one local Spark session, table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("wat_records", "wat_manifest", "domain_watchlist", "link_lines", "hyperlink_arcs", "hyperlink_index")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", pytrace=False)
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("arachne-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arachne-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="arachne-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
