"""Shared fixtures: one local Spark session and the folders of feed tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ["test_feed", "patient_feed", "feed_files", "landing_lines", "quality_rules", "test_resends"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starload-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", f"{scratch}/ckpt")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def sorted_rows(records) -> list[tuple]:
    rows = [tuple(_norm(x) for x in r) for r in records]
    return sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(folder).execute(sql)
    return [d[0] for d in res.description], sorted_rows(res.fetchall())


def assert_same_rows(df, folder: str, sql: str, scratch: str, collect_limit: int = 200_000) -> None:
    """The DataFrame holds exactly the rows of ``sql`` (as a multiset), with its column names.

    Small results are compared row by row in Python; large ones are written to Parquet
    and compared in DuckDB with ``EXCEPT ALL`` both ways.
    """
    con = duck(folder)
    res = con.execute(f"SELECT * FROM ({sql}) LIMIT 0")
    assert df.columns == [d[0] for d in res.description]
    n_expected = con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    if n_expected <= collect_limit:
        got = sorted_rows(tuple(r) for r in df.collect())
        assert len(got) == n_expected
        assert got == sorted_rows(con.execute(sql).fetchall())
        return
    df.write.parquet(scratch)
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{scratch}/*.parquet')")
    assert con.execute("SELECT count(*) FROM got").fetchone()[0] == n_expected
    diff = con.execute(
        f"SELECT count(*) FROM ((SELECT * FROM got EXCEPT ALL ({sql})) "
        f"UNION ALL (({sql}) EXCEPT ALL SELECT * FROM got))"
    ).fetchone()[0]
    assert diff == 0
