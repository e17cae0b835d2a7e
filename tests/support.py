"""Shared test helpers: the local Spark session, the test-data folder and a result comparator."""

from __future__ import annotations

import decimal
import math
import os
import tempfile

import pytest

from starspark.session import build_session

DATA_DIR = os.environ.get("TEST_DATA_DIR")


def data_root(sf: str = "sf0.01") -> str:
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(DATA_DIR, sf)


def local_session():
    """A small local session with folders of its own; its Python workers find the package."""
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if repo not in os.environ.get("PYTHONPATH", "").split(os.pathsep):
        os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [repo, os.environ.get("PYTHONPATH")]))
    scratch = tempfile.mkdtemp(prefix="starspark-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=4,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    return session


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "total_seconds"):
        return round(v.total_seconds(), 3)
    return v


def normalized(rows) -> list:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


SOURCE_TABLES = ["medal_results", "games_hosts", "country_continents", "country_indicators", "life_expectancy",
                 "order_headers", "order_details", "order_reasons", "people", "products", "sales_staff",
                 "currency_rates", "product_descriptions", "departments"]


def duckdb_rows(root: str, sql: str, tables: list[str] = SOURCE_TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows):
    got = normalized(spark_df.collect())
    exp = normalized(expected_rows)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for a, b in zip(got, exp):
        assert a == b, f"{a} != {b}"
