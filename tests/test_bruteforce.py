"""Queries without a DuckDB statement, checked against exact counts or a plain-Python reading of the data."""

import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from support import DATA_DIR
from starspark.plans import olympics, retail
from starspark.session import table


@pytest.fixture(scope="module")
def root():
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{DATA_DIR}/sf0.01"


def test_distinct_athlete_estimates(spark, root):
    est = {r.country_name: r.athletes for r in olympics.approx_distinct_athletes_by_country(spark, root).collect()}
    exact = {r.country_name: r.n for r in table(spark, root, "medal_results").groupBy("country_name").agg(
        F.count_distinct("athlete_full_name").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (0.05 * n if n >= 1000 else 5)


def test_distinct_customer_estimates(spark, root):
    est = {(r.calendaryear, r.month): r.customers
           for r in retail.approx_distinct_customers_by_month(spark, root).collect()}
    h = table(spark, root, "order_headers")
    exact = {(r.y, r.m): r.n for r in h.groupBy(F.year("orderdate").alias("y"), F.month("orderdate").alias("m")).agg(
        F.count_distinct("customerid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (5 if n < 100 else 0.05 * n)


def test_quantiles_within_one_percent_of_rank(spark, root):
    got = {r.territoryid: r for r in retail.approx_order_value_quantiles(spark, root).collect()}
    h = table(spark, root, "order_headers").dropDuplicates(["salesorderid"]).where("totaldue IS NOT NULL")
    values = {}
    for r in h.select("territoryid", "totaldue").collect():
        values.setdefault(r.territoryid, []).append(r.totaldue)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[t].orders == n
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1)


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _decode(node):
    if not node:
        return "/"
    bits = "".join(f"{int(h, 16):04b}" for h in node).rstrip("0")
    out, i = [], 0
    while i < len(bits):
        if bits.startswith("01", i) and len(bits) >= i + 5 and bits[i + 4] == "1":
            out.append(int(bits[i + 2:i + 4], 2)); i += 5
        elif bits.startswith("100", i) and len(bits) >= i + 6 and bits[i + 5] == "1":
            out.append(int(bits[i + 3:i + 5], 2) + 4); i += 6
        elif bits.startswith("101", i) and len(bits) >= i + 7 and bits[i + 6] == "1":
            out.append(int(bits[i + 3:i + 6], 2) + 8); i += 7
        else:
            return None
    return "/" + "".join(f"{v}/" for v in out)


def test_table_profile_counts(spark, root):
    from starspark.plans import checks

    got = {(r.table_name, r.column_name): (r.row_count, r.null_count) for r in checks.table_profile(spark, root).collect()}
    people = table(spark, root, "people")
    n = people.count()
    for c in people.columns:
        assert got[("people", c)] == (n, people.where(F.col(c).isNull()).count())
