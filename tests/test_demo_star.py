"""Margins, what-if costs and sales breakdowns of a small made-up star, from totals worked out by hand."""

import decimal

import pytest
from pyspark.sql import functions as F

from starspark.plans.retail import build_margins, scenario_overlay

# (invoice, store, customer, salesperson, product, quantity, total)
FACT = [(1, 1, 1, 1, 1, 4, 20), (1, 1, 1, 1, 2, 1, 12.5), (2, 2, 2, 1, 3, 2, 14), (3, 2, 1, 2, 2, 3, 37.5),
        (4, 1, 2, 2, 1, 1, 5)]
# (product, cost, price, what-if cost); the third sells below cost.
PRODUCTS = [(1, "2", "5", "1.5"), (2, "10", "12.5", "8"), (3, "7.25", "7", "7.25")]


@pytest.fixture(scope="module")
def star(spark):
    lines = spark.createDataFrame(
        [(i, s, c, sp, p, q, float(t)) for i, s, c, sp, p, q, t in FACT],
        "invoice int, store int, customer int, salesperson int, productid int, orderqty int, total double")
    products = spark.createDataFrame(
        [(p, f"P{p}", decimal.Decimal(c), decimal.Decimal(pr), decimal.Decimal(w)) for p, c, pr, w in PRODUCTS],
        "productid int, name string, standardcost decimal(19,4), listprice decimal(19,4), whatif decimal(19,4)")
    return lines, products


def test_margins(star):
    lines, products = star
    got = {r.productid: (r.quantity, float(r.margin)) for r in build_margins(lines, products).collect()}
    assert got == {1: (5, 15.0), 2: (4, 10.0), 3: (2, -0.5)}


def test_what_if_margins_leave_base_untouched(star):
    lines, products = star
    cheaper = products.withColumn("standardcost", F.col("whatif"))
    scenario = scenario_overlay(products, cheaper, ["productid"])
    got = {r.productid: float(r.margin) for r in build_margins(lines, scenario).collect()}
    assert got == {1: 17.5, 2: 18.0, 3: -0.5}
    assert sum(got.values()) == 35.0
    assert sum(float(r.margin) for r in build_margins(lines, products).collect()) == 24.5


def test_sales_breakdowns(star):
    lines, _ = star
    assert lines.agg(F.sum("total")).first()[0] == 89
    out = lines.groupingSets([["customer"], ["salesperson"], ["store"]], "customer", "salesperson", "store").agg(
        F.sum("total").alias("t"))
    got = {(r.customer, r.salesperson, r.store): r.t for r in out.collect()}
    assert got == {(1, None, None): 70, (2, None, None): 19, (None, 1, None): 46.5, (None, 2, None): 42.5,
                   (None, None, 1): 37.5, (None, None, 2): 51.5}
