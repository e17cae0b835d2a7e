"""The cube API on the small sales demo."""

import decimal

import pytest
from pyspark.sql import functions as F

from starspark.operators.cube import Cube, scenarios, single_value
from test_demo_star import FACT, PRODUCTS


@pytest.fixture(scope="module")
def cube(spark):
    fact = spark.createDataFrame([(i, s, c, sp, p, float(q), float(t)) for i, s, c, sp, p, q, t in FACT],
                                 "invoice int, storeid int, customerid int, salespersonid int, productid int, "
                                 "quantity double, total double")
    products = spark.createDataFrame(
        [(p, f"P{p}", decimal.Decimal(c), decimal.Decimal(pr)) for p, c, pr, _ in PRODUCTS],
        "productid int, productname string, cost decimal(19,4), price decimal(19,4)")
    stores = spark.createDataFrame([(1, "Main", "Springfield", "ST", "Country"), (2, "Main", "Springfield", "ST", "Country")],
                                   "storeid int, storename string, city string, state string, country string")
    customers = spark.createDataFrame([(1, "Ann", "M"), (2, "Bea", "F"), (3, "Cy", "F")],
                                      "customerid int, customername string, gender string")
    return Cube.create(fact, {"product": (products, ["productid"]), "store": (stores, ["storeid"]),
                              "customer": (customers, ["customerid"])},
                       key_columns=["invoice", "storeid", "customerid", "salespersonid", "productid"])


def test_default_measures(cube):
    assert {"contributors.COUNT", "quantity.SUM", "quantity.MEAN", "total.SUM"} <= set(cube.measures)
    row = cube.query(["quantity.SUM", "total.SUM", "contributors.COUNT"]).first()
    assert (row[0], row[1], row[2]) == (11.0, 89.0, 5)


def test_quantity_by_city_and_gender(cube):
    assert [tuple(r) for r in cube.query(["quantity.SUM"], ["city"]).collect()] == [("Springfield", 11.0)]
    got = {r.gender: r["quantity.SUM"] for r in cube.query(["quantity.SUM"], ["gender"]).collect()}
    assert got == {"M": 8.0, "F": 3.0}


def test_leaf_first_hierarchy_brings_declared_ancestors(cube):
    c = cube.with_hierarchy("store", ["storename", "city", "state", "country"])
    assert c.levels_with_ancestors(["city"]) == ["storename", "city"]


def test_scoped_margin_with_single_values(cube):
    c = (cube.with_measure("price.VALUE", single_value("price")).with_measure("cost.VALUE", single_value("cost")))
    per_product = c.query(["quantity.SUM", "price.VALUE", "cost.VALUE"], ["productid"], ancestors=False)
    margin = per_product.select(F.sum(F.col("`quantity.SUM`") * (F.col("`price.VALUE`") - F.col("`cost.VALUE`"))))
    assert float(margin.first()[0]) == 24.5
    scoped = c.with_measure("units", F.sum("quantity")).scoped("units", ["productid"])
    assert scoped.first()[0] == 11.0


def test_scenario_leaves_base_alone(cube, spark):
    cheaper = spark.createDataFrame([(2, "P2", decimal.Decimal("7.5"), decimal.Decimal("12.5"))],
                                    "productid int, productname string, cost decimal(19,4), price decimal(19,4)")
    what_if = cube.with_scenario("product", cheaper)
    m = {"base": cube, "what if": what_if}
    res = scenarios({k: v.with_measure("c", F.sum(F.col("quantity") * F.col("cost"))).query(["c"]) for k, v in m.items()})
    got = {r.scenario: float(r.c) for r in res.collect()}
    assert got["base"] - got["what if"] == 4 * 2.5


def test_top_member_and_rollup(cube):
    top = cube.top_member("total.SUM", "customerid").first()
    assert (top["customerid.top"], top["total.SUM.top"]) == (1, 70.0)
    r = {(x.gender, x.grouping_id): x["contributors.COUNT"]
         for x in cube.rollup(["contributors.COUNT"], ["gender"]).collect()}
    assert r[(None, 1)] == 5
