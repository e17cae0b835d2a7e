"""Repaired order totals and the full comparison of staff and sales."""

from decimal import Decimal as D

from starspark.plans.reconciliation import compare_periods, reconcile_staff_sales, repair_totals

ORDERS = "salesorderid long, subtotal decimal(19,4), taxamt decimal(19,4), freight decimal(19,4), totaldue decimal(19,4)"
LINES = ("salesorderid long, salesorderdetailid long, orderqty smallint, unitprice decimal(19,4), "
         "unitpricediscount decimal(19,4)")


def test_repair_corrects_once(spark):
    orders = spark.createDataFrame([(1, D(99), D(1), D(2), D(102)), (2, D("10.01"), D(0), D(0), None),
                                    (3, D(5), D(0), D(0), D(5)), (4, D(7), D(1), D(0), D(7))], ORDERS)
    lines = spark.createDataFrame([(1, 1, 2, D(10), D("0.1")), (1, 1, 2, D(10), D("0.1")), (1, 2, 1, D("0.3333"), D("0.5")),
                                   (2, 3, 1, D(10), D(0)), (3, 4, 1, None, D(0)), (3, 5, 1, D(90), D(0))], LINES)
    once = repair_totals(orders, lines)
    assert once.dtypes == orders.dtypes
    expected = [(1, D("18.1667"), D(1), D(2), D("21.1667")), (2, D("10.01"), D(0), D(0), D("10.01")),
                (3, D(5), D(0), D(0), D(5)), (4, D(7), D(1), D(0), D(8))]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in repair_totals(once, lines).collect()) == expected


def test_both_sides_are_kept(spark):
    staff = spark.createDataFrame([(1, "Rep", "North", D(5)), (2, "Rep", None, None)],
                                  "businessentityid int, jobtitle string, territory_name string, salesquota decimal(19,4)")
    orders = spark.createDataFrame([(1, 7, D(10)), (1, 7, D(1)), (1, 8, D(2)), (9, 7, D(3)), (None, 7, D(4))],
                                   "salespersonid int, territoryid int, subtotal decimal(19,4)")
    assert sorted(tuple(r) for r in reconcile_staff_sales(staff, orders).collect()) == [
        (1, True, "Rep", "North", D(5), 3, D(13), 2), (2, True, "Rep", None, None, 0, D(0), 0),
        (9, False, None, None, None, 1, D(3), 1)]


def test_no_orders_no_months(spark):
    orders = spark.createDataFrame([], "territoryid int, orderdate timestamp_ntz, subtotal decimal(19,4)")
    assert compare_periods(orders).count() == 0
