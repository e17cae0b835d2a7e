"""Revalued orders and team sales on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from starspark.plans.sales_control import revalue_orders, team_sales


def test_orders_take_the_last_quote_so_far(spark):
    at = lambda day, hour=0: dt.datetime(2013, 5, day, hour)
    rates = spark.createDataFrame(
        [(1, at(3), "USD", "EUR", D("0.5")), (2, at(3, 9), "USD", "EUR", D("0.75")), (3, at(6), "USD", "EUR", D(2)),
         (4, at(9), "USD", "CAD", D(3)), (5, at(1), "GBP", "EUR", D(9))],
        "currencyrateid int, currencyratedate timestamp_ntz, fromcurrencycode string, tocurrencycode string, "
        "endofdayrate decimal(19,4)")
    orders = spark.createDataFrame(
        [(10, 3, at(5, 23), D("10.0001")), (11, 3, at(6), D(1)), (12, 1, at(2), D(4)), (13, None, at(5), D(1)),
         (14, 99, at(5), D(1)), (15, 4, at(20), D(1))],
        "salesorderid long, currencyrateid int, orderdate timestamp_ntz, subtotal decimal(19,4)")
    found = revalue_orders(orders, rates)
    assert dict(found.dtypes)["difference"] == dict(found.dtypes)["booked_amount"] == "decimal(38,8)"
    assert sorted(tuple(r) for r in found.collect()) == [
        (10, "EUR", D(2), dt.date(2013, 5, 3), D("0.75"), D("20.0002"), D("7.500075"), D("-12.500125")),
        (11, "EUR", D(2), dt.date(2013, 5, 6), D(2), D(2), D(2), D(0)), (12, "EUR", D("0.5"), None, None, D(2), None, None),
        (15, "CAD", D(3), dt.date(2013, 5, 9), D(3), D(3), D(3), D(0))]


def test_teams_hold_everyone_below(spark):
    # The hex positions stand for /, /1/, /1/, /1/1/ and one that can't be read.
    staff = spark.createDataFrame(
        [(1, "Head", None, None), (2, "Lead", "58", D(5)), (3, "Lead", "58", None), (4, "Rep", "5AC0", D(7)), (5, "Rep", "FF", None)],
        "businessentityid int, jobtitle string, organizationnode string, salesquota decimal(19,4)")
    orders = spark.createDataFrame([(2, D(10)), (4, D(1)), (4, D(2)), (5, D(4)), (9, D(50)), (None, D(60))],
                                   "salespersonid int, subtotal decimal(19,4)")
    found = team_sales(staff, orders).orderBy("businessentityid").drop("jobtitle")
    assert [tuple(r) for r in found.collect()] == [
        (1, "/", 3, D(0), D(13), D(12)), (2, "/1/", 1, D(10), D(13), D(12)), (3, "/1/", 1, D(0), D(3), D(7)),
        (4, "/1/1/", 0, D(3), D(3), D(7)), (5, None, 0, D(4), D(4), None)]
