"""Customer versions over time, and orders that find the version valid on their date."""

import datetime as dt
import uuid

from starspark.plans.online_sales import (build_calendar, build_customer_history, merge_customer_history,
                                          version_at_order)
from starspark.session import table_path
from starspark.sources.writers import read_current

DAY = dt.datetime
PEOPLE = ("businessentityid int, persontype string, title string, firstname string, middlename string, lastname string, "
          "emailpromotion int, territoryid int, modifieddate timestamp_ntz")


def people(spark, *versions):
    return spark.createDataFrame([(i, "IN", None, name, None, "Test", 0, 1, day) for i, name, day in versions], PEOPLE)


def periods(df):
    return sorted((r.customerid, r.version, r.firstname, r.startdate.day, r.enddate and r.enddate.day, r.currentflag)
                  for r in df.collect())


def test_late_version_finds_its_place(spark):
    path = table_path(spark, "history", uuid.uuid4().hex)
    first = people(spark, (1, "A", DAY(2013, 1, 5)), (1, "C", DAY(2013, 1, 20)), (2, "X", DAY(2013, 1, 1)))
    late = people(spark, (1, "B", DAY(2013, 1, 9)), (1, "B", DAY(2013, 1, 9)), (3, "N", DAY(2013, 1, 2)))
    merge_customer_history(first, path)
    merge_customer_history(late, path)
    expected = [(1, 1, "A", 5, 9, False), (1, 2, "B", 9, 20, False), (1, 3, "C", 20, None, True),
                (2, 1, "X", 1, None, True), (3, 1, "N", 2, None, True)]
    assert periods(read_current(spark, path)) == expected
    merge_customer_history(late, path)
    assert periods(read_current(spark, path)) == expected
    assert periods(build_customer_history(first.unionByName(late))) == expected


def test_order_finds_one_version(spark):
    history = build_customer_history(people(spark, (1, "A", DAY(2013, 1, 5)), (1, "B", DAY(2013, 1, 9))))
    orders = spark.createDataFrame(
        [(1, 1, DAY(2013, 1, 1)), (2, 1, DAY(2013, 1, 8, 23)), (3, 1, DAY(2013, 1, 9)), (4, 9, DAY(2013, 1, 9))],
        "salesorderid long, customerid long, orderdate timestamp_ntz")
    found = {r.salesorderid: r.customerversion for r in version_at_order(orders, history).collect()}
    assert found == {1: 1, 2: 1, 3: 2, 4: None}


def test_calendar_opens_the_fiscal_year_in_july(spark):
    orders = spark.createDataFrame([(DAY(2012, 6, 30), DAY(2012, 7, 1), None)],
                                   "orderdate timestamp_ntz, duedate timestamp_ntz, shipdate timestamp_ntz")
    june, july = sorted(build_calendar(orders).collect())
    assert (june.datekey, june.englishdayname, june.fiscalyear, june.fiscalquarter) == (20120630, "Saturday", 2012, 4)
    assert (july.calendarsemester, july.fiscalyear, july.fiscalquarter, july.fiscalsemester) == (2, 2013, 1, 1)
    assert build_calendar(orders.limit(0)).count() == 0
