"""Online sales star: a calendar, a customer dimension with history, and the sales fact that points into both."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.functions.scalars import date_key, order_number
from starspark.operators.quality import check_foreign_keys, fail_if_any
from starspark.plans.retail import dedupe_lines, headers, numbered_lines
from starspark.session import reliable_checkpoint, table, table_path
from starspark.sources.writers import current_version, load_replace, read_current

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
               "November", "December"]
#: Columns of a person that the customer dimension keeps, besides the id and the date of the version.
CUSTOMER_COLUMNS = ["persontype", "title", "firstname", "middlename", "lastname", "emailpromotion", "territoryid"]


def build_calendar(orders: DataFrame) -> DataFrame:
    """One row per day from the first order to the last due or ship date. The fiscal year opens in July."""
    span = orders.agg(F.min(F.to_date("orderdate")).alias("first"),
                      F.max(F.to_date(F.greatest("duedate", "shipdate"))).alias("last"))
    day, fiscal = F.col("fulldate"), F.add_months("fulldate", 6)
    name = lambda names, number: F.element_at(F.array(*map(F.lit, names)), number)
    semester = lambda d: F.when(F.month(d) <= 6, 1).otherwise(2).cast("int")
    return span.select(F.explode(F.sequence("first", "last")).alias("fulldate")).select(
        date_key(day).alias("datekey"), "fulldate", name(DAY_NAMES, F.weekday(day) + 1).alias("englishdayname"),
        F.dayofmonth(day).alias("daynumberofmonth"), F.dayofyear(day).alias("daynumberofyear"),
        name(MONTH_NAMES, F.month(day)).alias("englishmonthname"), F.month(day).alias("monthnumberofyear"),
        F.quarter(day).alias("calendarquarter"), semester(day).alias("calendarsemester"),
        F.year(day).alias("calendaryear"), F.quarter(fiscal).alias("fiscalquarter"),
        semester(fiscal).alias("fiscalsemester"), F.year(fiscal).alias("fiscalyear"))


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    return build_calendar(table(spark, root, "order_headers"))


def with_periods(versions: DataFrame) -> DataFrame:
    """Number each customer's versions by ``startdate`` and end each where the next one starts."""
    history = Window.partitionBy("customerid").orderBy("startdate")
    return versions.select("customerid", F.row_number().over(history).alias("version"), *CUSTOMER_COLUMNS, "startdate",
                           F.lead("startdate").over(history).alias("enddate")).withColumn(
        "currentflag", F.col("enddate").isNull())


def customer_versions(people: DataFrame) -> DataFrame:
    """One row per person and modification date; copies count once."""
    return people.select(F.col("businessentityid").cast("long").alias("customerid"), *CUSTOMER_COLUMNS,
                         F.col("modifieddate").cast("timestamp_ntz").alias("startdate")).dropDuplicates(
        ["customerid", "startdate"])


def build_customer_history(people: DataFrame) -> DataFrame:
    """Every version of every person with the period in which it was valid, from ``startdate`` up to ``enddate``."""
    return with_periods(customer_versions(people))


def merge_customer_history(people: DataFrame, path: str) -> DataFrame:
    """Merge a delivery of people into the customer dimension at ``path``; returns the new table.

    A new version ends the one before it, and also finds its place between older ones if it arrives late. Only the
    customers delivered are worked out again. Merging the same rows again changes nothing.
    """
    spark, delivered = people.sparkSession, customer_versions(people)
    if not current_version(spark, path):
        return load_replace(with_periods(delivered), path)
    known = read_current(spark, path)
    touched = delivered.select("customerid").distinct()
    versions = (known.join(touched, "customerid", "left_semi").select(*delivered.columns).unionByName(delivered)
                .dropDuplicates(["customerid", "startdate"]))
    return load_replace(known.join(touched, "customerid", "left_anti").unionByName(with_periods(versions)), path)


def customer_history_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The history of the people in ``root``, which are also merged into the stored dimension."""
    people = table(spark, root, "people")
    merge_customer_history(people, table_path(spark, "retail", "dimcustomerhistory"))
    return build_customer_history(people)


def version_at_order(orders: DataFrame, history: DataFrame) -> DataFrame:
    """``orders`` with the ``customerversion`` valid on their date; the first version serves earlier orders too.

    The periods of a customer neither overlap nor leave gaps, so an order finds one version. Unknown customers get NULL.
    """
    periods = history.select("customerid", F.col("version").alias("customerversion"),
                             F.when(F.col("version") > 1, F.col("startdate")).alias("_from"), F.col("enddate").alias("_to"))
    found = orders.select("salesorderid", "customerid", "orderdate").join(periods, "customerid").where(
        (F.col("_from").isNull() | (F.col("orderdate") >= F.col("_from")))
        & (F.col("_to").isNull() | (F.col("orderdate") < F.col("_to"))))
    return orders.join(found.select("salesorderid", "customerversion"), "salesorderid", "left")


def build_sales_lines(orders: DataFrame, lines: DataFrame, products: DataFrame, history: DataFrame,
                      rates: DataFrame) -> DataFrame:
    """All lines of online orders as fact rows, with the ``reason`` why a row can't be loaded, else NULL.

    ``orders`` hold one row per order. Lines are numbered before any is rejected. Amounts are exact.
    """
    online = version_at_order(orders.where("onlineorderflag").select(
        "salesorderid", F.col("customerid").cast("long").alias("customerid"), "territoryid", "currencyrateid", "orderdate",
        "duedate", "shipdate"), history)
    currency = rates.groupBy("currencyrateid").agg(F.min("tocurrencycode").alias("currencycode"))
    costs = products.groupBy("productid").agg(F.min("standardcost").alias("standardcost"))
    quantity = F.col("orderqty").cast("decimal(5,0)")
    extended = (quantity * F.col("unitprice")).cast("decimal(25,4)")
    discount = (extended * F.col("unitpricediscount").cast("decimal(10,4)")).cast("decimal(36,8)")
    known = costs.select("productid", "standardcost", F.lit(True).alias("_product"))
    reason = (F.when(F.col("unitprice").isNull(), "no_price").when(F.col("shipdate").isNull(), "not_shipped")
              .when(F.col("_product").isNull(), "unknown_product")
              .when(F.col("customerversion").isNull(), "unknown_customer"))
    return (numbered_lines(dedupe_lines(lines)).join(online, "salesorderid").join(known, "productid", "left")
            .join(currency, "currencyrateid", "left").select(
        order_number("salesorderid").alias("salesordernumber"), F.col("linenumber").cast("int").alias("salesorderlinenumber"),
        "productid", "customerid", "customerversion", "territoryid", "currencycode",
        date_key("orderdate").alias("orderdatekey"), date_key("duedate").alias("duedatekey"),
        date_key("shipdate").alias("shipdatekey"), F.col("orderqty").cast("int").alias("orderquantity"), "unitprice",
        extended.cast("decimal(29,4)").alias("extendedamount"), discount.cast("decimal(38,8)").alias("discountamount"),
        (extended - discount).cast("decimal(38,8)").alias("salesamount"),
        (quantity * F.col("standardcost")).cast("decimal(29,4)").alias("totalproductcost"), reason.alias("reason")))


def read_sales_lines(spark: SparkSession, root: str, history: DataFrame) -> DataFrame:
    return reliable_checkpoint(build_sales_lines(
        headers(spark, root), table(spark, root, "order_details"), table(spark, root, "products"), history,
        table(spark, root, "currency_rates")))


def split_sales(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Store the rejected lines with their reason; returns the others."""
    load_replace(lines.where("reason is not null"), table_path(spark, "retail", "factinternetsales_rejected"))
    return lines.where("reason is null").drop("reason")


def internet_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Online sales, one row per order line; lines that can't be loaded are stored with the reason."""
    return split_sales(spark, read_sales_lines(spark, root, build_customer_history(table(spark, root, "people"))))


def internet_sales_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the calendar and the customer dimension, then the fact, checked against both; row counts per table.

    A table counts once it is complete, so a rerun after a stop gives the same tables.
    """
    frames = {"dimdate": build_calendar(table(spark, root, "order_headers")),
              "dimcustomer": build_customer_history(table(spark, root, "people"))}
    write = lambda name: load_replace(frames[name], table_path(spark, "retail", name))
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        written = dict(zip(frames, pool.map(write, frames)))
    frames["factinternetsales"] = fact = split_sales(spark, read_sales_lines(spark, root, written["dimcustomer"]))
    for key in ("orderdatekey", "duedatekey", "shipdatekey"):
        fail_if_any(check_foreign_keys(fact, [key], written["dimdate"], ["datekey"], f"factinternetsales_{key}"),
                    f"{key} missing from dimdate")
    fail_if_any(check_foreign_keys(fact, ["customerid", "customerversion"], written["dimcustomer"],
                                   ["customerid", "version"], "factinternetsales_customer"),
                "customer versions missing from dimcustomer")
    written["factinternetsales"] = write("factinternetsales")
    return spark.createDataFrame([(name, df.count()) for name, df in written.items()],
                                 "table_name string, row_count bigint")
