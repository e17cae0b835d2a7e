"""Retail order system: current people, sales lines, mining inputs, cube-style questions and reporting views.

Source tables: ``order_headers``, ``order_details``, ``order_reasons``, ``people``, ``products``, ``sales_staff`` and
``currency_rates``. Repeated rows are exact copies of a key (headers by ``salesorderid``, lines by
``salesorderdetailid``), so each is reduced to one row per key before it is counted.
"""

from __future__ import annotations

from decimal import Decimal

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.functions.scalars import (COUNTRY_NAMES, age_years, fiscal_year, full_name, income_band, map_values,
                                         order_number, replace_values)
from starspark.functions.xml import demographics_fields
from starspark.operators.keys import deal, dedupe_keep, line_numbers, sort_columns
from starspark.session import table

# Date the ages of the mining views are measured at: the last day of the order history.
AGE_AS_OF = dt.date(2014, 6, 30)


def headers(spark: SparkSession, root: str) -> DataFrame:
    """One order header per ``salesorderid`` (copies of a key are identical rows)."""
    h = table(spark, root, "order_headers")
    return deal(h, "salesorderid", h.count()).dropDuplicates(["salesorderid"])


def details(spark: SparkSession, root: str) -> DataFrame:
    """One order line per ``salesorderdetailid``, the lines of an order together.

    Copies of a line share their order id, so looking for them within each order is exact, and the one shuffle also
    serves the per-order line numbering and joins with the headers.
    """
    return dedupe_lines(table(spark, root, "order_details"))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """The lines without copies, sorted by line id within each order.

    Copies follow one another in that order, so a task needs one sort and no table of all its keys. Numbering the lines
    and joining them by order keep the sort. More lines give more tasks, not larger ones.
    """
    order = Window.partitionBy("salesorderid").orderBy(*sort_columns(["salesorderdetailid"]))
    copy = (F.row_number().over(order) > 1) & F.lag("salesorderdetailid").over(order).eqNullSafe(F.col("salesorderdetailid"))
    return deal(lines, "salesorderid", lines.count()).withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")


def by_customer(sales: DataFrame, root: str) -> DataFrame:
    """``sales``, made from the order lines in ``root``, with the lines of a customer together."""
    return deal(sales, "customerid", table(sales.sparkSession, root, "order_details").count())


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``linenumber``: the position of the line id within its order, from 1."""
    return line_numbers(lines, ["salesorderid"], ["salesorderdetailid"], "linenumber")


def build_people_current(people: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest row per person id by ``modifieddate`` (rows sharing the latest date are identical).

    ``columns`` keeps only the listed columns (plus the id): narrowing before the aggregate lets the scan skip the
    large document columns a caller does not use.
    """
    if columns is not None:
        keep = ["businessentityid"] + [c for c in columns if c != "businessentityid"]
        people = people.select(*dict.fromkeys(keep + ["modifieddate"]))
        return dedupe_keep(people, ["businessentityid"], ["modifieddate"], keep="last").select(*keep)
    return dedupe_keep(people, ["businessentityid"], ["modifieddate"], keep="last")


def people_current(spark: SparkSession, root: str) -> DataFrame:
    return build_people_current(table(spark, root, "people"))


def territory_lookup(staff: DataFrame) -> DataFrame:
    """One row per territory id with its name, group and country code (all staff of a territory agree)."""
    return staff.where(F.col("territoryid").isNotNull()).groupBy("territoryid").agg(
        F.min("territory_name").alias("territory_name"), F.min("territory_group").alias("territory_group"),
        F.min("countryregioncode").alias("countryregioncode"))


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct order lines whose order has a header, with the header's customer, salesperson and territory."""
    h = headers(spark, root).select("salesorderid", "customerid", "salespersonid", "territoryid")
    return details(spark, root).join(h, "salesorderid")


# ---------------------------------------------------------------------------------------------------------------
# Mining preparation


def online_lines(spark: SparkSession, root: str, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Numbered online order lines joined with their order, categorised product and customer."""
    h = headers(spark, root).where(F.col("onlineorderflag")).select("salesorderid", "customerid", "orderdate")
    lines = numbered_lines(details(spark, root))
    products = table(spark, root, "products").where(F.col("category").isNotNull()).select(
        "productid", "category", F.coalesce("model_name", "name").alias("model"))
    person = build_people_current(table(spark, root, "people"), ["territoryid", "demographics"]).select(
        F.col("businessentityid").alias("customerid"), "territoryid", "demographics")
    demo = person.select("customerid", "territoryid", demographics_fields("demographics").alias("d"))
    territory = territory_lookup(table(spark, root, "sales_staff")).select("territoryid", "territory_group")
    customers = demo.join(territory, "territoryid", "left").select(
        "customerid", F.col("territory_group").alias("region"),
        age_years(F.col("d.birthdate"), as_of).alias("age"),
        income_band(F.col("d.yearlyincome")).alias("incomegroup"))
    sales = lines.join(h, "salesorderid").join(products, "productid")
    return by_customer(sales, root).join(customers, "customerid")


def build_mining_prep(spark: SparkSession, root: str, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Online sales lines with category, model, customer region, age and income band, calendar and fiscal period."""
    return online_lines(spark, root, as_of).select(
        "category", "model", F.col("customerid").cast("long"), "region", F.col("age").cast("int"), "incomegroup",
        F.year("orderdate").cast("int").alias("calendaryear"), fiscal_year("orderdate").alias("fiscalyear"),
        F.month("orderdate").cast("int").alias("month"), order_number("salesorderid").alias("ordernumber"),
        F.col("linenumber").cast("int"), F.col("orderqty").cast("int").alias("quantity"),
        (F.col("orderqty").cast("decimal(5,0)") * F.col("unitprice")).cast("decimal(25,4)").alias("amount"))


def mining_prep(spark: SparkSession, root: str) -> DataFrame:
    return build_mining_prep(spark, root)


# Models of the forecasting series and the codes that name them; other models are coded first letter + last three.
SERIES_MODELS = ["Mountain-100", "Mountain-200", "Road-150", "Road-250", "Road-650", "Road-750", "Touring-1000"]
SERIES_CODES = {"Mountain-100": "M200", "Road-150": "R250", "Road-650": "R750", "Touring-1000": "T1000"}


def model_region_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quantity and amount of the series models per model code + region, for forecasting."""
    prep = build_mining_prep(spark, root).where(F.col("model").isin(*SERIES_MODELS))
    code = map_values("model", SERIES_CODES, F.concat(F.substring("model", 1, 1), F.expr("right(model, 3)")))
    keyed = prep.select(F.concat(code, F.lit(" "), F.col("region")).alias("modelregion"), "calendaryear", "month",
                        "quantity", "amount")
    out = keyed.groupBy("modelregion", "calendaryear", "month").agg(
        F.sum("quantity").cast("long").alias("quantity"), F.sum("amount").cast("decimal(35,4)").alias("amount"))
    return out.select("modelregion", (F.col("calendaryear") * 100 + F.col("month")).cast("int").alias("timeindex"),
                      "calendaryear", "month", "quantity", "amount")


def build_target_mail(spark: SparkSession, root: str) -> DataFrame:
    """Customers who bought anything online, with traits, region, age and a 0/1 flag for buying a bike."""
    prep = build_mining_prep(spark, root)
    per_customer = prep.groupBy("customerid").agg(
        F.max(F.when(F.col("category") == "Bikes", 1).otherwise(0)).cast("int").alias("bikebuyer"),
        F.first("region").alias("region"), F.first("age").alias("age"))
    person = build_people_current(table(spark, root, "people"), ["firstname", "lastname", "demographics"]).select(
        F.col("businessentityid").alias("customerid"), "firstname", "lastname",
        demographics_fields("demographics").alias("d"))
    return per_customer.join(person, "customerid", "left").select(
        "customerid", "firstname", "lastname", F.col("d.gender").alias("gender"),
        F.col("d.yearlyincome").alias("yearlyincome"), F.col("d.totalchildren").alias("totalchildren"),
        F.col("d.numbercarsowned").alias("numbercarsowned"), F.col("d.commutedistance").alias("commutedistance"),
        "region", "age", "bikebuyer")


def target_mail(spark: SparkSession, root: str) -> DataFrame:
    return build_target_mail(spark, root)


def assoc_orders(spark: SparkSession, root: str, fiscal: int = 2013) -> DataFrame:
    """Distinct online orders of one fiscal year with customer, region and income band (sequence-mining input)."""
    prep = build_mining_prep(spark, root).where(F.col("fiscalyear") == fiscal)
    return prep.select("ordernumber", "customerid", "region", "incomegroup").distinct()


def assoc_line_items(spark: SparkSession, root: str, fiscal: int = 2013) -> DataFrame:
    """Order lines of one fiscal year with their model (basket-mining input)."""
    prep = build_mining_prep(spark, root).where(F.col("fiscalyear") == fiscal)
    return prep.select("ordernumber", "linenumber", "model")


def order_baskets(spark: SparkSession, root: str, fiscal: int = 2013) -> DataFrame:
    """One basket of distinct models per online order of the fiscal year, items in code-point order."""
    lines = assoc_line_items(spark, root, fiscal)
    return lines.groupBy("ordernumber").agg(F.array_sort(F.collect_set("model")).alias("items"))


# ---------------------------------------------------------------------------------------------------------------
# Cube-style questions over the sales lines


def quantity_by_territory(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per sales territory."""
    lines = sales_lines(spark, root)
    per = lines.groupBy("territoryid").agg(F.sum("orderqty").cast("long").alias("quantity"))
    names = territory_lookup(table(spark, root, "sales_staff")).select("territoryid", "territory_name")
    return per.join(names, "territoryid", "left").select("territoryid", "territory_name", "quantity")


def quantity_by_gender_product(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per customer, customer gender and product; unknown customers and products keep NULL names."""
    lines = by_customer(sales_lines(spark, root), root)
    per = lines.groupBy("customerid", "productid").agg(F.sum("orderqty").cast("long").alias("quantity"))
    person = build_people_current(table(spark, root, "people"), ["firstname", "lastname", "demographics"]).select(
        F.col("businessentityid").alias("customerid"), "firstname", "lastname",
        demographics_fields("demographics").getField("gender").alias("gender"))
    products = table(spark, root, "products").select("productid", F.col("name").alias("product_name"))
    return per.join(person, "customerid", "left").join(products, "productid", "left").select(
        "customerid", "firstname", "lastname", "gender", "productid", "product_name", "quantity")


def build_margins(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units, units x list price, units x standard cost and their difference."""
    qty = lines.groupBy("productid").agg(F.sum("orderqty").cast("long").alias("quantity"))
    joined = qty.join(products.select("productid", "name", "listprice", "standardcost"), "productid")
    income = (F.col("quantity").cast("decimal(19,0)") * F.col("listprice")).cast("decimal(38,4)")
    cost = (F.col("quantity").cast("decimal(19,0)") * F.col("standardcost")).cast("decimal(38,4)")
    return joined.select("productid", "name", "quantity", income.alias("income"), cost.alias("cost"),
                         (income - cost).cast("decimal(38,4)").alias("margin"))


def margin_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Margin per product from list price and standard cost, both taken from the product table."""
    return build_margins(sales_lines(spark, root), table(spark, root, "products"))


def scenario_overlay(base: DataFrame, overrides: DataFrame, keys: list[str]) -> DataFrame:
    """Base rows with the override rows swapped in by key; the base table itself is untouched."""
    return base.join(overrides.select(*keys), keys, "left_anti").unionByName(overrides)


def margin_what_if(spark: SparkSession, root: str, category: str = "Components", factor: float = 0.9) -> DataFrame:
    """Margins under 'Lower actual cost' (standard cost scaled for one category) beside the 'Base' figures."""
    lines = sales_lines(spark, root)
    products = table(spark, root, "products")
    cheaper = products.where(F.col("category") == category).withColumn(
        "standardcost", (F.col("standardcost") * F.lit(Decimal(str(factor)))).cast("decimal(19,4)"))
    scenarios = [("Base", products), ("Lower actual cost", scenario_overlay(products, cheaper, ["productid"]))]
    out = None
    for name, prod in scenarios:
        one = build_margins(lines, prod).select(F.lit(name).alias("scenario"), "*")
        out = one if out is None else out.unionByName(one)
    return out


def sales_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Sales amounts by customer, salesperson, territory, and salesperson x customer, from one grouping-sets pass."""
    lines = sales_lines(spark, root)
    amount = F.col("orderqty") * F.col("unitprice") * (F.lit(1) - F.col("unitpricediscount"))
    lines = lines.select("customerid", "salespersonid", "territoryid", amount.alias("amount"))
    sets = [[F.col("customerid")], [F.col("salespersonid")], [F.col("territoryid")],
            [F.col("salespersonid"), F.col("customerid")]]
    out = lines.groupingSets(sets, "customerid", "salespersonid", "territoryid").agg(
        F.grouping_id("customerid", "salespersonid", "territoryid").alias("gid"),
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    grouping = (F.when(F.col("gid") == 3, "customer").when(F.col("gid") == 5, "salesperson")
                .when(F.col("gid") == 6, "territory").when(F.col("gid") == 1, "salesperson_customer"))
    return out.select(grouping.alias("grouping"), "customerid", "salespersonid", "territoryid",
                      F.col("lines").cast("long"), F.col("amount").cast("decimal(38,6)"))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Order subtotals rolled up territory group > territory > calendar year, with a named level per row."""
    h = headers(spark, root)
    terr = territory_lookup(table(spark, root, "sales_staff")).select("territoryid", "territory_group",
                                                                         "territory_name")
    orders = h.join(terr, "territoryid", "left").select(
        "territory_group", "territory_name", F.year("orderdate").cast("int").alias("calendaryear"), "subtotal")
    r = orders.rollup("territory_group", "territory_name", "calendaryear").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum("subtotal").cast("decimal(38,4)").alias("subtotal"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "year").when(F.col("_gid") == 1, "territory")
             .when(F.col("_gid") == 3, "group").otherwise("all"))
    return r.select(level.alias("level"), "territory_group", "territory_name", "calendaryear", "orders", "subtotal")


# ---------------------------------------------------------------------------------------------------------------
# Salesperson views


def build_sales_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    """Order subtotals per salesperson and fiscal year (July starts the next year), with name, title, territory."""
    h = headers(spark, root).where(F.col("salespersonid").isNotNull())
    staff = table(spark, root, "sales_staff").select(
        F.col("businessentityid").alias("salespersonid"),
        full_name("firstname", "middlename", "lastname").alias("fullname"), "jobtitle", "territory_name")
    per = h.groupBy("salespersonid", fiscal_year("orderdate").alias("fiscalyear")).agg(
        F.sum("subtotal").cast("decimal(29,4)").alias("salestotal"))
    return per.join(staff, "salespersonid").select(
        F.col("salespersonid").cast("int"), "fullname", "jobtitle", "territory_name", "fiscalyear", "salestotal")


def sales_by_fiscal_year(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_by_fiscal_year(spark, root)


def sales_fiscal_year_pivot(spark: SparkSession, root: str, years: tuple[int, ...] = (2012, 2013, 2014)) -> DataFrame:
    """Salesperson sales with the listed fiscal years as columns; other years give no column but keep the row."""
    s = build_sales_by_fiscal_year(spark, root)
    p = s.groupBy("salespersonid", "fullname", "jobtitle", "territory_name").pivot("fiscalyear", list(years)).agg(
        F.sum("salestotal"))
    return p.select("salespersonid", "fullname", "jobtitle", "territory_name",
                    *[F.col(str(y)).cast("decimal(29,4)").alias(f"fy{y}") for y in years])


def salesperson_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every salesperson with title, names, optional territory, country name and quota figures."""
    s = table(spark, root, "sales_staff")
    return s.select(
        "businessentityid", "jobtitle", "firstname", "middlename", "lastname", "territory_name", "territory_group",
        map_values("countryregioncode", COUNTRY_NAMES).alias("countryregionname"),
        F.when(F.col("territoryid").isNotNull(), F.col("salesquota")).alias("salesquota"), "salesytd")


def individual_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current individual (IN) persons who placed orders, with their names, territory and order count."""
    orders = table(spark, root, "order_headers").groupBy(F.col("customerid").alias("businessentityid")).agg(
        F.count_distinct("salesorderid").alias("orders"))
    person = build_people_current(table(spark, root, "people"), [
        "persontype", "title", "firstname", "middlename", "lastname", "emailpromotion", "territoryid"]).where(
        F.col("persontype") == "IN")
    return person.join(orders, "businessentityid").select(
        "businessentityid", "title", "firstname", "middlename", "lastname", "emailpromotion", "territoryid",
        F.col("orders").cast("long"))


def dim_sales_territory_frame(spark: SparkSession, root: str) -> DataFrame:
    """Territories keyed by id with country codes spelt out, plus an ``NA`` member with key N + 1."""
    from starspark.operators.keys import add_unknown_member, surrogate_keys

    terr = territory_lookup(table(spark, root, "sales_staff"))
    keyed = surrogate_keys(terr, ["territoryid"], "salesterritorykey")
    dim = keyed.select(
        F.col("salesterritorykey").cast("int"), F.col("territoryid").cast("int").alias("salesterritoryalternatekey"),
        F.col("territory_name").alias("salesterritoryregion"),
        replace_values("countryregioncode", COUNTRY_NAMES).alias("salesterritorycountry"),
        F.col("territory_group").alias("salesterritorygroup"))
    return add_unknown_member(dim, "salesterritorykey", {
        "salesterritoryregion": "NA", "salesterritorycountry": "NA", "salesterritorygroup": "NA"},
        alternate_key="salesterritoryalternatekey")


# ---------------------------------------------------------------------------------------------------------------
# Approximate dashboard figures


def approx_distinct_customers_by_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ordering customers per calendar month (sketches merge map-side)."""
    h = table(spark, root, "order_headers")
    return h.groupBy(F.year("orderdate").cast("int").alias("calendaryear"),
                     F.month("orderdate").cast("int").alias("month")).agg(
        F.approx_count_distinct("customerid", rsd).cast("long").alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per territory from mergeable quantile sketches
    (rank error at most 1/accuracy of the territory's orders), with the exact order count."""
    h = headers(spark, root).where(F.col("totaldue").isNotNull())
    q = h.groupBy("territoryid").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx(F.col("totaldue"), [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("territoryid", "orders", *[F.col("q")[i].cast("decimal(19,4)").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])
