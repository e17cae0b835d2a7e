"""Data-quality jobs over the retail order tables and profiles of every source table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators.quality import check_foreign_keys, check_not_null, check_rules, check_unique, profile_table
from starspark.plans.retail import build_people_current
from starspark.session import reliable_checkpoint, table, table_path
from starspark.sources.writers import load_replace

OLYMPIC_TABLES = ["medal_results", "games_hosts", "country_continents", "country_indicators", "life_expectancy"]
RETAIL_TABLES = ["order_headers", "order_details", "order_reasons", "people", "products", "sales_staff",
                 "currency_rates"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def required_fields_check(spark: SparkSession, root: str) -> DataFrame:
    """NULLs in required columns and over-long text in the order and person tables, one scan per table."""
    return _union([
        check_not_null(table(spark, root, "order_headers"), "order_headers",
                       ["orderdate", "duedate", "status", "customerid", "subtotal", "taxamt", "freight", "totaldue"],
                       {"purchaseordernumber": 25, "accountnumber": 15}),
        check_not_null(table(spark, root, "order_details"), "order_details",
                       ["orderqty", "productid", "unitprice", "unitpricediscount"], {"carriertrackingnumber": 25}),
        check_not_null(table(spark, root, "people"), "people", ["persontype", "firstname", "lastname"],
                       {"title": 8, "firstname": 50, "middlename": 50, "lastname": 50}),
    ])


def order_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Order headers and lines breaking range and cross-column rules; a rule evaluating to NULL passes."""
    h = table(spark, root, "order_headers")
    d = table(spark, root, "order_details")
    header_rules = {
        "due_after_order": F.col("duedate") >= F.col("orderdate"),
        "ship_after_order": F.col("shipdate") >= F.col("orderdate"),
        "status_range": F.col("status").between(1, 8),
        "nonnegative_amounts": (F.col("subtotal") >= 0) & (F.col("taxamt") >= 0) & (F.col("freight") >= 0),
    }
    line_rules = {
        "positive_quantity": F.col("orderqty") > 0,
        "nonnegative_price": F.col("unitprice") >= 0,
        "discount_range": F.col("unitpricediscount").between(0, 1),
    }
    return check_rules(h, "order_headers", "salesorderid", header_rules).unionByName(
        check_rules(d, "order_details", "salesorderdetailid", line_rules))


UNIQUE_KEYS = {
    "order_headers": ["salesorderid"],
    "order_details": ["salesorderdetailid"],
    "order_reasons": ["salesorderid", "salesreasonid"],
    "people": ["businessentityid"],
    "products": ["productid"],
    "currency_rates": ["currencyrateid"],
}


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values occurring more than once where the key should be unique, with row and distinct-row counts."""
    return _union([check_unique(table(spark, root, t), t, keys) for t, keys in UNIQUE_KEYS.items()])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References from the order tables to rows that do not exist; NULL references pass."""
    h = table(spark, root, "order_headers")
    d = table(spark, root, "order_details")
    r = table(spark, root, "order_reasons")
    return _union([
        check_foreign_keys(d, ["salesorderid"], h, ["salesorderid"], "details_order"),
        check_foreign_keys(d, ["productid"], table(spark, root, "products"), ["productid"], "details_product"),
        check_foreign_keys(r, ["salesorderid"], h, ["salesorderid"], "reasons_order"),
        check_foreign_keys(h, ["customerid"], table(spark, root, "people"), ["businessentityid"], "headers_customer"),
        check_foreign_keys(h, ["salespersonid"], table(spark, root, "sales_staff"), ["businessentityid"],
                           "headers_salesperson"),
        check_foreign_keys(h, ["currencyrateid"], table(spark, root, "currency_rates"), ["currencyrateid"],
                           "headers_rate"),
    ]).select("reference", F.col("key_value").cast("long"), "rows")


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column type and NULL count of every source table."""
    return _union([profile_table(table(spark, root, t), t) for t in OLYMPIC_TABLES + RETAIL_TABLES])


def order_totals_check(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """Orders whose stored subtotal disagrees with their lines, or whose total due is NULL or disagrees with
    subtotal + tax + freight."""
    h = table(spark, root, "order_headers").dropDuplicates(["salesorderid"])
    d = table(spark, root, "order_details").dropDuplicates(["salesorderdetailid"])
    line_value = F.coalesce(F.col("unitprice"), F.lit(0)) * F.col("orderqty") * (1 - F.col("unitpricediscount"))
    lines = d.groupBy("salesorderid").agg(F.sum(line_value).alias("lines_total"))
    j = h.join(lines, "salesorderid", "left").select(
        "salesorderid", "subtotal", F.coalesce("lines_total", F.lit(0)).cast("decimal(38,6)").alias("lines_total"),
        "totaldue", (F.col("subtotal") + F.col("taxamt") + F.col("freight")).cast("decimal(21,4)").alias("computed_totaldue"))
    bad = ((F.abs(F.col("subtotal") - F.col("lines_total")) > tolerance) | F.col("totaldue").isNull()
           | (F.col("totaldue") != F.col("computed_totaldue")))
    return j.where(bad)


def currency_rate_coverage(spark: SparkSession, root: str, start: dt.date = dt.date(2011, 5, 31),
                           end: dt.date = dt.date(2014, 6, 30)) -> DataFrame:
    """Per target currency: days quoted, days of the period with no rate, days quoted twice or more, NULL averages."""
    rates = table(spark, root, "currency_rates").select("tocurrencycode", F.to_date("currencyratedate").alias("day"),
                                                         "averagerate")
    period_days = (end - start).days + 1
    per_day = rates.groupBy("tocurrencycode", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("averagerate").isNull()).alias("nulls"),
        F.max(F.col("day").between(F.lit(start), F.lit(end))).alias("in_period"))
    out = per_day.groupBy("tocurrencycode").agg(
        F.count(F.lit(1)).cast("int").alias("days_quoted"),
        F.count_if(F.col("in_period")).alias("_in"),
        F.count_if(F.col("n") >= 2).cast("int").alias("days_repeated"),
        F.sum("nulls").cast("long").alias("null_average"))
    return out.select("tocurrencycode", "days_quoted", (F.lit(period_days) - F.col("_in")).cast("int").alias("days_missing"),
                      "days_repeated", "null_average")


def cancel_orders_cascade(spark: SparkSession, root: str, cancelled_status: int = 6) -> DataFrame:
    """Delete cancelled orders together with their lines and reasons; report deleted and kept rows per table.

    Cancelled orders are ids with a header of the cancelled status. Each table is rewritten under the warehouse
    without those ids (the source files are never modified), replacing the previous rewrite, so a rerun over the
    same input deletes nothing more and stores the same tables.
    """
    tables = {n: table(spark, root, n) for n in ("order_headers", "order_details", "order_reasons")}
    cancelled = tables["order_headers"].where(F.col("status") == cancelled_status).select("salesorderid").distinct()
    rows = []
    for name, df in tables.items():
        flagged = df.join(cancelled.withColumn("_ss_cancel", F.lit(True)), "salesorderid", "left")
        flagged = reliable_checkpoint(flagged)
        kept = flagged.where(F.col("_ss_cancel").isNull()).select(*df.columns)
        load_replace(kept, table_path(spark, "retail", f"{name}_kept"))
        counts = flagged.agg(F.count_if(F.col("_ss_cancel").isNotNull()).cast("long").alias("rows_deleted"),
                             F.count_if(F.col("_ss_cancel").isNull()).cast("long").alias("rows_kept"))
        rows.append(counts.select(F.lit(name).alias("table_name"), "*"))
    return _union(rows)


def people_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Person ids with several versions (updates) and how many."""
    return check_unique(table(spark, root, "people"), "people", ["businessentityid"])


def current_people(spark: SparkSession, root: str) -> DataFrame:
    return build_people_current(table(spark, root, "people"))
