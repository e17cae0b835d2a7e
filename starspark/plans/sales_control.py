"""Figures for sales control: orders revalued at the rate of their day, and sales of managers with their teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.functions.tree import level_path, org_levels
from starspark.plans.retail import headers
from starspark.session import table


def revalue_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order in a foreign currency at its booked rate and at the rate last quoted on or before its date.

    ``orders`` hold one row each; those whose booked rate is unknown give none. Without a quote up to the order's date,
    the figures of the day are NULL.
    """
    pair = ["fromcurrencycode", "tocurrencycode"]
    booked = orders.select("salesorderid", "currencyrateid", "subtotal", F.to_date("orderdate").alias("day")).join(
        rates.select("currencyrateid", *pair, F.col("endofdayrate").alias("booked_rate")), "currencyrateid")
    quotes = rates.groupBy(*pair, F.to_date("currencyratedate").alias("day")).agg(
        F.max_by(F.struct(F.to_date("currencyratedate").alias("rate_date"), F.col("endofdayrate").alias("day_rate")),
                 "currencyrateid").alias("quote"))
    # Quotes and order dates of a currency in one line of days: each day sees the last quote so far. Its length is the
    # number of days, however many orders there are.
    days = quotes.unionByName(booked.select(*pair, "day").distinct(), allowMissingColumns=True).groupBy(*pair, "day").agg(
        F.first("quote", ignorenulls=True).alias("quote"))
    so_far = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select(*(F.col(c).alias(f"_{c}") for c in (*pair, "day")),
                        F.last("quote", ignorenulls=True).over(so_far).alias("quote"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*pair, "day")]
    # One digit less before the point lets the products keep all eight after it.
    subtotal, day_rate = F.col("subtotal").cast("decimal(18,4)"), F.col("quote.day_rate")
    gain = (day_rate - F.col("booked_rate")).cast("decimal(19,4)")
    return booked.join(known, same, "left").select(
        "salesorderid", F.col("tocurrencycode").alias("currencycode"), "booked_rate", "quote.rate_date", "quote.day_rate",
        (subtotal * F.col("booked_rate")).alias("booked_amount"), (subtotal * day_rate).alias("day_amount"),
        (subtotal * gain).alias("difference"))


def order_currency_revaluation(spark: SparkSession, root: str) -> DataFrame:
    return revalue_orders(headers(spark, root), table(spark, root, "currency_rates"))


def team_sales(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """Own sales of each member of the staff, and sales and quota together with everyone below in the organisation tree.

    ``orders`` hold one row each. Everybody's figures are added to all positions above, so no pairs of people are
    formed. People whose position can't be read have nobody above or below.
    """
    sold = orders.groupBy(F.col("salespersonid").alias("businessentityid")).agg(F.sum("subtotal").alias("sold"))
    people = staff.select("businessentityid", "jobtitle", "salesquota", org_levels(F.col("organizationnode")).alias("levels")
                          ).join(sold, "businessentityid", "left").select(
        "businessentityid", "jobtitle", "salesquota", "levels", level_path("levels").alias("orgpath"),
        F.coalesce("sold", F.lit(0)).cast("decimal(38,4)").alias("own_subtotal"))
    depth = F.size("levels")
    above = F.when(depth > 0, F.transform(F.sequence(F.lit(0), depth - 1), lambda n: level_path(F.slice("levels", 1, n))))
    below = people.select(F.explode(above).alias("orgpath"), "own_subtotal", "salesquota").groupBy("orgpath").agg(
        F.count("*").alias("people_below"), F.sum("own_subtotal").alias("subtotal_below"),
        F.sum("salesquota").alias("quota_below"))
    zero = lambda c: F.coalesce(c, F.lit(0))
    quota = F.when(F.coalesce("salesquota", "quota_below").isNotNull(), zero("salesquota") + zero("quota_below"))
    return people.join(below, "orgpath", "left").select(
        "businessentityid", "jobtitle", "orgpath", zero("people_below").alias("people_below"), "own_subtotal",
        (F.col("own_subtotal") + zero("subtotal_below")).cast("decimal(38,4)").alias("team_subtotal"),
        quota.cast("decimal(38,4)").alias("team_quota"))


def manager_team_sales(spark: SparkSession, root: str) -> DataFrame:
    return team_sales(table(spark, root, "sales_staff"), headers(spark, root))
