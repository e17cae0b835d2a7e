"""Order data set right or set side by side: repaired totals, sales against the staff list, and months compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.operators.relational import update_from
from starspark.plans.retail import dedupe_lines, headers
from starspark.session import reliable_checkpoint, table, table_path
from starspark.sources.writers import load_replace

TOLERANCE = 0.01


def repair_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``orders``, one row each, with the subtotals and totals that disagree with their lines corrected.

    A subtotal more than a cent off becomes the sum of the lines. It stays if there are no lines or one has no price.
    Repairing the result again changes nothing.
    """
    value = (F.col("orderqty").cast("decimal(5,0)") * F.col("unitprice")
             * (1 - F.col("unitpricediscount").cast("decimal(10,4)")))
    sums = dedupe_lines(lines).groupBy("salesorderid").agg(
        F.sum(value).alias("lines_total"), F.bool_and(F.col("unitprice").isNotNull()).alias("priced"))
    wrong = orders.select("salesorderid", F.col("subtotal").alias("stored")).join(sums.where("priced"), "salesorderid").where(
        F.abs(F.col("stored") - F.col("lines_total")) > F.lit(TOLERANCE).cast("decimal(4,2)"))
    corrected = wrong.select("salesorderid", F.round("lines_total", 4).alias("subtotal"))
    types = dict(orders.dtypes)
    return (update_from(orders, corrected, ["salesorderid"], ["subtotal"])
            .withColumn("totaldue", (F.col("subtotal") + F.col("taxamt") + F.col("freight")).cast(types["totaldue"]))
            .withColumn("subtotal", F.col("subtotal").cast(types["subtotal"])))


def order_totals_repair(spark: SparkSession, root: str) -> DataFrame:
    """Store the order headers with repaired totals; returns the totals of every order and whether they changed."""
    orders = headers(spark, root)
    repaired = load_replace(repair_totals(orders, table(spark, root, "order_details")),
                            table_path(spark, "retail", "orderheaders_repaired"))
    stored = orders.select("salesorderid", F.struct("subtotal", "totaldue").alias("stored"))
    same = (F.col("subtotal").eqNullSafe(F.col("stored.subtotal")) & F.col("totaldue").eqNullSafe(F.col("stored.totaldue")))
    return repaired.join(stored, "salesorderid").select(
        "salesorderid", F.col("subtotal").cast("decimal(38,4)"), F.col("totaldue").cast("decimal(38,4)"),
        (~same).alias("changed"))


def reconcile_staff_sales(staff: DataFrame, orders: DataFrame) -> DataFrame:
    """Every salesperson who is listed or has orders, with both sides' figures. ``orders`` hold one row per order."""
    # Summed per territory first, so that counting territories needs no list of them.
    sold = (orders.where("salespersonid is not null").groupBy("salespersonid", "territoryid")
            .agg(F.count("*").alias("orders"), F.sum("subtotal").alias("subtotal")).groupBy("salespersonid")
            .agg(F.sum("orders").alias("orders"), F.sum("subtotal").alias("subtotal"),
                 F.count("territoryid").alias("order_territories")))
    listed = staff.select(F.col("businessentityid").alias("salespersonid"), F.lit(True).alias("listed"), "jobtitle",
                          "territory_name", "salesquota")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return listed.join(sold, "salespersonid", "full").select(
        "salespersonid", F.coalesce("listed", F.lit(False)).alias("listed"), "jobtitle", "territory_name", "salesquota",
        zero("orders").alias("orders"), zero("subtotal").cast("decimal(29,4)").alias("subtotal"),
        zero("order_territories").alias("order_territories"))


def staff_sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_staff_sales(table(spark, root, "sales_staff"), headers(spark, root))


def compare_periods(orders: DataFrame) -> DataFrame:
    """Monthly subtotal per territory, the fiscal year to date, the same month a year before and the growth since.

    Every territory has a row for each month from the first to the last with any order. ``orders`` hold one row each.
    """
    month = F.trunc("orderdate", "month").alias("month")
    sums = reliable_checkpoint(orders.groupBy("territoryid", month).agg(F.sum("subtotal").alias("subtotal")))
    first, last = (F.lit(day).cast("date") for day in sums.agg(F.min("month"), F.max("month")).first())
    grid = sums.select("territoryid").distinct().select(
        "territoryid", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    months = grid.join(sums, ["territoryid", "month"], "left").withColumn(
        "subtotal", F.coalesce("subtotal", F.lit(0)).cast("decimal(38,4)")).withColumn(
        "fiscalyear", F.year(F.add_months("month", 6)))
    history = Window.partitionBy("territoryid").orderBy("month")
    compared = months.withColumn("year_before", F.lag("subtotal", 12).over(history)).withColumn(
        "fiscal_to_date", F.sum("subtotal").over(Window.partitionBy("territoryid", "fiscalyear").orderBy("month")))
    before = F.col("year_before").cast("double")
    return compared.select(
        "territoryid", F.year("month").alias("calendaryear"), F.month("month").alias("month"), "fiscalyear", "subtotal",
        F.col("fiscal_to_date").cast("decimal(38,4)").alias("fiscal_to_date"), "year_before",
        F.when(before != 0, (F.col("subtotal") - F.col("year_before")).cast("double") / before).alias("growth"))


def sales_period_comparison(spark: SparkSession, root: str) -> DataFrame:
    return compare_periods(headers(spark, root))
