"""Retail warehouse loads: currency dimension and rate fact, territory and department-group dimensions, sales
reason and order enrichment facts (insert-only), the person upsert and the order intake with quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.functions.scalars import date_key, map_values, order_number, strip_text, threshold_flag
from starspark.operators.keys import lookup_table, surrogate_keys
from starspark.operators.quality import check_foreign_keys, fail_if_any
from starspark.plans.retail import build_people_current, dedupe_lines, dim_sales_territory_frame, numbered_lines
from starspark.session import reliable_checkpoint, table, table_path
from starspark.sources.writers import current_version, load_incremental, load_replace, read_current, write_csv


def build_dim_currency(rates: DataFrame) -> DataFrame:
    """Distinct (code, name) with a name, keyed by name then code in code-point order."""
    dim = rates.where(F.col("tocurrencyname").isNotNull()).select(
        F.col("tocurrencycode").alias("currencyalternatekey"), F.col("tocurrencyname").alias("currencyname")).distinct()
    keyed = surrogate_keys(dim, ["currencyname", "currencyalternatekey"], "currencykey")
    return keyed.select(F.col("currencykey").cast("int"), "currencyalternatekey", "currencyname")


def build_fact_currency_rate(rates: DataFrame, dim: DataFrame) -> DataFrame:
    """Rate rows with the currency's key (the largest for its code, so no fan-out) and a yyyymmdd date key; rates
    of currencies without a key are dropped."""
    keys = lookup_table(dim, ["currencyalternatekey"], "currencykey").withColumnRenamed(
        "currencyalternatekey", "tocurrencycode")
    return rates.join(keys, "tocurrencycode").select(
        F.col("currencykey").cast("int"), date_key("currencyratedate").alias("datekey"), "averagerate",
        "endofdayrate", F.col("currencyratedate").alias("date"))


def dim_currency(spark: SparkSession, root: str) -> DataFrame:
    dim = build_dim_currency(table(spark, root, "currency_rates"))
    load_replace(dim, table_path(spark, "retail", "dimcurrency"))
    return dim


def fact_currency_rate(spark: SparkSession, root: str) -> DataFrame:
    rates = table(spark, root, "currency_rates")
    return build_fact_currency_rate(rates, build_dim_currency(rates))


def retail_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace ``dimcurrency``, then ``factcurrencyrate`` keyed against the dimension as written; report counts."""
    rates = table(spark, root, "currency_rates")
    dim = load_replace(build_dim_currency(rates), table_path(spark, "retail", "dimcurrency"))
    fact = build_fact_currency_rate(rates, dim)
    fail_if_any(check_foreign_keys(fact, ["currencykey"], dim, ["currencykey"], "factcurrencyrate_currencykey"),
                "fact currency keys missing from dimcurrency")
    fact = load_replace(fact, table_path(spark, "retail", "factcurrencyrate"))
    return (dim.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("dimcurrency").alias("table_name"), "row_count")
            .unionByName(fact.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit("factcurrencyrate").alias("table_name"), "row_count")))


def build_dim_department_group(groups: DataFrame, group_column: str) -> DataFrame:
    """Distinct non-NULL group names keyed in name order, with a NULL parent key."""
    names = groups.where(F.col(group_column).isNotNull()).select(
        F.col(group_column).alias("departmentgroupname")).distinct()
    keyed = surrogate_keys(names, ["departmentgroupname"], "departmentgroupkey")
    return keyed.select(F.col("departmentgroupkey").cast("int"),
                        F.lit(None).cast("int").alias("parentdepartmentgroupkey"), "departmentgroupname")


def dim_department_group(spark: SparkSession, root: str) -> DataFrame:
    """The groups of the departments, without their parents."""
    return build_dim_department_group(table(spark, root, "departments"), "groupname")


def build_department_tree(departments: DataFrame) -> DataFrame:
    """Department groups, named by a department or as a parent, each with the key of its parent group.

    A group whose departments name several parents takes the smallest name.
    """
    groups = departments.select(F.col("groupname").alias("name"), F.col("parentgroupname").alias("parent"))
    names = groups.unionByName(groups.select(F.col("parent").alias("name"), F.lit(None).cast("string").alias("parent")))
    keyed = surrogate_keys(names.where("name is not null").groupBy("name").agg(F.min("parent").alias("parent")), ["name"],
                           "key").withColumn("key", F.col("key").cast("int"))
    parents = keyed.select(F.col("name").alias("parent"), F.col("key").alias("parentdepartmentgroupkey"))
    return keyed.join(parents, "parent", "left").select(
        F.col("key").alias("departmentgroupkey"), "parentdepartmentgroupkey", F.col("name").alias("departmentgroupname"))


def department_group_dimension(spark: SparkSession, root: str) -> DataFrame:
    return load_replace(build_department_tree(table(spark, root, "departments")),
                        table_path(spark, "retail", "dimdepartmentgroup"))


def dim_sales_territory(spark: SparkSession, root: str) -> DataFrame:
    """Territory dimension with an ``NA`` member, exported as CSV with a header and no index column."""
    dim = dim_sales_territory_frame(spark, root)
    write_csv(dim.coalesce(1), table_path(spark, "retail", "dimsalesterritory_csv"))
    return dim


def build_fact_sales_reason(headers: DataFrame, details: DataFrame, reasons: DataFrame) -> DataFrame:
    """One row per (order line, reason given for its order), for orders with a header."""
    lines = numbered_lines(dedupe_lines(details.select("salesorderid", "salesorderdetailid")))
    lines = lines.join(headers.select("salesorderid").distinct(), "salesorderid", "left_semi")
    r = reasons.select("salesorderid", "salesreasonid").distinct()
    return lines.join(r, "salesorderid").select(
        order_number("salesorderid").alias("salesordernumber"), F.col("linenumber").cast("int").alias("salesorderlinenumber"),
        F.col("salesreasonid").cast("int").alias("salesreasonkey"))


def fact_sales_reason(spark: SparkSession, root: str) -> DataFrame:
    """Build the reason fact and append only rows not yet in the target; a second run appends nothing."""
    fact = reliable_checkpoint(build_fact_sales_reason(
        table(spark, root, "order_headers"), table(spark, root, "order_details"), table(spark, root, "order_reasons")))
    load_incremental(fact, table_path(spark, "retail", "factsalesreason"),
                     ["salesordernumber", "salesorderlinenumber", "salesreasonkey"])
    return fact


def build_fact_order_enrichment(headers: DataFrame, details: DataFrame, high_value: int = 8000) -> DataFrame:
    """Each distinct order line with its order's mean discount, processing time and a high-value flag."""
    order = Window.partitionBy("salesorderid")
    # Discounts are summed up as decimals, so the mean does not depend on the order in which tasks finish.
    mean = F.try_divide(F.sum("unitpricediscount").over(order).cast("double"), F.count("unitpricediscount").over(order))
    lines = numbered_lines(dedupe_lines(details)).where("salesorderid is not null").withColumn("average_discount", mean)
    h = headers.dropDuplicates(["salesorderid"]).select(
        "salesorderid", (F.col("shipdate") - F.col("orderdate")).alias("order_processing_duration"),
        threshold_flag("totaldue", high_value).alias("is_high_value_order"))
    j = lines.join(h, "salesorderid", "left")
    return j.select(order_number("salesorderid").alias("salesordernumber"),
                    F.col("linenumber").cast("int").alias("salesorderlinenumber"), "average_discount",
                    "order_processing_duration",
                    F.coalesce("is_high_value_order", F.lit(0)).cast("int").alias("is_high_value_order"))


def fact_order_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Build the enriched line fact and append only lines not yet in the target."""
    fact = reliable_checkpoint(build_fact_order_enrichment(table(spark, root, "order_headers"),
                                                           table(spark, root, "order_details")))
    load_incremental(fact, table_path(spark, "retail", "factorderenrichment"),
                     ["salesordernumber", "salesorderlinenumber"])
    return fact


def upsert_latest(updates: DataFrame, path: str, key: str, version: str) -> DataFrame:
    """Merge ``updates`` into the table at ``path``: a key's row is replaced by one with a later ``version``, new
    keys are inserted, and merging the same input again changes nothing. The merged table is a new version; until it is
    complete, the earlier one stays in force."""
    spark = updates.sparkSession
    latest = build_people_current(updates) if key == "businessentityid" and version == "modifieddate" else updates
    if current_version(spark, path):
        merged = read_current(spark, path).unionByName(latest)
        from starspark.operators.keys import dedupe_keep
        merged = dedupe_keep(merged, [key], [version], keep="last")
    else:
        merged = latest
    return load_replace(merged, path)


def people_current(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of each person in ``root``; the versions are also merged into the person table (an upsert
    that replaces a row only by a later version, so rerunning the same input changes nothing)."""
    people = table(spark, root, "people")
    upsert_latest(people, table_path(spark, "retail", "person"), "businessentityid", "modifieddate")
    return build_people_current(people)


def sales_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Order intake: drop repeated rows, quarantine invalid rows with the rule they failed, write clean tables.

    Headers are invalid when their salesperson is unknown; lines when quantity <= 0, price is NULL, the product is
    unknown or the order has no header. Outputs replace this job's previous outputs.
    """
    h_raw = table(spark, root, "order_headers")
    d_raw = table(spark, root, "order_details")
    staff = table(spark, root, "sales_staff").select(F.col("businessentityid").alias("_sp")).distinct()
    products = table(spark, root, "products").select(F.col("productid").alias("_pid")).distinct()

    h = h_raw.distinct()
    h_flag = h.join(staff, h["salespersonid"] == staff["_sp"], "left").select(
        *h.columns, F.when(F.col("salespersonid").isNotNull() & F.col("_sp").isNull(), "unknown_salesperson")
        .alias("failed_rule"))
    h_flag = reliable_checkpoint(h_flag)
    header_ids = h.select(F.col("salesorderid").alias("_hid")).distinct()
    d = d_raw.distinct()
    d_flag = (d.join(products, d["productid"] == products["_pid"], "left")
              .join(header_ids, d["salesorderid"] == header_ids["_hid"], "left"))
    rule = (F.when(F.col("orderqty") <= 0, "nonpositive_quantity").when(F.col("unitprice").isNull(), "null_price")
            .when(F.col("_pid").isNull(), "unknown_product").when(F.col("_hid").isNull(), "missing_header"))
    d_flag = reliable_checkpoint(d_flag.select(*d.columns, rule.alias("failed_rule")))

    out = []
    for name, raw, flagged in (("order_headers", h_raw, h_flag), ("order_details", d_raw, d_flag)):
        clean = flagged.where(F.col("failed_rule").isNull()).drop("failed_rule")
        clean.write.mode("overwrite").parquet(table_path(spark, "ingest", name))
        flagged.where(F.col("failed_rule").isNotNull()).write.mode("overwrite").parquet(
            table_path(spark, "ingest", f"{name}_quarantine"))
        rows_read = raw.agg(F.count(F.lit(1))).scalar()
        stats = flagged.agg(F.count(F.lit(1)).alias("distinct_rows"),
                            F.count_if(F.col("failed_rule").isNotNull()).alias("rows_quarantined"),
                            rows_read.alias("rows_read"))
        out.append(stats.select(
            F.lit(name).alias("table_name"), F.col("rows_read").cast("long"),
            (F.col("rows_read") - F.col("distinct_rows")).cast("long").alias("rows_repeated"),
            F.col("rows_quarantined").cast("long"),
            (F.col("distinct_rows") - F.col("rows_quarantined")).cast("long").alias("rows_written")))
    return out[0].unionByName(out[1])


# Culture ids of the product descriptions and their language names.
CULTURE_NAMES = {
    "zh-cht": "Traditional Chinese",
    "fr": "French",
    "ar": "Arabic",
    "he": "Hebrew",
    "th": "Thai",
    "en": "English",
}


def build_fact_product_description(products: DataFrame, descriptions: DataFrame,
                                   culture_names: dict[str, str] = CULTURE_NAMES) -> DataFrame:
    """One row per product and description of its model, with the language's name.

    Culture ids are blank-padded, so they are stripped first. Cultures without a name fail the load, which lists them all;
    descriptions of models that no product has don't count.
    """
    texts = descriptions.dropDuplicates(["productdescriptionid"]).withColumn("cultureid", strip_text("cultureid"))
    joined = products.where("productmodelid is not null").select(
        F.col("productid").alias("productkey"), "productmodelid").distinct().join(texts, "productmodelid").select(
        "productkey", "cultureid", map_values("cultureid", culture_names).alias("culturename"),
        F.col("description").alias("productdescription"))
    unmapped = joined.where("culturename is null").select("cultureid").distinct()
    fail_if_any(unmapped, "unmapped culture ids", shown=1000)
    return joined.drop("cultureid")


def product_description_fact(spark: SparkSession, root: str) -> DataFrame:
    return load_replace(build_fact_product_description(table(spark, root, "products"),
                                                       table(spark, root, "product_descriptions")),
                        table_path(spark, "retail", "factproductdescription"))
