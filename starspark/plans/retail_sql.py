"""DuckDB statements of what the retail queries return, over the source tables as views.

XML fields are read with regular expressions here, independently of the Spark XML parser the jobs use; a survey
document that is cut short (no closing root tag) counts as malformed and yields no fields.
"""

PEOPLE_CURRENT_SQL = """
SELECT * FROM people
QUALIFY row_number() OVER (PARTITION BY businessentityid ORDER BY modifieddate DESC) = 1"""

_DEMO = """
demo AS (
  SELECT businessentityid, territoryid, firstname, lastname,
         CASE WHEN demographics LIKE '%</IndividualSurvey>' THEN
           TRY_CAST(left(nullif(regexp_extract(demographics, '<BirthDate>([^<]*)</BirthDate>', 1), ''), 10) AS DATE)
         END AS birthdate,
         CASE WHEN demographics LIKE '%</IndividualSurvey>' THEN
           TRY_CAST(nullif(regexp_extract(demographics, '<YearlyIncome>([^<]*)</YearlyIncome>', 1), '') AS INTEGER)
         END AS yearlyincome,
         CASE WHEN demographics LIKE '%</IndividualSurvey>' AND demographics LIKE '%<Gender>%' THEN
           regexp_extract(demographics, '<Gender>([^<]*)</Gender>', 1) END AS gender,
         CASE WHEN demographics LIKE '%</IndividualSurvey>' THEN
           TRY_CAST(nullif(regexp_extract(demographics, '<TotalChildren>([^<]*)</TotalChildren>', 1), '') AS INTEGER)
         END AS totalchildren,
         CASE WHEN demographics LIKE '%</IndividualSurvey>' THEN
           TRY_CAST(nullif(regexp_extract(demographics, '<NumberCarsOwned>([^<]*)</NumberCarsOwned>', 1), '') AS INTEGER)
         END AS numbercarsowned,
         CASE WHEN demographics LIKE '%</IndividualSurvey>' AND demographics LIKE '%<CommuteDistance>%' THEN
           regexp_extract(demographics, '<CommuteDistance>([^<]*)</CommuteDistance>', 1) END AS commutedistance
  FROM (""" + PEOPLE_CURRENT_SQL + """)
)"""

MINING_PREP_SQL = f"""
WITH {_DEMO},
h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
d AS (SELECT *, row_number() OVER (PARTITION BY salesorderid ORDER BY salesorderdetailid) AS linenumber
      FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM order_details)),
t AS (SELECT territoryid, min(territory_group) AS territory_group FROM sales_staff
      WHERE territoryid IS NOT NULL GROUP BY 1)
SELECT p.category, coalesce(p.model_name, p.name) AS model, h.customerid, t.territory_group AS region,
       CAST(CASE WHEN demo.birthdate IS NULL THEN NULL ELSE
         2014 - year(demo.birthdate) - CASE WHEN 6 < month(demo.birthdate)
           OR (month(demo.birthdate) = 6 AND 30 < day(demo.birthdate)) THEN 1 ELSE 0 END END AS INTEGER) AS age,
       CASE WHEN demo.yearlyincome < 40000 THEN 'Low' WHEN demo.yearlyincome > 60000 THEN 'High'
            ELSE 'Moderate' END AS incomegroup,
       CAST(year(h.orderdate) AS INTEGER) AS calendaryear,
       CAST(year(h.orderdate + INTERVAL 6 MONTH) AS INTEGER) AS fiscalyear,
       CAST(month(h.orderdate) AS INTEGER) AS month, 'SO' || h.salesorderid AS ordernumber,
       CAST(d.linenumber AS INTEGER) AS linenumber, CAST(d.orderqty AS INTEGER) AS quantity,
       CAST(d.orderqty * d.unitprice AS DECIMAL(25,4)) AS amount
FROM d JOIN h USING (salesorderid) JOIN products p USING (productid)
JOIN demo ON demo.businessentityid = h.customerid
LEFT JOIN t ON t.territoryid = demo.territoryid
WHERE h.onlineorderflag AND p.category IS NOT NULL"""

TARGET_MAIL_SQL = f"""
WITH {_DEMO}, prep AS ({MINING_PREP_SQL})
SELECT prep.customerid, demo.firstname, demo.lastname, demo.gender, demo.yearlyincome, demo.totalchildren,
       demo.numbercarsowned, demo.commutedistance, min(prep.region) AS region, min(prep.age) AS age,
       max(CASE WHEN category = 'Bikes' THEN 1 ELSE 0 END) AS bikebuyer
FROM prep JOIN demo ON demo.businessentityid = prep.customerid
GROUP BY ALL"""

ASSOC_ORDERS_SQL = f"""
SELECT DISTINCT ordernumber, customerid, region, incomegroup FROM ({MINING_PREP_SQL}) WHERE fiscalyear = 2013"""

ASSOC_LINE_ITEMS_SQL = f"SELECT ordernumber, linenumber, model FROM ({MINING_PREP_SQL}) WHERE fiscalyear = 2013"

ORDER_BASKETS_SQL = f"""
SELECT ordernumber, list_sort(list(DISTINCT model)) AS items FROM ({ASSOC_LINE_ITEMS_SQL}) GROUP BY 1"""

MODEL_REGION_TIME_SERIES_SQL = f"""
WITH prep AS ({MINING_PREP_SQL}),
s AS (SELECT CASE model WHEN 'Mountain-100' THEN 'M200' WHEN 'Road-150' THEN 'R250' WHEN 'Road-650' THEN 'R750'
                        WHEN 'Touring-1000' THEN 'T1000' ELSE left(model, 1) || right(model, 3) END
             || ' ' || region AS modelregion, calendaryear, month, quantity, amount
      FROM prep WHERE model IN ('Mountain-100', 'Mountain-200', 'Road-150', 'Road-250', 'Road-650', 'Road-750',
                                'Touring-1000'))
SELECT modelregion, CAST(calendaryear * 100 + month AS INTEGER) AS timeindex, calendaryear, month,
       sum(quantity) AS quantity, sum(amount) AS amount
FROM s GROUP BY modelregion, calendaryear, month"""

_LINES = """
h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
l AS (SELECT d.*, h.customerid, h.salespersonid, h.territoryid
      FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM order_details) d JOIN h USING (salesorderid))"""

QUANTITY_BY_TERRITORY_SQL = f"""
WITH {_LINES},
t AS (SELECT territoryid, min(territory_name) AS territory_name FROM sales_staff GROUP BY 1)
SELECT l.territoryid, t.territory_name, sum(orderqty) AS quantity FROM l LEFT JOIN t USING (territoryid) GROUP BY 1, 2"""

_MARGIN = """
SELECT q.productid, p.name, q.quantity, CAST(q.quantity * p.listprice AS DECIMAL(38,4)) AS income,
       CAST(q.quantity * {cost} AS DECIMAL(38,4)) AS cost,
       CAST(q.quantity * p.listprice - q.quantity * {cost} AS DECIMAL(38,4)) AS margin
FROM (SELECT productid, sum(orderqty) AS quantity FROM l GROUP BY 1) q JOIN products p USING (productid)"""

MARGIN_BY_PRODUCT_SQL = f"WITH {_LINES} " + _MARGIN.format(cost="p.standardcost")

MARGIN_WHAT_IF_SQL = f"WITH {_LINES} SELECT 'Base' AS scenario, * FROM (" + _MARGIN.format(cost="p.standardcost") + \
    ") UNION ALL SELECT 'Lower actual cost', * FROM (" + _MARGIN.format(
        cost="(CASE WHEN p.category = 'Components' THEN CAST(p.standardcost * 0.9 AS DECIMAL(19,4)) "
             "ELSE p.standardcost END)") + ")"

SALES_BREAKDOWNS_SQL = f"""
WITH {_LINES},
a AS (SELECT customerid, salespersonid, territoryid, orderqty * unitprice * (1 - unitpricediscount) AS amount FROM l)
SELECT 'customer' AS grouping, customerid, NULL::INTEGER AS salespersonid, NULL::INTEGER AS territoryid,
       count(*) AS lines, coalesce(sum(amount), 0) AS amount FROM a GROUP BY customerid
UNION ALL SELECT 'salesperson', NULL, salespersonid, NULL, count(*), coalesce(sum(amount), 0) FROM a GROUP BY salespersonid
UNION ALL SELECT 'territory', NULL, NULL, territoryid, count(*), coalesce(sum(amount), 0) FROM a GROUP BY territoryid
UNION ALL SELECT 'salesperson_customer', customerid, salespersonid, NULL, count(*), coalesce(sum(amount), 0)
FROM a GROUP BY salespersonid, customerid"""

SALES_ROLLUP_SQL = """
WITH h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
t AS (SELECT territoryid, min(territory_group) AS territory_group, min(territory_name) AS territory_name
      FROM sales_staff WHERE territoryid IS NOT NULL GROUP BY 1),
o AS (SELECT t.territory_group, t.territory_name, CAST(year(orderdate) AS INTEGER) AS calendaryear, subtotal
      FROM h LEFT JOIN t USING (territoryid))
SELECT CASE grouping(territory_group, territory_name, calendaryear) WHEN 0 THEN 'year' WHEN 1 THEN 'territory'
       WHEN 3 THEN 'group' ELSE 'all' END AS level, territory_group, territory_name, calendaryear,
       count(*) AS orders, sum(subtotal) AS subtotal
FROM o GROUP BY ROLLUP (territory_group, territory_name, calendaryear)"""

SALES_BY_FISCAL_YEAR_SQL = """
WITH h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers)
SELECT s.businessentityid AS salespersonid,
       CASE WHEN s.middlename IS NULL THEN s.firstname || ' ' || s.lastname
            ELSE s.firstname || ' ' || s.middlename || ' ' || s.lastname END AS fullname,
       s.jobtitle, s.territory_name, CAST(year(h.orderdate + INTERVAL 6 MONTH) AS INTEGER) AS fiscalyear,
       sum(h.subtotal) AS salestotal
FROM h JOIN sales_staff s ON s.businessentityid = h.salespersonid GROUP BY ALL"""

SALES_FISCAL_YEAR_PIVOT_SQL = f"""
SELECT salespersonid, fullname, jobtitle, territory_name,
       sum(salestotal) FILTER (WHERE fiscalyear = 2012) AS fy2012,
       sum(salestotal) FILTER (WHERE fiscalyear = 2013) AS fy2013,
       sum(salestotal) FILTER (WHERE fiscalyear = 2014) AS fy2014
FROM ({SALES_BY_FISCAL_YEAR_SQL}) GROUP BY ALL"""

SALESPERSON_DIRECTORY_SQL = """
SELECT businessentityid, jobtitle, firstname, middlename, lastname, territory_name, territory_group,
       CASE countryregioncode WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'FR' THEN 'France'
            WHEN 'DE' THEN 'Germany' WHEN 'AU' THEN 'Australia' WHEN 'GB' THEN 'United Kingdom' END
         AS countryregionname,
       CASE WHEN territoryid IS NOT NULL THEN salesquota END AS salesquota, salesytd
FROM sales_staff"""

INDIVIDUAL_CUSTOMERS_SQL = f"""
SELECT p.businessentityid, p.title, p.firstname, p.middlename, p.lastname, p.emailpromotion, p.territoryid,
       count(DISTINCT h.salesorderid) AS orders
FROM ({PEOPLE_CURRENT_SQL}) p JOIN order_headers h ON h.customerid = p.businessentityid
WHERE p.persontype = 'IN' GROUP BY ALL"""

SORTED_ORDER_COPY_SQL = "SELECT * FROM order_details"
ALIAS_KEY_VIEWS_SQL = "SELECT salesorderid AS id, * FROM order_headers"

ORDER_RULE_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'order_headers' AS table_name, 'due_after_order' AS rule, salesorderid AS row_key FROM order_headers
  WHERE NOT coalesce(duedate >= orderdate, true)
  UNION ALL SELECT 'order_headers', 'ship_after_order', salesorderid FROM order_headers
  WHERE NOT coalesce(shipdate >= orderdate, true)
  UNION ALL SELECT 'order_headers', 'status_range', salesorderid FROM order_headers
  WHERE NOT coalesce(status BETWEEN 1 AND 8, true)
  UNION ALL SELECT 'order_headers', 'nonnegative_amounts', salesorderid FROM order_headers
  WHERE NOT coalesce(subtotal >= 0 AND taxamt >= 0 AND freight >= 0, true)
  UNION ALL SELECT 'order_details', 'positive_quantity', salesorderdetailid FROM order_details
  WHERE NOT coalesce(orderqty > 0, true)
  UNION ALL SELECT 'order_details', 'nonnegative_price', salesorderdetailid FROM order_details
  WHERE NOT coalesce(unitprice >= 0, true)
  UNION ALL SELECT 'order_details', 'discount_range', salesorderdetailid FROM order_details
  WHERE NOT coalesce(unitpricediscount BETWEEN 0 AND 1, true))"""

DUPLICATE_KEYS_SQL = """
SELECT 'order_headers' AS table_name, CAST(salesorderid AS VARCHAR) AS key_value, count(*) AS occurrences,
       count(DISTINCT order_headers) AS distinct_rows
FROM order_headers WHERE salesorderid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_details', CAST(salesorderdetailid AS VARCHAR), count(*), count(DISTINCT order_details)
FROM order_details WHERE salesorderdetailid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_reasons', salesorderid || '|' || salesreasonid, count(*), count(DISTINCT order_reasons)
FROM order_reasons WHERE salesorderid IS NOT NULL AND salesreasonid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'people', CAST(businessentityid AS VARCHAR), count(*), count(DISTINCT people)
FROM people WHERE businessentityid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', CAST(productid AS VARCHAR), count(*), count(DISTINCT products)
FROM products WHERE productid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'currency_rates', CAST(currencyrateid AS VARCHAR), count(*), count(DISTINCT currency_rates)
FROM currency_rates WHERE currencyrateid IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""

ORPHAN_REFERENCES_SQL = """
SELECT 'details_order' AS reference, salesorderid AS key_value, count(*) AS rows FROM order_details
WHERE salesorderid NOT IN (SELECT salesorderid FROM order_headers) GROUP BY 2
UNION ALL SELECT 'details_product', productid, count(*) FROM order_details
WHERE productid NOT IN (SELECT productid FROM products) GROUP BY 2
UNION ALL SELECT 'reasons_order', salesorderid, count(*) FROM order_reasons
WHERE salesorderid NOT IN (SELECT salesorderid FROM order_headers) GROUP BY 2
UNION ALL SELECT 'headers_customer', customerid, count(*) FROM order_headers
WHERE customerid NOT IN (SELECT businessentityid FROM people) GROUP BY 2
UNION ALL SELECT 'headers_salesperson', salespersonid, count(*) FROM order_headers
WHERE salespersonid NOT IN (SELECT businessentityid FROM sales_staff) GROUP BY 2
UNION ALL SELECT 'headers_rate', currencyrateid, count(*) FROM order_headers
WHERE currencyrateid NOT IN (SELECT currencyrateid FROM currency_rates) GROUP BY 2"""

ORDER_TOTALS_CHECK_SQL = """
WITH h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
l AS (SELECT salesorderid, sum(coalesce(unitprice, 0) * orderqty * (1 - unitpricediscount)) AS lines_total
      FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM order_details) GROUP BY 1),
j AS (SELECT h.salesorderid, h.subtotal, coalesce(l.lines_total, 0) AS lines_total, h.totaldue,
             h.subtotal + h.taxamt + h.freight AS computed_totaldue FROM h LEFT JOIN l USING (salesorderid))
SELECT * FROM j WHERE abs(subtotal - lines_total) > 0.01 OR totaldue IS NULL OR totaldue <> computed_totaldue"""

CURRENCY_RATE_COVERAGE_SQL = """
WITH d AS (SELECT tocurrencycode, CAST(currencyratedate AS DATE) AS day, count(*) AS n,
                  count(*) FILTER (WHERE averagerate IS NULL) AS nulls FROM currency_rates GROUP BY 1, 2)
SELECT tocurrencycode, CAST(count(*) AS INTEGER) AS days_quoted,
       CAST((DATE '2014-06-30' - DATE '2011-05-31') + 1
            - count(*) FILTER (WHERE day BETWEEN DATE '2011-05-31' AND DATE '2014-06-30') AS INTEGER) AS days_missing,
       CAST(count(*) FILTER (WHERE n >= 2) AS INTEGER) AS days_repeated, sum(nulls) AS null_average
FROM d GROUP BY 1"""

CANCEL_ORDERS_CASCADE_SQL = """
WITH c AS (SELECT DISTINCT salesorderid FROM order_headers WHERE status = 6)
SELECT 'order_headers' AS table_name, count(*) FILTER (WHERE salesorderid IN (SELECT * FROM c)) AS rows_deleted,
       count(*) FILTER (WHERE salesorderid NOT IN (SELECT * FROM c)) AS rows_kept FROM order_headers
UNION ALL SELECT 'order_details', count(*) FILTER (WHERE salesorderid IN (SELECT * FROM c)),
       count(*) FILTER (WHERE salesorderid NOT IN (SELECT * FROM c)) FROM order_details
UNION ALL SELECT 'order_reasons', count(*) FILTER (WHERE salesorderid IN (SELECT * FROM c)),
       count(*) FILTER (WHERE salesorderid NOT IN (SELECT * FROM c)) FROM order_reasons"""

DIM_CURRENCY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tocurrencyname, tocurrencycode) AS INTEGER) AS currencykey,
       tocurrencycode AS currencyalternatekey, tocurrencyname AS currencyname
FROM (SELECT DISTINCT tocurrencycode, tocurrencyname FROM currency_rates WHERE tocurrencyname IS NOT NULL)"""

FACT_CURRENCY_RATE_SQL = f"""
WITH k AS (SELECT currencyalternatekey, max(currencykey) AS currencykey FROM ({DIM_CURRENCY_SQL}) GROUP BY 1)
SELECT k.currencykey, CAST(strftime(r.currencyratedate, '%Y%m%d') AS INTEGER) AS datekey, r.averagerate,
       r.endofdayrate, r.currencyratedate AS date
FROM currency_rates r JOIN k ON k.currencyalternatekey = r.tocurrencycode"""

RETAIL_WAREHOUSE_LOAD_SQL = f"""
SELECT 'dimcurrency' AS table_name, count(*) AS row_count FROM ({DIM_CURRENCY_SQL})
UNION ALL SELECT 'factcurrencyrate', count(*) FROM ({FACT_CURRENCY_RATE_SQL})"""

DIM_SALES_TERRITORY_SQL = """
WITH t AS (SELECT territoryid, min(territory_name) AS r, min(countryregioncode) AS c, min(territory_group) AS g
           FROM sales_staff WHERE territoryid IS NOT NULL GROUP BY 1),
k AS (SELECT CAST(row_number() OVER (ORDER BY territoryid) AS INTEGER) AS salesterritorykey,
             CAST(territoryid AS INTEGER) AS salesterritoryalternatekey, r AS salesterritoryregion,
             CASE c WHEN 'US' THEN 'United States' WHEN 'CA' THEN 'Canada' WHEN 'GB' THEN 'United Kingdom'
                    WHEN 'AU' THEN 'Australia' WHEN 'DE' THEN 'Germany' WHEN 'FR' THEN 'France' ELSE c END
               AS salesterritorycountry, g AS salesterritorygroup FROM t)
SELECT * FROM k
UNION ALL SELECT CAST(count(*) + 1 AS INTEGER), CAST(count(*) + 1 AS INTEGER), 'NA', 'NA', 'NA' FROM k"""

_NUMBERED = """
n AS (SELECT salesorderid, salesorderdetailid,
             row_number() OVER (PARTITION BY salesorderid ORDER BY salesorderdetailid) AS ln
      FROM (SELECT DISTINCT salesorderid, salesorderdetailid FROM order_details))"""

FACT_SALES_REASON_SQL = f"""
WITH {_NUMBERED}
SELECT DISTINCT 'SO' || n.salesorderid AS salesordernumber, CAST(n.ln AS INTEGER) AS salesorderlinenumber,
       r.salesreasonid AS salesreasonkey
FROM n JOIN order_reasons r USING (salesorderid)
WHERE n.salesorderid IN (SELECT salesorderid FROM order_headers)"""

FACT_ORDER_ENRICHMENT_SQL = f"""
WITH d AS (SELECT DISTINCT ON (salesorderdetailid) * FROM order_details),
n AS (SELECT *, row_number() OVER (PARTITION BY salesorderid ORDER BY salesorderdetailid) AS ln FROM d),
a AS (SELECT salesorderid, CAST(avg(unitpricediscount) AS DOUBLE) AS average_discount FROM d GROUP BY 1),
h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers)
SELECT 'SO' || n.salesorderid AS salesordernumber, CAST(n.ln AS INTEGER) AS salesorderlinenumber,
       a.average_discount, h.shipdate - h.orderdate AS order_processing_duration,
       CASE WHEN h.totaldue > 8000 THEN 1 ELSE 0 END AS is_high_value_order
FROM n JOIN a USING (salesorderid) LEFT JOIN h USING (salesorderid)"""

SALES_ORDER_INGEST_SQL = """
WITH h AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT DISTINCT * FROM order_details),
hq AS (SELECT count(*) AS q FROM h WHERE salespersonid IS NOT NULL
       AND salespersonid NOT IN (SELECT businessentityid FROM sales_staff)),
dq AS (SELECT count(*) AS q FROM d WHERE orderqty <= 0 OR unitprice IS NULL
       OR productid NOT IN (SELECT productid FROM products)
       OR salesorderid NOT IN (SELECT salesorderid FROM order_headers))
SELECT 'order_headers' AS table_name, (SELECT count(*) FROM order_headers) AS rows_read,
       (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM h) AS rows_repeated, (SELECT q FROM hq),
       (SELECT count(*) FROM h) - (SELECT q FROM hq) AS rows_written
UNION ALL
SELECT 'order_details', (SELECT count(*) FROM order_details),
       (SELECT count(*) FROM order_details) - (SELECT count(*) FROM d), (SELECT q FROM dq),
       (SELECT count(*) FROM d) - (SELECT q FROM dq)"""

RETAIL_STAGE_DELIMITED_SQL = """
SELECT 'order_headers' AS table_name, count(*) AS rows_loaded FROM order_headers
UNION ALL SELECT 'order_details', count(*) FROM order_details
UNION ALL SELECT 'order_reasons', count(*) FROM order_reasons"""

LEGACY_EXPORT_INGEST_SQL = "SELECT productid, name, listprice, sellstartdate FROM products"

DAILY_SALES_STREAM_SQL = """
SELECT CAST(orderdate AS DATE) AS order_date, count(*) AS orders, sum(subtotal) AS subtotal, sum(totaldue) AS totaldue
FROM (SELECT DISTINCT ON (salesorderid) * FROM order_headers) GROUP BY 1"""

ORDER_LINES_STREAM_LOAD_SQL = "SELECT DISTINCT ON (salesorderdetailid) * FROM order_details"

APPROX_FREQUENT_MODELS_SQL = """
WITH l AS (SELECT coalesce(p.model_name, p.name) AS model FROM order_details d LEFT JOIN products p USING (productid))
SELECT model, count(*) AS lines FROM l GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_details)"""

ORACLES = {
    "people_current": PEOPLE_CURRENT_SQL,
    "mining_prep": MINING_PREP_SQL,
    "target_mail": TARGET_MAIL_SQL,
    "assoc_orders": ASSOC_ORDERS_SQL,
    "assoc_line_items": ASSOC_LINE_ITEMS_SQL,
    "order_baskets": ORDER_BASKETS_SQL,
    "model_region_time_series": MODEL_REGION_TIME_SERIES_SQL,
    "quantity_by_territory": QUANTITY_BY_TERRITORY_SQL,
    "margin_by_product": MARGIN_BY_PRODUCT_SQL,
    "margin_what_if": MARGIN_WHAT_IF_SQL,
    "sales_breakdowns": SALES_BREAKDOWNS_SQL,
    "sales_rollup": SALES_ROLLUP_SQL,
    "sales_by_fiscal_year": SALES_BY_FISCAL_YEAR_SQL,
    "sales_fiscal_year_pivot": SALES_FISCAL_YEAR_PIVOT_SQL,
    "salesperson_directory": SALESPERSON_DIRECTORY_SQL,
    "individual_customers": INDIVIDUAL_CUSTOMERS_SQL,
    "order_rule_violations": ORDER_RULE_VIOLATIONS_SQL,
    "duplicate_keys": DUPLICATE_KEYS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "order_totals_check": ORDER_TOTALS_CHECK_SQL,
    "currency_rate_coverage": CURRENCY_RATE_COVERAGE_SQL,
    "cancel_orders_cascade": CANCEL_ORDERS_CASCADE_SQL,
    "dim_currency": DIM_CURRENCY_SQL,
    "fact_currency_rate": FACT_CURRENCY_RATE_SQL,
    "retail_warehouse_load": RETAIL_WAREHOUSE_LOAD_SQL,
    "dim_sales_territory": DIM_SALES_TERRITORY_SQL,
    "fact_sales_reason": FACT_SALES_REASON_SQL,
    "fact_order_enrichment": FACT_ORDER_ENRICHMENT_SQL,
    "sales_order_ingest": SALES_ORDER_INGEST_SQL,
    "daily_sales_stream": DAILY_SALES_STREAM_SQL,
    "order_lines_stream_load": ORDER_LINES_STREAM_LOAD_SQL,
}

REQUIRED_FIELDS_CHECK_SQL = """
SELECT 'order_headers' AS table_name, c AS column_name, n AS null_count, l AS too_long FROM (
  SELECT 'orderdate' AS c, count(*) FILTER (WHERE orderdate IS NULL) AS n, 0 AS l FROM order_headers
  UNION ALL SELECT 'duedate', count(*) FILTER (WHERE duedate IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'customerid', count(*) FILTER (WHERE customerid IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'subtotal', count(*) FILTER (WHERE subtotal IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'taxamt', count(*) FILTER (WHERE taxamt IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'freight', count(*) FILTER (WHERE freight IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'totaldue', count(*) FILTER (WHERE totaldue IS NULL), 0 FROM order_headers
  UNION ALL SELECT 'purchaseordernumber', 0, count(*) FILTER (WHERE length(purchaseordernumber) > 25) FROM order_headers
  UNION ALL SELECT 'accountnumber', 0, count(*) FILTER (WHERE length(accountnumber) > 15) FROM order_headers)
UNION ALL SELECT 'order_details', c, n, l FROM (
  SELECT 'orderqty' AS c, count(*) FILTER (WHERE orderqty IS NULL) AS n, 0 AS l FROM order_details
  UNION ALL SELECT 'productid', count(*) FILTER (WHERE productid IS NULL), 0 FROM order_details
  UNION ALL SELECT 'unitprice', count(*) FILTER (WHERE unitprice IS NULL), 0 FROM order_details
  UNION ALL SELECT 'unitpricediscount', count(*) FILTER (WHERE unitpricediscount IS NULL), 0 FROM order_details
  UNION ALL SELECT 'carriertrackingnumber', 0, count(*) FILTER (WHERE length(carriertrackingnumber) > 25)
  FROM order_details)
UNION ALL SELECT 'people', c, n, l FROM (
  SELECT 'persontype' AS c, count(*) FILTER (WHERE persontype IS NULL) AS n, 0 AS l FROM people
  UNION ALL SELECT 'firstname', count(*) FILTER (WHERE firstname IS NULL),
                   count(*) FILTER (WHERE length(firstname) > 50) FROM people
  UNION ALL SELECT 'lastname', count(*) FILTER (WHERE lastname IS NULL),
                   count(*) FILTER (WHERE length(lastname) > 50) FROM people
  UNION ALL SELECT 'title', 0, count(*) FILTER (WHERE length(title) > 8) FROM people
  UNION ALL SELECT 'middlename', 0, count(*) FILTER (WHERE length(middlename) > 50) FROM people)"""

DIM_DEPARTMENT_GROUP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY groupname) AS INTEGER) AS departmentgroupkey,
       CAST(NULL AS INTEGER) AS parentdepartmentgroupkey, groupname AS departmentgroupname
FROM (SELECT DISTINCT groupname FROM departments)"""

DEPARTMENT_GROUP_DIMENSION_SQL = """
WITH n AS (SELECT name, row_number() OVER (ORDER BY name) AS k FROM (
             SELECT groupname AS name FROM departments UNION SELECT parentgroupname FROM departments
             WHERE parentgroupname IS NOT NULL))
SELECT k AS departmentgroupkey,
       (SELECT p.k FROM n p WHERE p.name = (SELECT min(parentgroupname) FROM departments WHERE groupname = n.name))
         AS parentdepartmentgroupkey, name AS departmentgroupname
FROM n"""

PRODUCT_DESCRIPTION_FACT_SQL = """
SELECT productid AS productkey, CASE trim(cultureid) WHEN 'zh-cht' THEN 'Traditional Chinese' WHEN 'fr' THEN 'French'
         WHEN 'ar' THEN 'Arabic' WHEN 'he' THEN 'Hebrew' WHEN 'th' THEN 'Thai' WHEN 'en' THEN 'English' END AS culturename,
       description AS productdescription
FROM products JOIN (SELECT DISTINCT ON (productdescriptionid) * FROM product_descriptions) USING (productmodelid)"""

_TRAITS = f"WITH t AS ({TARGET_MAIL_SQL}) "

CUSTOMER_TRAIT_BASKETS_SQL = _TRAITS + """
SELECT customerid, list_sort(list_filter([
  'gender=' || gender, 'region=' || region, 'commutedistance=' || commutedistance,
  'numbercarsowned=' || CAST(numbercarsowned AS VARCHAR), 'totalchildren=' || CAST(totalchildren AS VARCHAR),
  'bikebuyer=' || CAST(bikebuyer AS VARCHAR)], lambda x: x IS NOT NULL)) AS items
FROM t"""

INCOME_BAND_BASKETS_SQL = _TRAITS + """
SELECT customerid, list_sort(list_filter([
  'gender=' || gender, 'region=' || region, 'commutedistance=' || commutedistance,
  'numbercarsowned=' || CAST(numbercarsowned AS VARCHAR), 'totalchildren=' || CAST(totalchildren AS VARCHAR),
  'bikebuyer=' || CAST(bikebuyer AS VARCHAR),
  'incomegroup=' || CASE WHEN yearlyincome < 40000 THEN 'Low' WHEN yearlyincome > 60000 THEN 'High'
                         ELSE 'Moderate' END,
  'ageband=' || CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR)], lambda x: x IS NOT NULL)) AS items
FROM t"""

FREQUENT_ITEMS_SQL = f"""
WITH b AS ({CUSTOMER_TRAIT_BASKETS_SQL}), i AS (SELECT unnest(items) AS item FROM b)
SELECT item, count(*) AS basket_count, count(*) / (SELECT count(*) FROM b) AS support
FROM i GROUP BY item HAVING count(*) >= 0.2 * (SELECT count(*) FROM b)"""

QUANTITY_BY_GENDER_PRODUCT_SQL = f"""
WITH {_DEMO}, {_LINES}
SELECT l.customerid, demo.firstname, demo.lastname, demo.gender, l.productid, p.name AS product_name,
       sum(l.orderqty) AS quantity
FROM l LEFT JOIN demo ON demo.businessentityid = l.customerid LEFT JOIN products p USING (productid)
GROUP BY ALL"""

ORACLES.update({
    "required_fields_check": REQUIRED_FIELDS_CHECK_SQL,
    "dim_department_group": DIM_DEPARTMENT_GROUP_SQL,
    "department_group_dimension": DEPARTMENT_GROUP_DIMENSION_SQL,
    "product_description_fact": PRODUCT_DESCRIPTION_FACT_SQL,
    "quantity_by_gender_product": QUANTITY_BY_GENDER_PRODUCT_SQL,
})


def _survey_field(element: str, cast: str | None = None) -> str:
    ok = f"demographics LIKE '%</IndividualSurvey>' AND demographics LIKE '%<{element}>%'"
    text = f"regexp_extract(demographics, '<{element}>([^<]*)</{element}>', 1)"
    if cast == "date":
        text = f"TRY_CAST(left({text}, 10) AS DATE)"
    elif cast == "flag":
        text = f"CASE {text} WHEN '1' THEN true WHEN '0' THEN false END"
    elif cast:
        text = f"TRY_CAST({text} AS {cast})"
    return f"CASE WHEN {ok} THEN {text} END"


PERSON_DEMOGRAPHICS_SQL = f"""
SELECT businessentityid,
       {_survey_field('TotalPurchaseYTD', 'DECIMAL(19,4)')} AS totalpurchaseytd,
       {_survey_field('DateFirstPurchase', 'date')} AS datefirstpurchase,
       {_survey_field('BirthDate', 'date')} AS birthdate,
       {_survey_field('MaritalStatus')} AS maritalstatus,
       {_survey_field('YearlyIncome', 'INTEGER')} AS yearlyincome,
       {_survey_field('Gender')} AS gender,
       {_survey_field('TotalChildren', 'INTEGER')} AS totalchildren,
       {_survey_field('NumberChildrenAtHome', 'INTEGER')} AS numberchildrenathome,
       {_survey_field('Education')} AS education,
       {_survey_field('Occupation')} AS occupation,
       {_survey_field('HomeOwnerFlag', 'flag')} AS homeownerflag,
       {_survey_field('NumberCarsOwned', 'INTEGER')} AS numbercarsowned
FROM ({PEOPLE_CURRENT_SQL}) WHERE demographics IS NOT NULL"""


def _first_block(doc: str, element: str) -> str:
    """Inner text of the first element with this local name (any namespace prefix), NULL when absent."""
    pattern = f"<(?:[A-Za-z0-9_]+:)?{element}>(.*?)</(?:[A-Za-z0-9_]+:)?{element}>"
    return f"CASE WHEN regexp_matches({doc}, '{pattern}') THEN regexp_extract({doc}, '{pattern}', 1) END"


def _child_text(block: str, element: str, trim: bool = False) -> str:
    pattern = f"<(?:[A-Za-z0-9_]+:)?{element}>([^<]*)</(?:[A-Za-z0-9_]+:)?{element}>"
    text = f"regexp_extract({block}, '{pattern}', 1)"
    if trim:
        text = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({block}, '{pattern}') THEN {text} END"


ADDITIONAL_CONTACT_INFO_SQL = f"""
WITH p AS ({PEOPLE_CURRENT_SQL}),
b AS (SELECT *, {_first_block('additionalcontactinfo', 'telephoneNumber')} AS tel,
             {_first_block('additionalcontactinfo', 'homePostalAddress')} AS addr,
             {_first_block('additionalcontactinfo', 'eMail')} AS mail FROM p)
SELECT businessentityid, firstname, middlename, lastname,
       {_child_text('tel', 'number')} AS telephonenumber,
       {_child_text('tel', 'SpecialInstructions', trim=True)} AS telephonespecialinstructions,
       {_child_text('addr', 'Street')} AS street, {_child_text('addr', 'City')} AS city,
       {_child_text('addr', 'StateProvince')} AS stateprovince, {_child_text('addr', 'PostalCode')} AS postalcode,
       {_child_text('addr', 'CountryRegion')} AS countryregion,
       {_child_text('addr', 'SpecialInstructions')} AS homeaddressspecialinstructions,
       {_child_text('mail', 'eMailAddress')} AS emailaddress,
       {_child_text('mail', 'SpecialInstructions', trim=True)} AS emailspecialinstructions,
       modifieddate
FROM b"""


def _nz(expr: str) -> str:
    return f"nullif({expr}, '')"


CANDIDATE_PROFILE_SQL = f"""
WITH p AS (SELECT businessentityid, resume FROM ({PEOPLE_CURRENT_SQL}) WHERE resume IS NOT NULL),
b AS (SELECT *, {_first_block('resume', 'Name')} AS nm, {_first_block('resume', 'Address')} AS ad FROM p),
c AS (SELECT *, {_first_block('ad', 'Location')} AS loc FROM b)
SELECT businessentityid,
       {_nz(_child_text('nm', 'Name\\.Prefix'))} AS name_prefix,
       {_nz(_child_text('nm', 'Name\\.First'))} AS name_first,
       {_nz(_child_text('nm', 'Name\\.Middle'))} AS name_middle,
       {_nz(_child_text('nm', 'Name\\.Last'))} AS name_last,
       {_nz(_child_text('nm', 'Name\\.Suffix'))} AS name_suffix,
       {_nz(_child_text('resume', 'Skills'))} AS skills,
       {_nz(_child_text('ad', 'Addr\\.Type'))} AS addr_type,
       {_nz(_child_text('loc', 'Loc\\.CountryRegion'))} AS addr_loc_countryregion,
       {_nz(_child_text('loc', 'Loc\\.State'))} AS addr_loc_state,
       {_nz(_child_text('loc', 'Loc\\.City'))} AS addr_loc_city,
       {_nz(_child_text('ad', 'Addr\\.PostalCode'))} AS addr_postalcode,
       {_nz(_child_text('resume', 'EMail'))} AS email,
       {_nz(_child_text('resume', 'WebSite'))} AS website
FROM c"""


def _blocks(doc: str, element: str) -> str:
    return f"regexp_extract_all({doc}, '<(?:[A-Za-z0-9_]+:)?{element}>(.*?)</(?:[A-Za-z0-9_]+:)?{element}>', 1)"


def _date(expr: str) -> str:
    return f"TRY_CAST(left(nullif({expr}, ''), 10) AS DATE)"


CANDIDATE_EMPLOYMENT_SQL = f"""
WITH p AS (SELECT businessentityid, resume FROM ({PEOPLE_CURRENT_SQL}) WHERE resume IS NOT NULL),
e AS (SELECT businessentityid, unnest({_blocks('resume', 'Employment')}) AS blk,
             generate_subscripts({_blocks('resume', 'Employment')}, 1) AS position FROM p),
l AS (SELECT *, {_first_block('blk', 'Location')} AS loc FROM e)
SELECT businessentityid, CAST(position AS INTEGER) AS position,
       {_date(_child_text('blk', 'Emp\\.StartDate'))} AS emp_startdate,
       {_date(_child_text('blk', 'Emp\\.EndDate'))} AS emp_enddate,
       {_child_text('blk', 'Emp\\.OrgName')} AS emp_orgname,
       {_child_text('blk', 'Emp\\.JobTitle')} AS emp_jobtitle,
       {_child_text('blk', 'Emp\\.Responsibility')} AS emp_responsibility,
       {_child_text('blk', 'Emp\\.FunctionCategory')} AS emp_functioncategory,
       {_child_text('blk', 'Emp\\.IndustryCategory')} AS emp_industrycategory,
       {_child_text('loc', 'Loc\\.CountryRegion')} AS emp_loc_countryregion,
       {_child_text('loc', 'Loc\\.State')} AS emp_loc_state,
       {_child_text('loc', 'Loc\\.City')} AS emp_loc_city
FROM l"""

CANDIDATE_EDUCATION_SQL = f"""
WITH p AS (SELECT businessentityid, resume FROM ({PEOPLE_CURRENT_SQL}) WHERE resume IS NOT NULL),
e AS (SELECT businessentityid, unnest({_blocks('resume', 'Education')}) AS blk,
             generate_subscripts({_blocks('resume', 'Education')}, 1) AS position FROM p),
l AS (SELECT *, {_first_block('blk', 'Location')} AS loc FROM e)
SELECT businessentityid, CAST(position AS INTEGER) AS position,
       {_nz(_child_text('blk', 'Edu\\.Level'))} AS edu_level,
       {_date(_child_text('blk', 'Edu\\.StartDate'))} AS edu_startdate,
       {_date(_child_text('blk', 'Edu\\.EndDate'))} AS edu_enddate,
       {_nz(_child_text('blk', 'Edu\\.Degree'))} AS edu_degree,
       {_nz(_child_text('blk', 'Edu\\.Major'))} AS edu_major,
       {_nz(_child_text('blk', 'Edu\\.Minor'))} AS edu_minor,
       {_nz(_child_text('blk', 'Edu\\.GPA'))} AS edu_gpa,
       {_nz(_child_text('blk', 'Edu\\.GPAScale'))} AS edu_gpascale,
       {_nz(_child_text('blk', 'Edu\\.School'))} AS edu_school,
       {_nz(_child_text('loc', 'Loc\\.CountryRegion'))} AS edu_loc_countryregion,
       {_nz(_child_text('loc', 'Loc\\.State'))} AS edu_loc_state,
       {_nz(_child_text('loc', 'Loc\\.City'))} AS edu_loc_city
FROM l"""


PRODUCT_CATALOG_SQL = f"""
WITH m AS (SELECT productmodelid, model_name, min(catalogdescription) AS doc FROM products
           WHERE catalogdescription IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, {_first_block('doc', 'Summary')} AS summ, {_first_block('doc', 'Manufacturer')} AS man,
             {_first_block('doc', 'Warranty')} AS war, {_first_block('doc', 'Maintenance')} AS mai,
             {_first_block('doc', 'Picture')} AS pic, {_first_block('doc', 'Specifications')} AS spec FROM m)
SELECT productmodelid, model_name, regexp_replace(summ, '<[^>]*>', '', 'g') AS summary,
       {_child_text('man', 'Name')} AS manufacturer_name, {_child_text('man', 'Copyright')} AS copyright,
       {_child_text('man', 'ProductURL')} AS producturl, {_child_text('war', 'WarrantyPeriod')} AS warrantyperiod,
       {_child_text('war', 'Description')} AS warrantydescription, {_child_text('mai', 'NoOfYears')} AS noofyears,
       {_child_text('mai', 'Description')} AS maintenancedescription, {_child_text('pic', 'Angle')} AS pictureangle,
       {_child_text('pic', 'Size')} AS picturesize, {_child_text('pic', 'ProductPhotoID')} AS productphotoid,
       {_child_text('spec', 'Material')} AS material, {_child_text('spec', 'Color')} AS color,
       {_child_text('spec', 'RiderExperience')} AS riderexperience, {_child_text('spec', 'Style')} AS style
FROM b"""


def _attribute(tag: str, name: str, cast: str) -> str:
    return f"TRY_CAST(regexp_extract({tag}, '{name}=\"([^\"]*)\"', 1) AS {cast})"


PRODUCT_INSTRUCTIONS_SQL = f"""
WITH m AS (SELECT productmodelid, model_name, min(instructions) AS doc FROM products
           WHERE instructions IS NOT NULL GROUP BY 1, 2),
l AS (SELECT productmodelid, model_name, regexp_extract(doc, '^(?:<[?][^>]*>)?<[^>]+>([^<]*)', 1) AS instructions,
             unnest(regexp_extract_all(doc, '(<(?:[A-Za-z0-9_]+:)?Location[ >].*?</(?:[A-Za-z0-9_]+:)?Location>)', 1))
               AS loc FROM m),
t AS (SELECT *, regexp_extract(loc, '^<[^>]*>', 0) AS tag, regexp_extract(loc, '^<[^>]*>([^<]*)', 1) AS location_text,
             regexp_extract_all(loc, '<(?:[A-Za-z0-9_]+:)?step>(.*?)</(?:[A-Za-z0-9_]+:)?step>', 1) AS steps FROM l),
s AS (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1) AS step_position FROM t)
SELECT productmodelid, model_name, nullif(instructions, '') AS instructions,
       {_attribute('tag', 'LocationID', 'INTEGER')} AS locationid,
       {_attribute('tag', 'SetupHours', 'DECIMAL(9,4)')} AS setuphours,
       {_attribute('tag', 'MachineHours', 'DECIMAL(9,4)')} AS machinehours,
       {_attribute('tag', 'LaborHours', 'DECIMAL(9,4)')} AS laborhours,
       {_attribute('tag', 'LotSize', 'INTEGER')} AS lotsize,
       nullif(location_text, '') AS location_text, CAST(step_position AS INTEGER) AS step_position, step
FROM s"""


MODEL_PAIR_RULES_SQL = f"""
WITH b AS ({ORDER_BASKETS_SQL}),
n AS (SELECT count(*) AS n FROM b),
i AS (SELECT ordernumber, unnest(items) AS item FROM b),
single AS (SELECT item, count(*) AS c FROM i GROUP BY 1),
pair AS (SELECT x.item AS antecedent, y.item AS consequent, count(*) AS c
         FROM i x JOIN i y ON x.ordernumber = y.ordernumber AND x.item <> y.item GROUP BY 1, 2)
SELECT p.antecedent, p.consequent, p.c / n.n AS support, p.c / a.c AS confidence,
       (p.c / a.c) / (c.c / n.n) AS lift
FROM pair p CROSS JOIN n JOIN single a ON a.item = p.antecedent JOIN single c ON c.item = p.consequent
WHERE p.c >= 0.01 * n.n"""


FREQUENT_ITEMSETS_SQL = f"""
WITH b AS ({CUSTOMER_TRAIT_BASKETS_SQL}),
n AS (SELECT count(*) AS n FROM b),
m AS (SELECT items, unnest(range(1, CAST(pow(2, len(items)) AS BIGINT))) AS mask FROM b),
s AS (SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS itemset FROM m)
SELECT itemset, CAST(len(itemset) AS INTEGER) AS size, count(*) / (SELECT n FROM n) AS support
FROM s GROUP BY itemset HAVING count(*) >= 0.2 * (SELECT n FROM n)"""

FREQUENT_PAIRS_SQL = f"SELECT * FROM ({FREQUENT_ITEMSETS_SQL}) WHERE size = 2 AND support >= 0.3"

_RULES = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
m AS (SELECT itemset, support, unnest(range(1, CAST(pow(2, size) AS BIGINT) - 1)) AS mask FROM f WHERE size >= 2),
r AS (SELECT list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
             list_filter(itemset, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent, support FROM m)
SELECT r.antecedent, r.consequent, r.support, r.support / a.support AS confidence,
       r.support / a.support / c.support AS lift
FROM r JOIN f a ON a.itemset = r.antecedent JOIN f c ON c.itemset = r.consequent"""

RULES_BY_CONFIDENCE_SQL = f"SELECT * FROM ({_RULES}) WHERE confidence >= 0.5"
RULES_BY_LIFT_SQL = f"SELECT * FROM ({_RULES}) WHERE lift >= 1"

ORACLES.update({
})


APRIORI_LEVELS_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
b AS ({CUSTOMER_TRAIT_BASKETS_SQL}),
items AS (SELECT count(DISTINCT item) AS n FROM (SELECT unnest(items) AS item FROM b)),
u AS (SELECT DISTINCT list_sort(list_distinct(list_concat(a.itemset, c.itemset))) AS itemset, a.size + 1 AS level
      FROM f a JOIN f c ON a.size = c.size AND a.itemset <> c.itemset),
joined AS (SELECT * FROM u WHERE len(itemset) = level),
subs AS (SELECT itemset, level, list_filter(itemset, lambda x, i: i <> j) AS sub
         FROM (SELECT itemset, level, unnest(range(1, level + 1)) AS j FROM joined)),
pruned AS (SELECT s.itemset, s.level FROM subs s JOIN f ON f.itemset = s.sub
           GROUP BY s.itemset, s.level HAVING count(*) = s.level),
levels AS (SELECT unnest(range(1, coalesce((SELECT max(size) FROM f), 0) + 2)) AS level)
SELECT CAST(l.level AS INTEGER) AS level,
       CASE WHEN l.level = 1 THEN (SELECT n FROM items)
            ELSE (SELECT count(*) FROM joined WHERE joined.level = l.level) END AS joined,
       CASE WHEN l.level = 1 THEN (SELECT n FROM items)
            ELSE (SELECT count(*) FROM pruned WHERE pruned.level = l.level) END AS pruned,
       (SELECT count(*) FROM f WHERE f.size = l.level) AS frequent
FROM levels l"""


_LEVEL = "(01[01]{2}1|100[01]{2}1|101[01]{3}1)"

STAFF_ORG_PATHS_SQL = f"""
WITH n AS (
  SELECT 'staff' AS source, CAST(businessentityid AS BIGINT) AS businessentityid, organizationnode FROM sales_staff
  UNION ALL
  SELECT 'people', businessentityid, organizationnode FROM ({PEOPLE_CURRENT_SQL}) WHERE persontype = 'EM'),
b AS (SELECT *, rtrim(list_aggregate(list_transform(string_split(coalesce(organizationnode, ''), ''),
             lambda h: lpad(bin(('0x' || h)::INTEGER), 4, '0')), 'string_agg', ''), '0') AS bits FROM n),
t AS (SELECT *, CASE WHEN bits = '' THEN [] WHEN regexp_full_match(bits, '{_LEVEL}*') THEN
             list_transform(regexp_extract_all(bits, '{_LEVEL}', 1), lambda k:
               CASE WHEN starts_with(k, '01') THEN ('0b' || substr(k, 3, 2))::INTEGER
                    WHEN starts_with(k, '100') THEN 4 + ('0b' || substr(k, 4, 2))::INTEGER
                    ELSE 8 + ('0b' || substr(k, 4, 3))::INTEGER END) END AS levels FROM b)
SELECT source, businessentityid, organizationnode,
       CASE WHEN levels IS NOT NULL THEN '/' || coalesce(list_aggregate(list_transform(levels, lambda v: v || '/'),
                                                                       'string_agg', ''), '') END AS orgpath,
       CAST(len(levels) AS INTEGER) AS orglevel
FROM t"""
