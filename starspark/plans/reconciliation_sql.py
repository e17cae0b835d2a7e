"""DuckDB statements of what the reconciliation queries return, over the source tables as views."""

_HEADERS = "h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers)"

ORDER_TOTALS_REPAIR_SQL = f"""
WITH {_HEADERS},
d AS (SELECT salesorderid, CASE WHEN count(unitprice) = count(*) THEN
             sum(orderqty * unitprice * (1 - unitpricediscount::DECIMAL(10,4))) END AS lines
      FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM order_details) GROUP BY 1),
r AS (SELECT h.*, CASE WHEN abs(lines - subtotal) > 0.01 THEN round(lines, 4) ELSE subtotal END AS repaired
      FROM h LEFT JOIN d USING (salesorderid))
SELECT salesorderid, repaired AS subtotal, repaired + taxamt + freight AS totaldue,
       repaired <> subtotal OR totaldue IS DISTINCT FROM repaired + taxamt + freight AS changed
FROM r"""

STAFF_SALES_RECONCILIATION_SQL = f"""
WITH {_HEADERS},
ids AS (SELECT businessentityid AS id FROM sales_staff UNION SELECT salespersonid FROM h WHERE salespersonid IS NOT NULL)
SELECT id AS salespersonid, s.businessentityid IS NOT NULL AS listed, jobtitle, territory_name, salesquota,
       (SELECT count(*) FROM h WHERE salespersonid = id) AS orders,
       (SELECT coalesce(sum(subtotal), 0) FROM h WHERE salespersonid = id) AS subtotal,
       (SELECT count(DISTINCT territoryid) FROM h WHERE salespersonid = id) AS order_territories
FROM ids LEFT JOIN sales_staff s ON s.businessentityid = id"""

SALES_PERIOD_COMPARISON_SQL = f"""
WITH {_HEADERS},
o AS (SELECT territoryid, date_trunc('month', orderdate)::TIMESTAMP AS m, subtotal FROM h),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM o),
g AS (SELECT t.territoryid, months.m, coalesce(sum(subtotal), 0) AS subtotal, year(months.m + INTERVAL 6 MONTH) AS fiscalyear
      FROM (SELECT DISTINCT territoryid FROM o) t CROSS JOIN months
      LEFT JOIN o ON o.territoryid = t.territoryid AND o.m = months.m GROUP BY ALL)
SELECT a.territoryid, year(a.m) AS calendaryear, month(a.m) AS month, a.fiscalyear, a.subtotal,
       (SELECT sum(subtotal) FROM g WHERE g.territoryid = a.territoryid AND g.fiscalyear = a.fiscalyear AND g.m <= a.m)
         AS fiscal_to_date,
       b.subtotal AS year_before,
       (a.subtotal - b.subtotal)::DOUBLE / nullif(b.subtotal::DOUBLE, 0) AS growth
FROM g a LEFT JOIN g b ON b.territoryid = a.territoryid AND b.m = a.m - INTERVAL 12 MONTH"""
