"""DuckDB statements of what the queries of the online sales star return, over the source tables as views."""

CALENDAR_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey, CAST(d AS DATE) AS fulldate, dayname(d) AS englishdayname,
       day(d) AS daynumberofmonth, dayofyear(d) AS daynumberofyear, monthname(d) AS englishmonthname,
       month(d) AS monthnumberofyear, quarter(d) AS calendarquarter, (month(d) + 5) // 6 AS calendarsemester,
       year(d) AS calendaryear, (quarter(d) + 1) % 4 + 1 AS fiscalquarter, (month(d) + 5) // 6 % 2 + 1 AS fiscalsemester,
       year(d) + (month(d) > 6)::INTEGER AS fiscalyear
FROM (SELECT unnest(generate_series(min(orderdate)::DATE::TIMESTAMP, greatest(max(duedate), max(shipdate))::DATE::TIMESTAMP,
                                    INTERVAL 1 DAY)) AS d FROM order_headers)"""

CUSTOMER_HISTORY_SQL = """
SELECT businessentityid AS customerid, row_number() OVER w AS version, persontype, title, firstname, middlename, lastname,
       emailpromotion, territoryid, modifieddate AS startdate, lead(modifieddate) OVER w AS enddate,
       lead(modifieddate) OVER w IS NULL AS currentflag
FROM (SELECT DISTINCT ON (businessentityid, modifieddate) * FROM people)
WINDOW w AS (PARTITION BY businessentityid ORDER BY modifieddate)"""

INTERNET_SALES_FACT_SQL = f"""
WITH history AS ({CUSTOMER_HISTORY_SQL}),
h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers),
d AS (SELECT *, row_number() OVER (PARTITION BY salesorderid ORDER BY salesorderdetailid) AS line
      FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM order_details))
SELECT 'SO' || d.salesorderid AS salesordernumber, line AS salesorderlinenumber, d.productid, h.customerid,
       (SELECT greatest(1, count(*)) FROM history v WHERE v.customerid = h.customerid AND v.startdate <= h.orderdate)
         AS customerversion,
       h.territoryid,
       (SELECT min(tocurrencycode) FROM currency_rates r WHERE r.currencyrateid = h.currencyrateid) AS currencycode,
       strftime(orderdate, '%Y%m%d')::INTEGER AS orderdatekey, strftime(duedate, '%Y%m%d')::INTEGER AS duedatekey,
       strftime(shipdate, '%Y%m%d')::INTEGER AS shipdatekey, orderqty AS orderquantity, unitprice,
       orderqty * unitprice AS extendedamount, orderqty * unitprice * unitpricediscount AS discountamount,
       orderqty * unitprice - orderqty * unitprice * unitpricediscount AS salesamount,
       orderqty * p.standardcost AS totalproductcost
FROM d JOIN h USING (salesorderid) JOIN products p ON p.productid = d.productid
WHERE h.onlineorderflag AND unitprice IS NOT NULL AND shipdate IS NOT NULL
  AND h.customerid IN (SELECT businessentityid FROM people)"""

INTERNET_SALES_WAREHOUSE_LOAD_SQL = f"""
SELECT 'dimdate' AS table_name, count(*) AS row_count FROM ({CALENDAR_DIMENSION_SQL})
UNION ALL SELECT 'dimcustomer', count(*) FROM ({CUSTOMER_HISTORY_SQL})
UNION ALL SELECT 'factinternetsales', count(*) FROM ({INTERNET_SALES_FACT_SQL})"""
