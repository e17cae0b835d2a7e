"""DuckDB statements of what the sales control queries return, over the source tables as views."""

from starspark.plans.retail_sql import STAFF_ORG_PATHS_SQL

_HEADERS = "h AS (SELECT DISTINCT ON (salesorderid) * FROM order_headers)"

ORDER_CURRENCY_REVALUATION_SQL = f"""
WITH {_HEADERS},
b AS (SELECT h.salesorderid, h.subtotal, h.orderdate::DATE AS day, r.* FROM h JOIN currency_rates r USING (currencyrateid)),
q AS (SELECT b.salesorderid, c.currencyratedate::DATE AS rate_date, c.endofdayrate AS day_rate
      FROM b JOIN currency_rates c ON c.fromcurrencycode = b.fromcurrencycode AND c.tocurrencycode = b.tocurrencycode
                                  AND c.currencyratedate::DATE <= b.day
      QUALIFY row_number() OVER (PARTITION BY b.salesorderid
                                 ORDER BY c.currencyratedate::DATE DESC, c.currencyrateid DESC) = 1)
SELECT salesorderid, tocurrencycode AS currencycode, endofdayrate AS booked_rate, rate_date, day_rate,
       subtotal::DECIMAL(18,4) * endofdayrate AS booked_amount, subtotal::DECIMAL(18,4) * day_rate AS day_amount,
       subtotal::DECIMAL(18,4) * (day_rate - endofdayrate)::DECIMAL(19,4) AS difference
FROM b LEFT JOIN q USING (salesorderid)"""

MANAGER_TEAM_SALES_SQL = f"""
WITH {_HEADERS},
s AS (SELECT s.businessentityid, s.jobtitle, s.salesquota, p.orgpath,
             (SELECT coalesce(sum(subtotal), 0) FROM h WHERE salespersonid = s.businessentityid) AS own
      FROM sales_staff s JOIN ({STAFF_ORG_PATHS_SQL}) p ON p.source = 'staff' AND p.businessentityid = s.businessentityid)
SELECT a.businessentityid, a.jobtitle, a.orgpath, count(b.businessentityid) AS people_below, a.own AS own_subtotal,
       a.own + coalesce(sum(b.own), 0) AS team_subtotal,
       CASE WHEN a.salesquota IS NOT NULL OR count(b.salesquota) > 0
            THEN coalesce(a.salesquota, 0) + coalesce(sum(b.salesquota), 0) END AS team_quota
FROM s a LEFT JOIN s b ON starts_with(b.orgpath, a.orgpath) AND length(b.orgpath) > length(a.orgpath)
GROUP BY a.businessentityid, a.jobtitle, a.orgpath, a.own, a.salesquota"""
