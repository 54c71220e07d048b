"""Reference SQL (DuckDB) for the reports in ``reports``, over the export tables."""

from tessera.plans.silver_sql import num, utc

from tessera.plans.current_sql import CURRENT_PURCHASES, CURRENT_SALES, current_purchases, current_sales

AMOUNT = f"(Qty * {num('Price')})"
CUR = "upper(trim(CurrencyCode, ' '))"
PCUR = "upper(trim(currencycode, ' '))"
SPEND = num("TotalOrder")


def month(c: str) -> str:
    return f"strftime({utc(c)}, '%Y-%m')"


def secs(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1e6)"


SALES_LINES_LATEST_VERSION_SQL = CURRENT_SALES
PURCHASE_LINES_LATEST_VERSION_SQL = CURRENT_PURCHASES

SALES_BY_MONTH_CURRENCY_SQL = f"""
WITH cur AS ({current_sales('BookDate', 'CurrencyCode', 'SalesOrderNumber', 'Price', 'VatPercentage')})
SELECT {month('BookDate')} AS month, {CUR} AS currency,
       count(DISTINCT SalesOrderNumber) AS orders, count(*) AS lines, sum(Qty)::BIGINT AS quantity,
       sum({AMOUNT}) AS amount, sum({AMOUNT} * {num('VatPercentage')}) AS vat,
       count(*) FILTER (WHERE Qty < 0) AS return_lines
FROM cur GROUP BY 1, 2
"""

SALES_BY_FISCAL_PERIOD_SQL = f"""
WITH cur AS ({current_sales('BookDate', 'CurrencyCode', 'Price')}),
p AS (SELECT DISTINCT * FROM fiscal_periods WHERE RecordId IS NOT NULL),
j AS (SELECT cur.*, p.FiscalPeriodName, p.FiscalYear FROM cur LEFT JOIN p
      ON CAST({utc('cur.BookDate')} AS DATE) BETWEEN CAST({utc('p.FiscalStartDate')} AS DATE)
                                              AND CAST({utc('p.FiscalEndDate')} AS DATE))
SELECT FiscalPeriodName, max(FiscalYear) AS FiscalYear, {CUR} AS currency, count(*) AS lines,
       sum(Qty)::BIGINT AS quantity, sum({AMOUNT}) AS amount
FROM j GROUP BY FiscalPeriodName, {CUR}
"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH cur AS ({current_sales('CustId', 'SalesOrderNumber', 'BookDate')})
SELECT CustId, count(DISTINCT SalesOrderNumber) AS orders, count(*) AS lines, sum(Qty)::BIGINT AS quantity,
       {utc('min(BookDate)')} AS first_booking, {utc('max(BookDate)')} AS last_booking
FROM cur WHERE CustId IS NOT NULL GROUP BY CustId
"""

TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""
WITH cur AS ({current_sales('CustId', 'CurrencyCode', 'Price')}),
s AS (SELECT {CUR} AS currency, CustId, sum({AMOUNT}) AS amount FROM cur
      WHERE {CUR} IS NOT NULL AND CustId IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY amount DESC NULLS LAST, CustId) AS INTEGER) AS rank FROM s)
SELECT currency, rank, CustId, amount FROM r WHERE rank <= 10
"""

TOP_ITEMS_BY_QUANTITY_SQL = f"""
WITH cur AS ({current_sales('ItemId', 'BookDate')}),
s AS (SELECT CAST(year({utc('BookDate')}) AS INTEGER) AS year, ItemId, sum(Qty)::BIGINT AS quantity FROM cur
      WHERE ItemId IS NOT NULL AND Qty IS NOT NULL AND BookDate IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY quantity DESC, ItemId) AS INTEGER) AS rank FROM s)
SELECT year, rank, ItemId, quantity FROM r WHERE rank <= 20
"""

ORDER_TOTALS_SQL = f"""
WITH cur AS ({current_sales('SalesOrderNumber', 'Price', 'VatPercentage', 'CurrencyCode')}),
s AS (SELECT SalesOrderNumber, count(*) AS lines, sum(Qty)::BIGINT AS quantity, sum({AMOUNT}) AS amount,
             sum({AMOUNT} * {num('VatPercentage')}) AS vat, count(DISTINCT {CUR}) AS nc, min({CUR}) AS c
      FROM cur GROUP BY SalesOrderNumber)
SELECT SalesOrderNumber, lines, quantity, amount, vat,
       CASE WHEN amount IS NULL AND vat IS NULL THEN NULL ELSE coalesce(amount, 0) + coalesce(vat, 0) END AS total,
       CASE WHEN nc = 1 THEN c END AS currency
FROM s
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH cur AS ({current_sales('BookDate', 'PaymentTypeDesc', 'SalesOrderNumber')}),
l AS (SELECT CAST(year({utc('BookDate')}) AS INTEGER) AS year,
             lower(regexp_replace(PaymentTypeDesc, '^[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{FEFF}}]+|[\\s\\x{{00A0}}\\x{{2007}}\\x{{202F}}\\x{{FEFF}}]+$', '', 'g')) AS payment_type,
             SalesOrderNumber FROM cur WHERE BookDate IS NOT NULL),
t AS (SELECT year, payment_type, count(DISTINCT SalesOrderNumber) AS orders FROM l GROUP BY 1, 2),
y AS (SELECT year, count(DISTINCT SalesOrderNumber) AS n FROM l GROUP BY 1)
SELECT t.year, payment_type, orders, orders / n AS share FROM t JOIN y USING (year)
"""

SALES_DELIVERY_TIMES_SQL = f"""
WITH cur AS ({current_sales('BookDate', 'ShippedDate', 'DeliveredDate')})
SELECT {month('BookDate')} AS month, count(*) AS lines, count(ShippedDate) AS shipped, count(DeliveredDate) AS delivered,
       avg({secs('ShippedDate', 'BookDate')} / 3600.0) AS avg_ship_hours,
       count(*) FILTER (WHERE ShippedDate < BookDate) AS early_ship_lines,
       avg({secs('DeliveredDate', 'ShippedDate')} / 3600.0) AS avg_delivery_hours
FROM cur WHERE BookDate IS NOT NULL GROUP BY 1
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH cur AS ({current_sales('CustId', 'BookDate', 'SalesOrderNumber')}),
o AS (SELECT CustId, SalesOrderNumber, min(BookDate) AS t FROM cur
      WHERE CustId IS NOT NULL AND BookDate IS NOT NULL GROUP BY 1, 2),
g AS (SELECT CustId, {secs('t', 'lag(t) OVER (PARTITION BY CustId ORDER BY t, SalesOrderNumber)')} / 86400.0 AS gap FROM o)
SELECT CustId, count(*) AS orders, avg(gap) AS avg_gap_days, max(gap) AS max_gap_days FROM g GROUP BY CustId
"""

CUSTOMER_RUNNING_QUANTITY_SQL = f"""
WITH cur AS ({current_sales('CustId', 'BookDate')})
SELECT CustId, RecordId, {utc('BookDate')} AS BookDate, Qty,
       CAST(sum(coalesce(Qty, 0)) OVER (PARTITION BY CustId ORDER BY BookDate, RecordId
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_quantity
FROM cur WHERE CustId IS NOT NULL AND BookDate IS NOT NULL
"""

DAILY_SALES_MOVING_AVERAGE_SQL = f"""
WITH cur AS ({current_sales('BookDate', 'CurrencyCode', 'Price')}),
d AS (SELECT CAST({utc('BookDate')} AS DATE) AS day, {CUR} AS currency, sum({AMOUNT}) AS amount
      FROM cur WHERE BookDate IS NOT NULL AND {CUR} IS NOT NULL GROUP BY 1, 2)
SELECT day, currency, amount,
       sum(amount) OVER (PARTITION BY currency ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM d
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH cur AS ({current_sales('CustId', 'BookDate')}),
a AS (SELECT DISTINCT CustId, year({utc('BookDate')}) * 12 + month({utc('BookDate')}) - 1 AS m FROM cur
      WHERE CustId IS NOT NULL AND BookDate IS NOT NULL),
c AS (SELECT CustId, min(m) AS c FROM a GROUP BY CustId),
sz AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c)
SELECT printf('%04d-%02d', c.c // 12, c.c % 12 + 1) AS cohort, CAST(a.m - c.c AS INTEGER) AS month_offset,
       any_value(sz.cohort_size) AS cohort_size, count(*) AS active
FROM a JOIN c USING (CustId) JOIN sz ON sz.c = c.c GROUP BY c.c, a.m - c.c
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {month('DataLakeModified_DateTime')} AS landing_month, count(*) AS lines,
       count(*) FILTER (WHERE {secs('DataLakeModified_DateTime', 'BookDate')} > 604800) AS late_lines,
       CAST(max(floor({secs('DataLakeModified_DateTime', 'BookDate')} / 86400.0)) AS BIGINT) AS max_lag_days
FROM sales_order_lines WHERE BookDate IS NOT NULL AND DataLakeModified_DateTime IS NOT NULL GROUP BY 1
"""

SALES_LINES_EXACT_REPEATS_SQL = """
SELECT * FROM (SELECT SalesOrderNumber, SalesOrderLine, ItemId, Qty, Price, VatPercentage, CurrencyCode,
                      timezone('UTC', BookDate) AS BookDate, timezone('UTC', ShippedDate) AS ShippedDate,
                      timezone('UTC', DeliveredDate) AS DeliveredDate, TrackingNumber, CustId, PaymentTypeDesc,
                      timezone('UTC', LastProcessedChange_DateTime) AS LastProcessedChange_DateTime,
                      timezone('UTC', DataLakeModified_DateTime) AS DataLakeModified_DateTime, RecordId,
                      count(*) AS copies
               FROM sales_order_lines GROUP BY ALL) WHERE copies >= 2
"""

PURCHASE_SPEND_BY_VENDOR_SQL = f"""
WITH cur AS ({current_purchases('VendId', 'currencycode', 'TotalOrder', 'OrderDate')})
SELECT VendId, {PCUR} AS currency, count(*) AS lines, sum(Qty)::BIGINT AS quantity, sum({SPEND}) AS spend,
       {utc('min(OrderDate)')} AS first_order, {utc('max(OrderDate)')} AS last_order
FROM cur GROUP BY 1, 2
"""

PURCHASE_SPEND_BY_CATEGORY_MONTH_SQL = f"""
WITH cur AS ({current_purchases('CategoryId', 'OrderDate', 'currencycode', 'TotalOrder')})
SELECT CategoryId, {month('OrderDate')} AS month, {PCUR} AS currency, count(*) AS lines, sum({SPEND}) AS spend
FROM cur GROUP BY 1, 2, 3
"""

PURCHASE_VAT_BY_COST_CENTER_SQL = f"""
WITH cur AS ({current_purchases('CostCenter', 'TotalOrder')}),
j AS (SELECT cur.*, {num('c.Vat')} AS rate FROM cur LEFT JOIN cost_centers c ON cur.CostCenter = c.CostCenterNumber)
SELECT CostCenter, count(*) AS lines, sum({SPEND}) AS spend, max(rate) AS vat_rate,
       sum(CAST(round(CAST(CAST({SPEND} * rate AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE)) AS vat
FROM j GROUP BY CostCenter
"""

PURCHASE_LEAD_TIMES_SQL = f"""
WITH cur AS ({current_purchases('VendId', 'OrderDate', 'ShipDate', 'DeliveredDate')})
SELECT VendId, count(*) AS lines, count({secs('ShipDate', 'OrderDate')}) AS shipped,
       avg({secs('ShipDate', 'OrderDate')} / 86400.0) AS avg_ship_days,
       count({secs('DeliveredDate', 'OrderDate')}) AS delivered,
       avg({secs('DeliveredDate', 'OrderDate')} / 86400.0) AS avg_delivery_days,
       avg(CASE WHEN DeliveredDate IS NOT NULL AND OrderDate IS NOT NULL
                THEN CAST({secs('DeliveredDate', 'OrderDate')} <= 1209600 AS DOUBLE) END) AS on_time_share
FROM cur GROUP BY VendId
"""

ITEM_MARGIN_SQL = f"""
WITH cur AS ({current_sales('CurrencyCode', 'Price', 'ItemId')}),
s AS (SELECT ItemId, sum(Qty)::BIGINT AS units, sum({AMOUNT}) / sum(Qty) AS avg_price FROM cur
      WHERE {CUR} = 'USD' AND Qty > 0 AND {num('Price')} IS NOT NULL GROUP BY ItemId),
i AS (SELECT ItemId, {num('Price')} AS unit_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY ItemId ORDER BY DataLakeModified_DateTime DESC NULLS LAST,
                                     {num('Price')} ASC NULLS LAST, Price ASC NULLS FIRST) AS rn
        FROM purch_items WHERE ItemId IS NOT NULL) WHERE rn = 1)
SELECT s.ItemId, units, avg_price, unit_cost, (avg_price - unit_cost) / avg_price AS margin
FROM s LEFT JOIN i ON s.ItemId = i.ItemId
"""

ITEM_NET_FLOW_SQL = f"""
WITH s AS (SELECT ItemId, sum(Qty)::BIGINT AS sold FROM ({current_sales('ItemId')})
           WHERE ItemId IS NOT NULL AND Qty IS NOT NULL GROUP BY 1),
b AS (SELECT Itemkey AS ItemId, sum(Qty)::BIGINT AS bought FROM ({current_purchases('Itemkey')})
      WHERE Itemkey IS NOT NULL AND Qty IS NOT NULL GROUP BY 1)
SELECT coalesce(b.ItemId, s.ItemId) AS ItemId, coalesce(bought, 0)::BIGINT AS bought, coalesce(sold, 0)::BIGINT AS sold,
       (coalesce(bought, 0) - coalesce(sold, 0))::BIGINT AS net
FROM b FULL JOIN s ON b.ItemId = s.ItemId
"""

VENDOR_DISCOUNT_EXPOSURE_SQL = f"""
WITH v AS (SELECT VendId, CASE WHEN trim(Country, ' ') = 'US' THEN 0.01 WHEN trim(Country, ' ') = 'UK' THEN 0.006
                                ELSE 0.0 END::DOUBLE AS rate
           FROM (SELECT *, row_number() OVER (PARTITION BY VendId ORDER BY DataLakeModified_DateTime DESC NULLS LAST,
                                              trim(Country, ' ') ASC NULLS FIRST) AS rn
                 FROM vend_table WHERE VendId IS NOT NULL) WHERE rn = 1),
s AS (SELECT VendId, sum({SPEND}) AS spend FROM ({current_purchases('VendId', 'TotalOrder')}) GROUP BY VendId)
SELECT s.VendId, rate, spend, spend * rate AS discount FROM s JOIN v ON s.VendId = v.VendId WHERE rate > 0
"""

WHITE = "'^[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+|[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+$'"

SALES_BY_CUSTOMER_COUNTRY_SQL = f"""
WITH cur AS ({current_sales('CustId', 'CurrencyCode', 'Price')}),
pc AS (SELECT CustId, {CUR} AS currency, count(*) AS lines, sum({AMOUNT}) AS amount FROM cur
       WHERE CustId IS NOT NULL GROUP BY 1, 2),
c AS (SELECT CustomerId, upper(regexp_replace(Country, {WHITE}, '', 'g')) AS country FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerId ORDER BY DataLakeModified_DateTime DESC NULLS LAST,
                                     Country ASC NULLS FIRST) AS rn
        FROM cust_table WHERE CustomerId IS NOT NULL) WHERE rn = 1)
SELECT c.country, pc.currency, count(*) AS customers, sum(lines)::BIGINT AS lines, sum(amount) AS amount
FROM pc LEFT JOIN c ON pc.CustId = c.CustomerId GROUP BY 1, 2
"""

PURCHASE_PRICE_VARIANCE_SQL = f"""
WITH cur AS ({current_purchases('Itemkey', 'PurchasePrice')}),
b AS (SELECT Itemkey, count(*) AS lines, sum(Qty)::BIGINT AS units, sum(Qty * {num('PurchasePrice')}) / sum(Qty) AS p
      FROM cur WHERE Itemkey IS NOT NULL AND Qty > 0 AND {num('PurchasePrice')} IS NOT NULL GROUP BY Itemkey),
i AS (SELECT ItemId, {num('Price')} AS unit_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY ItemId ORDER BY DataLakeModified_DateTime DESC NULLS LAST,
                                     {num('Price')} ASC NULLS LAST, Price ASC NULLS FIRST) AS rn
        FROM purch_items WHERE ItemId IS NOT NULL) WHERE rn = 1)
SELECT Itemkey, lines, units, p AS avg_purchase_price, unit_cost, p - unit_cost AS variance,
       (p - unit_cost) / unit_cost AS variance_share
FROM b LEFT JOIN i ON b.Itemkey = i.ItemId
"""

SALES_RESTATEMENT_HISTORY_SQL = f"""
WITH r AS (SELECT RecordId, Qty, Price, BookDate, CurrencyCode, DataLakeModified_DateTime AS landed, {AMOUNT} AS amount,
      {month('BookDate')} AS book_month, {CUR} AS currency, {month('DataLakeModified_DateTime')} AS landing_month
  FROM sales_order_lines
  WHERE RecordId IS NOT NULL AND BookDate IS NOT NULL AND DataLakeModified_DateTime IS NOT NULL),
months AS (SELECT DISTINCT landing_month AS as_of_month FROM r),
standing AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY as_of_month, RecordId ORDER BY landed DESC, Qty DESC NULLS LAST,
      BookDate, CurrencyCode NULLS FIRST, Price NULLS FIRST) AS rn
  FROM months JOIN r ON landing_month <= as_of_month) WHERE rn = 1),
g AS (SELECT DISTINCT book_month, currency, landing_month AS as_of_month FROM r)
SELECT g.book_month, g.currency, g.as_of_month, count(s.RecordId) AS lines, sum(s.amount) AS amount
FROM g LEFT JOIN standing s ON s.as_of_month = g.as_of_month AND s.book_month = g.book_month
     AND s.currency IS NOT DISTINCT FROM g.currency
GROUP BY 1, 2, 3
"""

PURCHASE_CONTRACT_COVERAGE_SQL = f"""
WITH cur AS ({current_purchases('VendId', 'currencycode', 'TotalOrder', 'OrderDate')}),
con AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ContractId ORDER BY DataLakeModified_DateTime DESC NULLS LAST,
      ValidTo DESC NULLS FIRST, VendId NULLS FIRST, ValidFrom NULLS FIRST) AS rn FROM purch_contracts) WHERE rn = 1),
l AS (SELECT VendId, {PCUR} AS currency, {SPEND} AS spend, EXISTS (SELECT 1 FROM con WHERE con.VendId = cur.VendId
      AND con.ValidFrom <= cur.OrderDate AND (con.ValidTo IS NULL OR cur.OrderDate <= con.ValidTo)) AS covered FROM cur)
SELECT VendId, currency, count(*) AS lines, coalesce(sum(spend), 0) AS spend,
       count(*) FILTER (WHERE NOT covered) AS uncovered_lines,
       coalesce(sum(spend) FILTER (WHERE NOT covered), 0) AS uncovered_spend
FROM l GROUP BY 1, 2
"""
