"""Reference SQL (DuckDB) for the item jobs in ``items`` and the column profile in ``profile``."""

from tessera.plans.current_sql import current_purchases, current_sales
from tessera.plans.silver_sql import num, utc
from tessera.sources.raw import EXPORT_TABLES, SIDE_TABLES

FIFO_COST_OF_GOODS_SOLD_SQL = f"""
WITH s AS (SELECT ItemId, year({utc('ShippedDate')})::INTEGER AS sale_year, Qty,
                  sum(Qty) OVER (PARTITION BY ItemId ORDER BY ShippedDate, RecordId ROWS UNBOUNDED PRECEDING) AS hi
           FROM ({current_sales('ItemId', 'ShippedDate')})
           WHERE ItemId IS NOT NULL AND ShippedDate IS NOT NULL AND Qty BETWEEN 1 AND 100000),
p AS (SELECT Itemkey, upper(trim(currencycode, ' ')) AS currency, {num('PurchasePrice')} AS price, Qty,
             sum(Qty) OVER (PARTITION BY Itemkey ORDER BY DeliveredDate, RecordId ROWS UNBOUNDED PRECEDING) AS hi
      FROM ({current_purchases('Itemkey', 'DeliveredDate', 'PurchasePrice', 'currencycode')})
      WHERE Itemkey IS NOT NULL AND DeliveredDate IS NOT NULL AND Qty BETWEEN 1 AND 100000),
stock AS (SELECT Itemkey, max(hi) AS received FROM p GROUP BY 1),
runs AS (
  SELECT s.ItemId, sale_year, true AS costed, currency, price, least(s.hi, p.hi) - greatest(s.hi - s.Qty, p.hi - p.Qty) AS n
  FROM s JOIN p ON s.ItemId = p.Itemkey AND s.hi > p.hi - p.Qty AND p.hi > s.hi - s.Qty
  UNION ALL
  SELECT ItemId, sale_year, false, NULL, NULL, least(Qty, hi - coalesce(received, 0))
  FROM s LEFT JOIN stock ON ItemId = Itemkey WHERE hi > coalesce(received, 0))
SELECT ItemId, sale_year, costed, currency, sum(n)::BIGINT AS units, sum(n * price) AS cost FROM runs GROUP BY ALL
"""

ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT SalesOrderNumber, ItemId FROM ({current_sales('SalesOrderNumber', 'ItemId')})
              WHERE ItemId IS NOT NULL AND Qty > 0),
n AS (SELECT ItemId, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.ItemId AS item_a, b.ItemId AS item_b, count(*) AS orders
          FROM held a JOIN held b ON a.SalesOrderNumber = b.SalesOrderNumber AND a.ItemId < b.ItemId GROUP BY 1, 2)
SELECT item_a, item_b, orders, orders / a.n AS share_a, orders / b.n AS share_b,
       orders * (SELECT count(DISTINCT SalesOrderNumber) FROM held) / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.ItemId = item_a JOIN n b ON b.ItemId = item_b
"""


def _table_profile(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS nulls,
       coalesce(sum(n) FILTER (WHERE trim(value, ' ') = ''), 0)::BIGINT AS blanks,
       coalesce(sum(n) FILTER (WHERE trim(value, ' ') <> '' AND trim(value, ' \t ') <> value), 0)::BIGINT AS padded,
       count(value) AS distinct_values, coalesce(max(n) FILTER (WHERE value IS NOT NULL), 0) AS top_rows
FROM (SELECT column_name, value, count(*) AS n
      FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
      GROUP BY 1, 2) GROUP BY 2
"""


COLUMN_PROFILE_SQL = f"""
SELECT p.table_name, p.column_name, rows, nulls, CASE WHEN data_type = 'VARCHAR' THEN blanks END AS blanks,
       CASE WHEN data_type = 'VARCHAR' THEN padded END AS padded, distinct_values, top_rows
FROM ({' UNION ALL '.join(map(_table_profile, (*EXPORT_TABLES, *SIDE_TABLES)))}) p
JOIN duckdb_columns() c ON c.table_name = p.table_name AND c.column_name = p.column_name
"""
