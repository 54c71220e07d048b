"""Reference SQL (DuckDB) for the data-quality checks, over the export tables."""

from tessera.plans.current_sql import PURCHASE_COLUMNS, SALES_COLUMNS, current_sales

SALES_ORPHAN_KEYS_SQL = f"""
WITH cur AS ({current_sales('CustId', 'ItemId', 'CurrencyCode')})
SELECT 'customer' AS key_kind, CAST(CustId AS VARCHAR) AS value, count(*) AS lines FROM cur
WHERE CustId IS NOT NULL AND CustId NOT IN (SELECT CustomerId FROM cust_table WHERE CustomerId IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'item', CAST(ItemId AS VARCHAR), count(*) FROM cur
WHERE ItemId IS NOT NULL AND ItemId NOT IN (SELECT ItemId FROM purch_items WHERE ItemId IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'currency', CurrencyCode, count(*) FROM cur
WHERE CurrencyCode IS NOT NULL AND CurrencyCode NOT IN (SELECT Code FROM currencies WHERE Code IS NOT NULL) GROUP BY 1, 2
"""




PURCHASE_ORPHAN_KEYS_SQL = """
SELECT 'vendor' AS key_kind, CAST(VendId AS VARCHAR) AS value, count(*) AS lines FROM purchase_orders
WHERE VendId IS NOT NULL AND VendId NOT IN (SELECT VendId FROM vend_table WHERE VendId IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'item', CAST(Itemkey AS VARCHAR), count(*) FROM purchase_orders
WHERE Itemkey IS NOT NULL AND Itemkey NOT IN (SELECT ItemId FROM purch_items WHERE ItemId IS NOT NULL) GROUP BY 1, 2
UNION ALL
SELECT 'cost_center', CAST(CostCenter AS VARCHAR), count(*) FROM purchase_orders
WHERE CostCenter IS NOT NULL AND CostCenter NOT IN (SELECT CostCenterNumber FROM cost_centers) GROUP BY 1, 2
UNION ALL
SELECT 'currency', currencycode, count(*) FROM purchase_orders
WHERE currencycode IS NOT NULL AND currencycode NOT IN (SELECT trim(Code, ' ') FROM currencies) GROUP BY 1, 2
"""

CURRENCY_CODE_CONFLICTS_SQL = """
SELECT upper(trim(Code, ' ')) AS code, count(*) AS currency_rows, list_sort(list(CurrencyId)) AS currency_ids
FROM currencies GROUP BY 1 HAVING count(*) >= 2
"""


def _freshness(table: str, landed: bool) -> str:
    max_landed = "timezone('UTC', max(DataLakeModified_DateTime))" if landed else "CAST(NULL AS TIMESTAMP)"
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, {max_landed} AS max_landed, "
            f"count(*) FILTER (WHERE RecordId IS NULL) AS null_record_ids, "
            f"count(DISTINCT RecordId) AS distinct_record_ids FROM {table}")


DATA_FRESHNESS_BY_TABLE_SQL = "\nUNION ALL\n".join(
    _freshness(t, t not in ("party_addresses", "fiscal_periods"))
    for t in ("sales_order_lines", "purchase_orders", "cust_table", "purch_items", "vend_table", "parties",
              "party_addresses", "workers", "promotions", "currencies", "cost_centers", "fiscal_periods")
)

_STRICT = "regexp_full_match(trim({c}, ' '), '-?[0-9]+(\\.[0-9]+)?')"


def _strict(c: str) -> str:
    return f"coalesce({_STRICT.format(c=c)}, false)"


def _n(c: str) -> str:
    return f"(CASE WHEN {_strict(c)} THEN CAST(trim({c}, ' ') AS DOUBLE) END)"


def _utc_cols(cols: list[str]) -> str:
    return ", ".join(f"timezone('UTC', {c}) AS {c}" if c in _TS else c for c in cols)


_TS = {"BookDate", "ShippedDate", "DeliveredDate", "LastProcessedChange_DateTime", "DataLakeModified_DateTime",
       "OrderDate", "ShipDate"}


SALES_LINES_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_utc_cols(SALES_COLUMNS)},
    list_filter([
      CASE WHEN RecordId IS NULL THEN 'null_record_id' END,
      CASE WHEN Qty IS NULL OR Qty <= 0 OR Qty > 100000 THEN 'bad_qty' END,
      CASE WHEN NOT {_strict('Price')} OR {_n('Price')} < 0 THEN 'bad_price' END,
      CASE WHEN NOT {_strict('VatPercentage')} OR NOT coalesce({_n('VatPercentage')} BETWEEN 0 AND 1, false) THEN 'bad_vat' END,
      CASE WHEN BookDate IS NULL THEN 'no_book_date' END,
      CASE WHEN coalesce(ShippedDate < BookDate, false) THEN 'ship_before_book' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM sales_order_lines) WHERE len(reasons) > 0
"""

PURCHASE_LINES_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_utc_cols(PURCHASE_COLUMNS)},
    list_filter([
      CASE WHEN RecordId IS NULL THEN 'null_record_id' END,
      CASE WHEN Qty IS NULL OR Qty <= 0 THEN 'bad_qty' END,
      CASE WHEN NOT {_strict('PurchasePrice')} THEN 'bad_price' END,
      CASE WHEN NOT {_strict('TotalOrder')} OR coalesce(abs({_n('TotalOrder')} - Qty * {_n('PurchasePrice')}) > 0.01, false) THEN 'bad_total' END,
      CASE WHEN CostCenter IS NULL OR CostCenter NOT IN (SELECT CostCenterNumber FROM cost_centers) THEN 'unknown_cost_center' END,
      CASE WHEN OrderDate IS NULL THEN 'no_order_date' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM purchase_orders) WHERE len(reasons) > 0
"""

