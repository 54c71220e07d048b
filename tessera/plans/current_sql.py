"""Reference SQL (DuckDB) shared by several statements: column lists and current rows."""

SALES_COLUMNS = ["SalesOrderNumber", "SalesOrderLine", "ItemId", "Qty", "Price", "VatPercentage", "CurrencyCode",
                 "BookDate", "ShippedDate", "DeliveredDate", "TrackingNumber", "CustId", "PaymentTypeDesc",
                 "LastProcessedChange_DateTime", "DataLakeModified_DateTime", "RecordId"]
PURCHASE_COLUMNS = ["PoNumber", "LineItem", "VendId", "Qty", "PurchasePrice", "TotalOrder", "CostCenter",
                    "currencycode", "ExchangeRate", "Itemkey", "OrderDate", "ShipDate", "DeliveredDate",
                    "TrackingNumber", "Batchid", "CreatedBy", "CategoryId", "LastProcessedChange_DateTime",
                    "DataLakeModified_DateTime", "RecordId"]
WORKER_COLUMNS = ["WorkerID", "SupervisorId", "WorkerName", "WorkerEmail", "Phone", "DOJ", "DOL", "Vertical", "Type",
                  "PayPerAnnum", "Rate", "LastProcessedChange_DateTime", "DataLakeModified_DateTime", "RecordId"]


def all_asc(cols: list[str]) -> str:
    """Final tiebreak on every column, so the kept row is the same one the jobs keep."""
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


def latest(table: str, key: str, tiebreak: str, cols: list[str]) -> str:
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
        ORDER BY DataLakeModified_DateTime DESC NULLS LAST, {tiebreak}, {all_asc(cols)}) AS _rn
  FROM {table} WHERE {key} IS NOT NULL) WHERE _rn = 1
"""


def _kept(table_cols: list[str], needed: set[str]) -> list[str]:
    return [c for c in table_cols if c in needed]


def current_sales(*cols: str) -> str:
    """Current sales lines; ties broken on the named columns (all when none), as the jobs do."""
    needed = {"RecordId", "DataLakeModified_DateTime", "Qty", *cols} if cols else set(SALES_COLUMNS)
    return latest("sales_order_lines", "RecordId", "Qty DESC NULLS LAST", _kept(SALES_COLUMNS, needed))


def current_purchases(*cols: str) -> str:
    needed = {"RecordId", "DataLakeModified_DateTime", "Qty", *cols} if cols else set(PURCHASE_COLUMNS)
    return latest("purchase_orders", "RecordId", "Qty DESC NULLS LAST", _kept(PURCHASE_COLUMNS, needed))


def current_workers(*cols: str) -> str:
    needed = {"WorkerID", "DataLakeModified_DateTime", "Vertical", *cols} if cols else set(WORKER_COLUMNS)
    return latest("workers", "WorkerID", "Vertical DESC NULLS LAST", _kept(WORKER_COLUMNS, needed))


CURRENT_SALES = current_sales()
CURRENT_PURCHASES = current_purchases()
