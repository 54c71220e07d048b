"""Purchase spend in and out of contract, as named views that analysts can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import runtime
from tessera.sources.raw import raw_table
from tessera.sources.views import temp_view

CURRENT_LINES = """
CREATE OR REPLACE TEMPORARY VIEW current_purchase_spend AS
SELECT VendId, upper(trim(currencycode)) AS currency, OrderDate,
       CASE WHEN trim(TotalOrder) RLIKE '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'
            THEN CAST(trim(TotalOrder) AS DOUBLE) END AS spend
FROM (SELECT *, row_number() OVER (PARTITION BY RecordId
        ORDER BY DataLakeModified_DateTime DESC NULLS LAST, Qty DESC NULLS LAST,
                 VendId, TotalOrder, currencycode, OrderDate) AS version
      FROM purchase_orders WHERE RecordId IS NOT NULL)
WHERE version = 1
"""

CURRENT_CONTRACTS = """
CREATE OR REPLACE TEMPORARY VIEW current_contracts AS
SELECT ContractId, VendId, ValidFrom, coalesce(ValidTo, TIMESTAMP '9999-12-31 23:59:59') AS ValidTo
FROM (SELECT *, row_number() OVER (PARTITION BY ContractId
        ORDER BY DataLakeModified_DateTime DESC NULLS LAST, ValidTo DESC NULLS FIRST, VendId, ValidFrom) AS version
      FROM purch_contracts)
WHERE version = 1
"""

# Overlapping contracts of a vendor become one period, so that a line meets at most one.
CONTRACT_PERIODS = """
CREATE OR REPLACE TEMPORARY VIEW contract_periods AS
WITH reached AS (
  SELECT VendId, ValidFrom, ValidTo, max(ValidTo) OVER (PARTITION BY VendId
         ORDER BY ValidFrom, ValidTo ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far
  FROM current_contracts WHERE VendId IS NOT NULL AND ValidFrom <= ValidTo),
numbered AS (
  SELECT *, count_if(so_far IS NULL OR ValidFrom > so_far) OVER (PARTITION BY VendId
         ORDER BY ValidFrom, ValidTo ROWS UNBOUNDED PRECEDING) AS period
  FROM reached)
SELECT VendId, min(ValidFrom) AS period_start, max(ValidTo) AS period_end
FROM numbered GROUP BY VendId, period
"""

COVERAGE = """
CREATE OR REPLACE TEMPORARY VIEW purchase_contract_coverage AS
SELECT l.VendId, l.currency, count(*) AS lines, coalesce(sum(l.spend), 0D) AS spend,
       count_if(p.VendId IS NULL) AS uncovered_lines,
       coalesce(sum(CASE WHEN p.VendId IS NULL THEN l.spend END), 0D) AS uncovered_spend
FROM current_purchase_spend l
LEFT JOIN contract_periods p ON l.VendId = p.VendId AND l.OrderDate BETWEEN p.period_start AND p.period_end
GROUP BY l.VendId, l.currency
"""


def purchase_contract_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor and currency: purchase spend, and how much of it no valid contract covers.

    Leaves the views ``purchase_orders``, ``purch_contracts``, ``current_purchase_spend``,
    ``current_contracts``, ``contract_periods`` and ``purchase_contract_coverage`` in the session.
    """
    runtime.use_utc(spark)
    for name in ("purchase_orders", "purch_contracts"):
        temp_view(name, raw_table(spark, root, name))
    for statement in (CURRENT_LINES, CURRENT_CONTRACTS, CONTRACT_PERIODS, COVERAGE):
        spark.sql(statement)
    return spark.sql("SELECT * FROM purchase_contract_coverage")
