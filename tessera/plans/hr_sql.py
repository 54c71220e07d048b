"""Reference SQL (DuckDB) for the workforce reports, over the export tables."""

from tessera.plans.current_sql import current_workers
from tessera.plans.silver_sql import num



VERTICAL = ("lower(regexp_replace(Vertical, '^[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+|"
            "[\\s\\x{00A0}\\x{2007}\\x{202F}\\x{FEFF}]+$', '', 'g'))")

WORKER_HEADCOUNT_BY_VERTICAL_SQL = f"""
WITH w AS ({current_workers('Type', 'DOJ', 'DOL')})
SELECT {VERTICAL} AS vertical, Type, count(*) AS headcount FROM w
WHERE DOJ IS NOT NULL AND DOJ <= TIMESTAMPTZ '2025-12-31 23:59:59+00'
  AND (DOL IS NULL OR DOL > TIMESTAMPTZ '2025-12-31 23:59:59+00')
GROUP BY 1, 2
"""

WORKER_PAY_BY_VERTICAL_SQL = f"""
WITH w AS ({current_workers('PayPerAnnum', 'Rate')})
SELECT {VERTICAL} AS vertical, count(*) AS workers, count({num('PayPerAnnum')}) AS salaried,
       sum({num('PayPerAnnum')}) AS annual_pay, count({num('Rate')}) AS hourly, avg({num('Rate')}) AS avg_rate
FROM w GROUP BY 1
"""

SUPERVISOR_SPAN_SQL = f"""
WITH w AS ({current_workers('SupervisorId')})
SELECT SupervisorId, count(*) AS direct_reports,
       SupervisorId IN (SELECT WorkerID FROM w) AS known
FROM w WHERE SupervisorId IS NOT NULL AND SupervisorId <> WorkerID GROUP BY SupervisorId
"""
