"""Physical plans: no Python evaluation, pruned scans, facts without shuffles of lines."""

import pytest

from tessera.plans import entities, hr, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

QUERIES = [
    (reports, "sales_by_month_currency"),
    (reports, "top_customers_by_amount"),
    (reports, "customer_running_quantity"),
    (reports, "customer_order_gaps"),
    (reports, "sales_by_fiscal_period"),
    (reports, "item_margin"),
    (entities, "january_promotion_fanout"),
    (entities, "customer_history_scd2"),
    (hr, "supervisor_span"),
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_evaluation(spark, tiny, module, name):
    plan = plan_of(getattr(module, name)(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_sales_fact_broadcasts_its_lookups(spark, tiny):
    from tessera import Settings
    from tessera.plans import silver
    from tessera.sources.raw import Exports

    s = Settings.fresh(spark, "t_plan")
    ex = Exports(spark, tiny)
    pay = spark.table(silver.build_dim_payment_type(spark, ex.sales_order_lines, s))
    fact = silver.fact_sales_order_line(ex.sales_order_lines, ex.currencies, ex.promotions, pay, s)
    plan = fact._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan and "NestedLoop" not in plan


def test_current_lines_limit_before_the_shuffle(spark, tiny):
    plan = plan_of(reports.sales_lines_latest_version(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_top_customers_limit_before_the_shuffle(spark, tiny):
    plan = plan_of(reports.top_customers_by_amount(spark, tiny))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, tiny):
    df = reports.sales_delivery_times(spark, tiny)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "TrackingNumber" not in text and "PaymentTypeDesc" not in text
