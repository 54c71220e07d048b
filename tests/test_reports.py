import pytest

from tessera.plans import contracts, reports, reports_sql

from sqlcheck import assert_same

CASES = [
    "sales_restatement_history",
    "sales_lines_latest_version",
    "purchase_lines_latest_version",
    "sales_by_month_currency",
    "sales_by_fiscal_period",
    "customer_sales_summary",
    "top_customers_by_amount",
    "top_items_by_quantity",
    "order_totals",
    "payment_type_mix",
    "sales_delivery_times",
    "customer_order_gaps",
    "customer_running_quantity",
    "daily_sales_moving_average",
    "customer_cohort_retention",
    "late_arrival_report",
    "sales_lines_exact_repeats",
    "purchase_spend_by_vendor",
    "purchase_spend_by_category_month",
    "purchase_vat_by_cost_center",
    "purchase_lead_times",
    "item_margin",
    "item_net_flow",
    "vendor_discount_exposure",
    "sales_by_customer_country",
    "purchase_price_variance",
]


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, sf, name):
    got = getattr(reports, name)(spark, sf)
    assert_same(got, getattr(reports_sql, name.upper() + "_SQL"), sf)


def test_contract_coverage_matches_sql_and_leaves_views(spark, sf):
    assert_same(contracts.purchase_contract_coverage(spark, sf), reports_sql.PURCHASE_CONTRACT_COVERAGE_SQL, sf)
    assert spark.sql("SELECT count(*) FROM contract_periods").first()[0] > 0
