"""Estimating and sampling queries against exact computations."""

import math

from pyspark.sql import functions as F

from tessera.operators.versions import current_sales_lines
from tessera.plans import reports
from tessera.sources.raw import raw_table


def test_distinct_customers_within_five_percent(spark, sf):
    got = {r["month"]: r["customers"] for r in reports.approx_distinct_customers_by_month(spark, sf).collect()}
    rows = raw_table(spark, sf, "sales_order_lines").where("CustId IS NOT NULL AND BookDate IS NOT NULL")
    exact = {r[0]: r[1] for r in rows.groupBy(F.date_format("BookDate", "yyyy-MM")).agg(F.countDistinct("CustId")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, sf):
    got = {r["currency"]: r for r in reports.approx_line_amount_quantiles(spark, sf).collect()}
    lines = current_sales_lines(raw_table(spark, sf, "sales_order_lines")).select(
        reports.currency().alias("c"), reports.amount().alias("a")
    ).where("c IS NOT NULL AND a IS NOT NULL")
    amounts = {}
    for r in lines.collect():
        amounts.setdefault(r["c"], []).append(r["a"])
    assert got.keys() == amounts.keys()
    for cur, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cur]["lines"] == n
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            est = got[cur][col]
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            # some rank r with lo < r <= hi must lie within 0.01 n of p n
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1, (cur, p, est, lo, hi, n)


def test_audit_sample_laws(spark, sf):
    sample = reports.sales_audit_sample(spark, sf)
    rows = raw_table(spark, sf, "sales_order_lines")
    assert sample.drop("currency").exceptAll(rows).count() == 0
    sizes = {r[0]: r[1] for r in sample.groupBy("currency").count().collect()}
    strata = {r[0]: r[1] for r in rows.groupBy(reports.currency()).count().collect()}
    for cur, n in strata.items():
        k = sizes.get(cur, 0)
        assert abs(k - 0.01 * n) <= max(5, 4 * math.sqrt(0.01 * n)), (cur, k, n)
    again = reports.sales_audit_sample(spark, sf)
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0
