"""Silver jobs over export tables read as Bronze.

Each ``*_job(spark, root)`` reads the export tables under ``root`` as the
Bronze layer, builds one Silver table (and what it depends on) in a fresh
pair of databases, and returns the stored table. ``build_*`` functions do
the same against an existing ``Settings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime, sinks
from tessera.operators.joins import bounded_broadcast
from tessera.plans import silver
from tessera.settings import Settings
from tessera.sources.raw import Exports


def _settings(spark: SparkSession, label: str, settings: Settings | None) -> Settings:
    runtime.use_utc(spark)
    if settings is None:
        return Settings.fresh(spark, label)
    settings.ensure_databases(spark)
    return settings


def _write(spark: SparkSession, df: DataFrame, s: Settings, table: str, counts: sinks.RowCounts | None = None) -> DataFrame:
    name = s.silver(table)
    sinks.sink_overwrite(counts.watch(df, name) if counts else df, name, s.table_format)
    return spark.table(name)


def dim_currency_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimcurrency from the currency export."""
    s = _settings(spark, "dim_currency", settings)
    return _write(spark, silver.dim_currency(Exports(spark, root).currencies, s), s, "dimcurrency")


def dim_customer_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimcusttable from the customer export."""
    s = _settings(spark, "dim_customer", settings)
    return _write(spark, silver.dim_customer(Exports(spark, root).cust_table, s), s, "dimcusttable")


def dim_promotion_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimpromotable from the promotion export."""
    s = _settings(spark, "dim_promotion", settings)
    return _write(spark, silver.dim_promotion(Exports(spark, root).promotions, s), s, "dimpromotable")


def dim_purchase_item_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimpurchitem (products with unit cost) from the product export."""
    s = _settings(spark, "dim_purchase_item", settings)
    return _write(spark, silver.dim_purchase_item(Exports(spark, root).purch_items, s), s, "dimpurchitem")


def dim_vendor_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimvendor, with the country discount, from the vendor export."""
    s = _settings(spark, "dim_vendor", settings)
    return _write(spark, silver.dim_vendor(Exports(spark, root).vend_table, s), s, "dimvendor")


def dim_cost_center_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimcostcenter (VAT rate per centre) from the cost-centre export."""
    s = _settings(spark, "dim_cost_center", settings)
    return _write(spark, silver.dim_cost_center(Exports(spark, root).cost_centers, s), s, "dimcostcenter")


def dim_party_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimparty: each party with each of its addresses."""
    s = _settings(spark, "dim_party", settings)
    ex = Exports(spark, root)
    return _write(spark, silver.dim_party(ex.parties, ex.party_addresses, s), s, "dimparty")


def dim_date_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimdate: the calendar with the fiscal periods covering each day."""
    s = _settings(spark, "dim_date", settings)
    return _write(spark, silver.dim_date(spark, Exports(spark, root).fiscal_periods, s), s, "dimdate")


def dim_vertical_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Add the new business verticals of the worker export to dimvertical (insert-only ids)."""
    s = _settings(spark, "dim_vertical", settings)
    name = silver.build_dim_vertical(spark, Exports(spark, root).workers, s)
    return spark.table(name)


def dim_worker_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimvertical, then dimworker with the vertical id of each worker."""
    s = _settings(spark, "dim_worker", settings)
    workers = Exports(spark, root).workers
    vertical = spark.table(silver.build_dim_vertical(spark, workers, s))
    return _write(spark, silver.dim_worker(workers, vertical, s), s, "dimworker")


def dim_payment_type_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Rebuild dimpaymenttypes from the raw payment texts of the sales lines."""
    s = _settings(spark, "dim_payment_type", settings)
    name = silver.build_dim_payment_type(spark, Exports(spark, root).sales_order_lines, s)
    return spark.table(name)


def build_fact_sales_order_line(
    spark: SparkSession, s: Settings, lines: DataFrame, currency: DataFrame, promotions: DataFrame, counts: sinks.RowCounts | None = None
) -> DataFrame:
    """dimpaymenttypes first, then the sales fact, overwritten in place."""
    pay = spark.table(silver.build_dim_payment_type(spark, lines, s))
    fact = silver.fact_sales_order_line(lines, currency, promotions, pay, s)
    return _write(spark, fact, s, "factsalesorderline", counts)


def fact_sales_order_line_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimpaymenttypes, then the sales fact with promotions, discount and VAT."""
    s = _settings(spark, "fact_sales_order_line", settings)
    ex = Exports(spark, root)
    return build_fact_sales_order_line(spark, s, ex.sales_order_lines, ex.currencies, ex.promotions)


def build_fact_purchase_order(
    spark: SparkSession, s: Settings, lines: DataFrame, costcenter: DataFrame, currency: DataFrame, counts: sinks.RowCounts | None = None
) -> DataFrame:
    """dimcostcenter and dimcurrency first, then the purchase fact with schema merge."""
    cc = _write(spark, silver.dim_cost_center(costcenter, s), s, "dimcostcenter", counts)
    cur = _write(spark, silver.dim_currency(currency, s), s, "dimcurrency", counts)
    name = s.silver("factpurchaseorder")
    fact = silver.fact_purchase_order(lines, cc, cur, s)
    sinks.sink_merge_schema(counts.watch(fact, name) if counts else fact, name, s.table_format)
    return spark.table(name)


def fact_purchase_order_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimcostcenter and dimcurrency, then the purchase fact with VAT-inclusive totals."""
    s = _settings(spark, "fact_purchase_order", settings)
    ex = Exports(spark, root)
    return build_fact_purchase_order(spark, s, ex.purchase_orders, ex.cost_centers, ex.currencies)


# --------------------------------------------------------------------------
# Star-schema reports over the stored facts


def promotion_discount_summary(fact: DataFrame) -> DataFrame:
    """Per promotion (null = none) in the sales fact: rows, lines, gross, discount, net."""
    ta, tad = F.col("TotalAmount"), F.col("TotalAmountWithDiscount")
    return fact.groupBy("PromotionId").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("SalesOrderLineRecordId").alias("lines"),
        F.sum(ta).alias("gross"),
        F.sum(F.when(ta.isNotNull() & tad.isNotNull(), ta - tad)).alias("discount"),
        F.sum(tad).alias("net"),
    )


def promotion_discount_summary_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build the sales fact, then summarise what each promotion gives away."""
    fact = fact_sales_order_line_job(spark, root, settings)
    return promotion_discount_summary(fact)


def sales_fact_fiscal_rollup(fact: DataFrame, dimdate: DataFrame, max_rows: int) -> DataFrame:
    """Sales fact rolled up to fiscal years through the calendar dimension.

    The calendar is bounded by its date range, so it is broadcast after a
    row-count check and the fact is never shuffled for the join.
    """
    dates = bounded_broadcast(dimdate.select(F.col("DateId").alias("_date_id"), "FiscalYear"), max_rows)
    joined = fact.join(dates, F.col("BookDateKey") == F.col("_date_id"), "left")
    return joined.groupBy("FiscalYear").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("SalesOrderLineRecordId").alias("lines"),
        F.sum("TotalOrderAmount").alias("total"),
    )


def sales_fact_fiscal_rollup_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build the sales fact and calendar, then total the fact per fiscal year."""
    s = _settings(spark, "sales_fact_fiscal_rollup", settings)
    fact = fact_sales_order_line_job(spark, root, s)
    dimdate = dim_date_job(spark, root, s)
    return sales_fact_fiscal_rollup(fact, dimdate, s.broadcast_max_rows)


EXPORT_COLUMNS = ["SalesOrderNumber", "SalesOrderLine", "BookDateKey", "TotalOrderAmount", "SalesOrderLineRecordId"]


def export_by_month(fact: DataFrame, folder: str) -> None:
    """Write the fact as Parquet partitioned by book_month (yyyyMM); a rerun replaces the folder.

    Rows are clustered by month before the write so each task writes few month
    folders and files stay large; a large month is split over several tasks.
    """
    out = fact.withColumn("book_month", (F.col("BookDateKey") / 100).cast("int"))
    sinks.rebalanced(out, "book_month").write.mode("overwrite").partitionBy("book_month").parquet(folder)


def sales_fact_monthly_export_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build the sales fact, export it partitioned by booking month, and read the export back."""
    s = _settings(spark, "sales_fact_monthly_export", settings)
    fact = fact_sales_order_line_job(spark, root, s)
    folder = f"{runtime.work_folder(spark, 'export')}/factsalesorderline_by_month"
    export_by_month(fact, folder)
    return spark.read.parquet(folder).select(*EXPORT_COLUMNS, "book_month")


def party_address_rank(dimparty: DataFrame) -> DataFrame:
    """Number each party's dimension rows 1..k and give k, exposing parties with several addresses."""
    from tessera.operators.sequences import number_within

    counts = dimparty.groupBy(F.col("PartyId").alias("_pid")).agg(F.count(F.lit(1)).alias("address_rows"))
    ranked = number_within(dimparty.select("PartyId", "PartyAddressRecordId"), "PartyId", ["PartyAddressRecordId"], "rn")
    return ranked.join(counts, F.col("PartyId").eqNullSafe(F.col("_pid"))).select(
        "PartyId", "PartyAddressRecordId", "rn", "address_rows"
    )


def party_address_rank_job(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Build dimparty, then number the rows of each party."""
    return party_address_rank(dim_party_job(spark, root, settings))
