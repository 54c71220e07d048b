"""Sales and purchasing reports over the export tables.

Unless stated, reports work on *current* lines: per RecordId the latest
landed version (see ``operators.versions``). Amounts are Qty times the
price read as a number; currencies are codes trimmed and upper-cased, with
no conversion between them. Months, days and years are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import runtime
from tessera.functions import norm_code, read_number, seconds_between, trim_white, utc_month
from tessera.operators.joins import bounded_broadcast, day_interval_join
from tessera.operators.sequences import ordered_gaps, running_total
from tessera.operators.versions import current_purchase_lines, current_sales_lines, latest_version, pick_one
from tessera.sources.raw import Exports

DAY_SECONDS = 86_400.0


def amount() -> Column:
    return F.col("Qty") * read_number("Price")


def currency() -> Column:
    return norm_code("CurrencyCode")


def _lines(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current sales lines restricted to ``columns`` (all when none are named)."""
    runtime.use_utc(spark)
    return current_sales_lines(Exports(spark, root).sales_order_lines, list(columns) or None)


def _purchases(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current purchase lines restricted to ``columns`` (all when none are named)."""
    runtime.use_utc(spark)
    return current_purchase_lines(Exports(spark, root).purchase_orders, list(columns) or None)


# --------------------------------------------------------------------------
# Current versions


def sales_lines_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The sales-line export reduced to the latest version of each record."""
    return _lines(spark, root)


def purchase_lines_latest_version(spark: SparkSession, root: str) -> DataFrame:
    """The purchase-line export reduced to the latest version of each record."""
    return _purchases(spark, root)


# --------------------------------------------------------------------------
# Sales


def sales_by_month_currency(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per currency: orders, lines, quantity, amount, VAT, returns."""
    lines = _lines(spark, root, "BookDate", "CurrencyCode", "SalesOrderNumber", "Price", "VatPercentage").select(
        utc_month("BookDate").alias("month"),
        currency().alias("currency"),
        "SalesOrderNumber",
        "Qty",
        amount().alias("amount"),
        (amount() * read_number("VatPercentage")).alias("vat"),
    )
    return lines.groupBy("month", "currency").agg(
        F.countDistinct("SalesOrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.sum("vat").alias("vat"),
        F.count(F.when(F.col("Qty") < 0, 1)).alias("return_lines"),
    )


def sales_by_fiscal_period(spark: SparkSession, root: str) -> DataFrame:
    """Sales per fiscal period and currency, periods taken from the fiscal calendar.

    Lines join periods by UTC day; overlapping periods each get the line and
    a line outside every period (or without a booking date) falls under a
    null period.
    """
    lines = _lines(spark, root, "BookDate", "CurrencyCode", "Price").select(
        F.to_date("BookDate").alias("_bday"),
        currency().alias("currency"),
        "Qty",
        amount().alias("amount"),
    )
    periods = (
        Exports(spark, root)
        .fiscal_periods.where(F.col("RecordId").isNotNull())
        .distinct()
        .select(
            "FiscalPeriodName",
            "FiscalYear",
            F.to_date("FiscalStartDate").alias("_from"),
            F.to_date("FiscalEndDate").alias("_to"),
        )
    )
    joined = day_interval_join(lines, "_bday", periods, "_from", "_to", 100_000)
    return joined.groupBy("FiscalPeriodName", "currency").agg(
        F.max("FiscalYear").alias("FiscalYear"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty").alias("quantity"),
        F.sum("amount").alias("amount"),
    ).select("FiscalPeriodName", "FiscalYear", "currency", "lines", "quantity", "amount")


def customer_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer id on current lines: orders, lines, units, first and last booking."""
    lines = _lines(spark, root, "CustId", "SalesOrderNumber", "BookDate").where(F.col("CustId").isNotNull())
    return lines.groupBy("CustId").agg(
        F.countDistinct("SalesOrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty").alias("quantity"),
        F.min("BookDate").alias("first_booking"),
        F.max("BookDate").alias("last_booking"),
    )


def _top_n(df: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """Rows ranked 1..n per group; planned with a partial top-n before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_customers_by_amount(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the highest sales amount in each currency."""
    lines = _lines(spark, root, "CustId", "CurrencyCode", "Price").select("CustId", currency().alias("currency"), amount().alias("amount"))
    sums = (
        lines.where(F.col("currency").isNotNull() & F.col("CustId").isNotNull())
        .groupBy("currency", "CustId")
        .agg(F.sum("amount").alias("amount"))
    )
    ranked = _top_n(sums, "currency", [F.col("amount").desc_nulls_last(), F.col("CustId").asc()], 10)
    return ranked.select("currency", "rank", "CustId", "amount")


def top_items_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best-selling items by units in each booking year."""
    lines = _lines(spark, root, "ItemId", "BookDate").where(
        F.col("ItemId").isNotNull() & F.col("Qty").isNotNull() & F.col("BookDate").isNotNull()
    )
    sums = lines.groupBy(F.year("BookDate").alias("year"), "ItemId").agg(F.sum("Qty").alias("quantity"))
    ranked = _top_n(sums, "year", [F.col("quantity").desc(), F.col("ItemId").asc()], 20)
    return ranked.select("year", "rank", "ItemId", "quantity")


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each sales order's lines, units, amount, VAT, gross total and single currency."""
    lines = _lines(spark, root, "SalesOrderNumber", "Price", "VatPercentage", "CurrencyCode").select(
        "SalesOrderNumber",
        "Qty",
        amount().alias("amount"),
        (amount() * read_number("VatPercentage")).alias("vat"),
        currency().alias("currency"),
    )
    agg = lines.groupBy("SalesOrderNumber").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty").alias("quantity"),
        F.sum("amount").alias("amount"),
        F.sum("vat").alias("vat"),
        F.min("currency").alias("_cmin"),
        F.max("currency").alias("_cmax"),
    )
    total = F.when(
        F.col("amount").isNull() & F.col("vat").isNull(), F.lit(None).cast("double")
    ).otherwise(F.coalesce(F.col("amount"), F.lit(0.0)) + F.coalesce(F.col("vat"), F.lit(0.0)))
    return agg.select(
        "SalesOrderNumber",
        "lines",
        "quantity",
        "amount",
        "vat",
        total.alias("total"),
        F.when(F.col("_cmin") == F.col("_cmax"), F.col("_cmin")).alias("currency"),
    )


def payment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each year's share of orders by normalised payment type."""
    lines = _lines(spark, root, "BookDate", "PaymentTypeDesc", "SalesOrderNumber").where(F.col("BookDate").isNotNull()).select(
        F.year("BookDate").alias("year"),
        F.lower(trim_white("PaymentTypeDesc")).alias("payment_type"),
        "SalesOrderNumber",
    )
    per_type = lines.groupBy("year", "payment_type").agg(F.countDistinct("SalesOrderNumber").alias("orders"))
    per_year = lines.groupBy("year").agg(F.countDistinct("SalesOrderNumber").alias("_year_orders"))
    # One row per booking year: bounded by the calendar, safe to broadcast.
    return per_type.join(F.broadcast(per_year), "year").select(
        "year", "payment_type", "orders", (F.col("orders") / F.col("_year_orders")).alias("share")
    )


def sales_delivery_times(spark: SparkSession, root: str) -> DataFrame:
    """Shipping and delivery speed of sales lines per booking month."""
    lines = _lines(spark, root, "BookDate", "ShippedDate", "DeliveredDate").where(F.col("BookDate").isNotNull())
    ship_h = seconds_between("ShippedDate", "BookDate") / 3600.0
    deliver_h = seconds_between("DeliveredDate", "ShippedDate") / 3600.0
    return lines.groupBy(utc_month("BookDate").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ShippedDate").alias("shipped"),
        F.count("DeliveredDate").alias("delivered"),
        F.avg(ship_h).alias("avg_ship_hours"),
        F.count(F.when(F.col("ShippedDate") < F.col("BookDate"), 1)).alias("early_ship_lines"),
        F.avg(deliver_h).alias("avg_delivery_hours"),
    )


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: number of orders and the mean and largest gap between orders, in days."""
    lines = _lines(spark, root, "CustId", "BookDate", "SalesOrderNumber").where(F.col("CustId").isNotNull() & F.col("BookDate").isNotNull())
    orders = lines.groupBy("CustId", "SalesOrderNumber").agg(F.min("BookDate").alias("t"))
    gaps = ordered_gaps(orders, "CustId", "t", "SalesOrderNumber")
    return gaps.select(
        "CustId",
        F.col("n").alias("orders"),
        (F.col("span_seconds") / F.when(F.col("n") > 1, F.col("n") - 1) / DAY_SECONDS).alias("avg_gap_days"),
        (F.col("max_gap_seconds") / DAY_SECONDS).alias("max_gap_days"),
    )


def customer_running_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Each current line with its customer's running total of units, in booking order."""
    lines = _lines(spark, root, "CustId", "BookDate").where(F.col("CustId").isNotNull() & F.col("BookDate").isNotNull())
    lines = lines.select("CustId", "RecordId", "BookDate", "Qty")
    out = running_total(lines, "CustId", "BookDate", "RecordId", F.coalesce(F.col("Qty"), F.lit(0)), "running_quantity")
    return out.select("CustId", "RecordId", "BookDate", "Qty", "running_quantity")


def daily_sales_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales per currency with a trailing seven-calendar-day average."""
    lines = _lines(spark, root, "BookDate", "CurrencyCode", "Price").where(F.col("BookDate").isNotNull()).select(
        F.to_date("BookDate").alias("day"), currency().alias("currency"), amount().alias("amount")
    )
    daily = lines.where(F.col("currency").isNotNull()).groupBy("day", "currency").agg(F.sum("amount").alias("amount"))
    # One row per currency and day: the frame per currency is bounded by the
    # calendar, not by the number of lines.
    w = Window.partitionBy("currency").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select("day", "currency", "amount", (F.sum("amount").over(w) / 7.0).alias("avg_7d"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cohorts by first purchase month, and how many buy again k months later."""
    lines = _lines(spark, root, "CustId", "BookDate").where(F.col("CustId").isNotNull() & F.col("BookDate").isNotNull())
    month_no = F.year("BookDate") * 12 + F.month("BookDate") - 1
    active = lines.select("CustId", month_no.alias("m")).distinct()
    cohorts = active.groupBy("CustId").agg(F.min("m").alias("c"))
    joined = active.join(cohorts, "CustId")
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = joined.groupBy("c", (F.col("m") - F.col("c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active")
    )
    label = F.format_string("%04d-%02d", (F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"))
    return counts.join(sizes, "c").select(
        label.alias("cohort"), F.col("month_offset").cast("int").alias("month_offset"), "cohort_size", "active"
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing month: lines, lines landing over seven days after booking, largest lag."""
    runtime.use_utc(spark)
    rows = Exports(spark, root).sales_order_lines.where(
        F.col("BookDate").isNotNull() & F.col("DataLakeModified_DateTime").isNotNull()
    )
    lag = seconds_between("DataLakeModified_DateTime", "BookDate")
    return rows.groupBy(utc_month("DataLakeModified_DateTime").alias("landing_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(lag > 604_800, 1)).alias("late_lines"),
        F.max(F.floor(lag / DAY_SECONDS)).cast("bigint").alias("max_lag_days"),
    )


def sales_restatement_history(spark: SparkSession, root: str) -> DataFrame:
    """Lines and amount of each booking month and currency as they stood at later months' ends.

    A record counts from the month its version landed until the month a newer one did, so
    every version adds once and is taken off once; running sums over the months give the
    standing. Months in which no row of the group landed are left out. Amounts are summed
    as decimals, which leaves no rounding rest when a version is taken off.
    """
    runtime.use_utc(spark)
    landed = "DataLakeModified_DateTime"
    rows = Exports(spark, root).sales_order_lines.select("RecordId", "BookDate", "CurrencyCode", "Qty", "Price", landed)
    rows = rows.dropna(subset=["RecordId", "BookDate", landed]).withColumn("as_of_month", utc_month(landed))
    group = [utc_month("BookDate").alias("book_month"), currency().alias("currency")]
    ties = [F.col(c).asc_nulls_first() for c in ("BookDate", "CurrencyCode", "Price")]
    versions = pick_one(rows, ["RecordId", "as_of_month"], [F.desc(landed), F.desc_nulls_last("Qty"), *ties])
    replaced = F.lead("as_of_month").over(Window.partitionBy("RecordId").orderBy("as_of_month"))
    versions = versions.select(*group, "as_of_month", replaced.alias("replaced"), amount().cast("decimal(38,6)").alias("amount"))

    def change(month: str, sign: int) -> Column:
        known = F.when(F.col("amount").isNull(), 0).otherwise(sign)
        return F.struct(F.col(month).alias("as_of_month"), F.lit(sign).alias("lines"), known.alias("known"), (F.col("amount") * sign).alias("amount"))

    changes = versions.select("book_month", "currency", F.inline(F.array(change("as_of_month", 1), change("replaced", -1))))
    seen = rows.select(*group, "as_of_month").distinct().withColumn("seen", F.lit(True))
    months = (
        changes.where("as_of_month IS NOT NULL")
        .unionByName(seen, allowMissingColumns=True)
        .groupBy("book_month", "currency", "as_of_month")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "known", "amount")], F.max("seen").alias("seen"))
    )
    so_far = Window.partitionBy("book_month", "currency").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    standing = months.select(
        "book_month", "currency", "as_of_month", "seen", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "known", "amount")]
    )
    amounts = F.when(F.col("known") > 0, F.col("amount").cast("double")).alias("amount")
    return standing.where("seen").select("book_month", "currency", "as_of_month", "lines", amounts)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buying customers per month, estimated with HyperLogLog++ (1% std. error)."""
    runtime.use_utc(spark)
    rows = Exports(spark, root).sales_order_lines.where(F.col("CustId").isNotNull() & F.col("BookDate").isNotNull())
    return rows.groupBy(utc_month("BookDate").alias("month")).agg(
        F.approx_count_distinct("CustId", rsd=0.01).alias("customers")
    )


def approx_line_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of line amounts per currency (rank error < 0.1%)."""
    lines = _lines(spark, root, "CurrencyCode", "Price").select(currency().alias("currency"), amount().alias("amount"))
    lines = lines.where(F.col("currency").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 1000)
    return lines.groupBy("currency").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "currency", "lines", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99")
    )


def sales_audit_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded Bernoulli sample of sales lines (each row taken independently), with its currency stratum.

    A row is drawn by a hash of the seed and its place in the export's files, so the same
    seed draws the same rows however the read is split.
    """
    runtime.use_utc(spark)
    rows = Exports(spark, root).sales_order_lines
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return rows.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000)).withColumn("currency", currency())


def sales_lines_exact_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the sales-line export occurring more than once, with their copy count.

    Copies share a hash of the whole row, so only rows whose hash occurs at
    least twice are candidates: the first pass shuffles 8-byte hashes
    (combined map-side), and only the candidate rows are grouped on all
    columns, which keeps the result exact while most rows never move.
    """
    runtime.use_utc(spark)
    rows = Exports(spark, root).sales_order_lines
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    repeated = (
        rows.select(row_hash.alias("_h")).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    )
    candidates = rows.withColumn("_h", row_hash).join(repeated.select("_h"), "_h", "left_semi").drop("_h")
    return candidates.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


# --------------------------------------------------------------------------
# Purchasing


def _spend() -> Column:
    return read_number("TotalOrder")


def purchase_spend_by_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines, units, spend and first/last order per vendor and currency."""
    lines = _purchases(spark, root, "VendId", "currencycode", "TotalOrder", "OrderDate")
    return lines.groupBy("VendId", norm_code("currencycode").alias("currency")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty").alias("quantity"),
        F.sum(_spend()).alias("spend"),
        F.min("OrderDate").alias("first_order"),
        F.max("OrderDate").alias("last_order"),
    )


def purchase_spend_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly purchase spend per product category and currency."""
    lines = _purchases(spark, root, "CategoryId", "OrderDate", "currencycode", "TotalOrder")
    return lines.groupBy(
        "CategoryId", utc_month("OrderDate").alias("month"), norm_code("currencycode").alias("currency")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(_spend()).alias("spend"))


def purchase_vat_by_cost_center(spark: SparkSession, root: str) -> DataFrame:
    """Spend and VAT owed per cost centre at its rate; each line's VAT rounded to 4 places."""
    lines = _purchases(spark, root, "CostCenter", "TotalOrder")
    centres = Exports(spark, root).cost_centers.select(
        F.col("CostCenterNumber").alias("_cc"), read_number("Vat").alias("_rate")
    )
    joined = lines.join(bounded_broadcast(centres, 200_000), F.col("CostCenter") == F.col("_cc"), "left")
    return joined.groupBy("CostCenter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_spend()).alias("spend"),
        F.max("_rate").alias("vat_rate"),
        F.sum(F.round(_spend() * F.col("_rate"), 4)).alias("vat"),
    )


def purchase_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor: days to ship and to deliver, and the share delivered within 14 days."""
    lines = _purchases(spark, root, "VendId", "OrderDate", "ShipDate", "DeliveredDate")
    ship = seconds_between("ShipDate", "OrderDate")
    deliver = seconds_between("DeliveredDate", "OrderDate")
    return lines.groupBy("VendId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(ship).alias("shipped"),
        F.avg(ship / DAY_SECONDS).alias("avg_ship_days"),
        F.count(deliver).alias("delivered"),
        F.avg(deliver / DAY_SECONDS).alias("avg_delivery_days"),
        F.avg(F.when(deliver.isNotNull(), (deliver <= 1_209_600).cast("double"))).alias("on_time_share"),
    )


def item_margin(spark: SparkSession, root: str) -> DataFrame:
    """Each item's average US-dollar selling price against its latest unit cost."""
    lines = _lines(spark, root, "CurrencyCode", "Price", "ItemId").where(
        (currency() == "USD") & (F.col("Qty") > 0) & read_number("Price").isNotNull()
    )
    sales = lines.groupBy("ItemId").agg(
        F.sum("Qty").alias("units"), F.sum(amount()).alias("_value")
    ).select("ItemId", "units", (F.col("_value") / F.col("units")).alias("avg_price"))
    items = latest_version(
        Exports(spark, root).purch_items, "ItemId", [read_number("Price").asc_nulls_last()], ["Price"]
    ).select(F.col("ItemId").alias("_item"), read_number("Price").alias("unit_cost"))
    joined = sales.join(items, F.col("ItemId") == F.col("_item"), "left")
    return joined.select(
        "ItemId",
        "units",
        "avg_price",
        "unit_cost",
        F.try_divide(F.col("avg_price") - F.col("unit_cost"), F.col("avg_price")).alias("margin"),
    )


def item_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Units bought against units sold per item."""
    sold = (
        _lines(spark, root, "ItemId")
        .where(F.col("ItemId").isNotNull() & F.col("Qty").isNotNull())
        .groupBy(F.col("ItemId").alias("_s_item"))
        .agg(F.sum("Qty").alias("sold"))
    )
    bought = (
        _purchases(spark, root, "Itemkey")
        .where(F.col("Itemkey").isNotNull() & F.col("Qty").isNotNull())
        .groupBy(F.col("Itemkey").alias("_b_item"))
        .agg(F.sum("Qty").alias("bought"))
    )
    joined = bought.join(sold, F.col("_b_item") == F.col("_s_item"), "full")
    b = F.coalesce(F.col("bought"), F.lit(0).cast("bigint"))
    s = F.coalesce(F.col("sold"), F.lit(0).cast("bigint"))
    return joined.select(
        F.coalesce("_b_item", "_s_item").alias("ItemId"), b.alias("bought"), s.alias("sold"), (b - s).alias("net")
    )


def vendor_discount_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Discount due per eligible vendor: its spend times its country discount rate."""
    from tessera.functions import vendor_discount

    vendors = latest_version(
        Exports(spark, root).vend_table, "VendId", [F.trim("Country").asc_nulls_first()], ["Country"]
    ).select(F.col("VendId").alias("_vend"), vendor_discount("Country").alias("rate"))
    spend = _purchases(spark, root, "VendId", "TotalOrder").groupBy("VendId").agg(F.sum(_spend()).alias("spend"))
    joined = spend.join(vendors.where(F.col("rate") > 0), F.col("VendId") == F.col("_vend"))
    return joined.select("VendId", "rate", "spend", (F.col("spend") * F.col("rate")).alias("discount"))


def sales_by_customer_country(spark: SparkSession, root: str) -> DataFrame:
    """Sales per customer country and currency: customers, lines and amount.

    Country comes from each customer's latest landed row (white space
    removed, upper-cased; null when the customer is unknown). Lines are
    summed per customer and currency before the join, so the join moves one
    row per customer, however many lines a walk-in customer holds.
    """
    per_customer = (
        _lines(spark, root, "CustId", "CurrencyCode", "Price")
        .where(F.col("CustId").isNotNull())
        .groupBy("CustId", currency().alias("currency"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("amount"))
    )
    customers = latest_version(
        Exports(spark, root).cust_table, "CustomerId", [], ["Country"]
    ).select(F.col("CustomerId").alias("_cid"), F.upper(trim_white("Country")).alias("country"))
    joined = per_customer.join(customers, F.col("CustId") == F.col("_cid"), "left")
    return joined.groupBy("country", "currency").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lines").alias("lines"), F.sum("amount").alias("amount")
    )


def purchase_price_variance(spark: SparkSession, root: str) -> DataFrame:
    """Per item: units bought, quantity-weighted purchase price, latest unit cost and the variance."""
    lines = _purchases(spark, root, "Itemkey", "PurchasePrice").where(
        F.col("Itemkey").isNotNull() & (F.col("Qty") > 0) & read_number("PurchasePrice").isNotNull()
    )
    bought = lines.groupBy("Itemkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Qty").alias("units"),
        F.sum(F.col("Qty") * read_number("PurchasePrice")).alias("_value"),
    )
    items = latest_version(
        Exports(spark, root).purch_items, "ItemId", [read_number("Price").asc_nulls_last()], ["Price"]
    ).select(F.col("ItemId").alias("_item"), read_number("Price").alias("unit_cost"))
    joined = bought.join(items, F.col("Itemkey") == F.col("_item"), "left")
    avg_price = F.col("_value") / F.col("units")
    return joined.select(
        "Itemkey",
        "lines",
        "units",
        avg_price.alias("avg_purchase_price"),
        "unit_cost",
        (avg_price - F.col("unit_cost")).alias("variance"),
        F.try_divide(avg_price - F.col("unit_cost"), F.col("unit_cost")).alias("variance_share"),
    )
