"""Silver models: cleansed, keyed dimensions and the two facts.

Every model is a pure ``DataFrame -> DataFrame`` function over Bronze
frames plus a ``Settings`` (local zone, load time), and a ``build_*``
function that writes it. The shared recipe: drop rows without a RecordId,
one ``select`` of per-column rules (trim text, shift times to the local
zone, default a null change time), stamp the load time, hash the RecordId.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import sinks
from tessera.functions import (
    date_key,
    default_ts,
    fiscal_year_label,
    hash_key,
    read_number,
    to_local,
    trim_spaces,
    vat_gross_up,
    vendor_discount,
)
from tessera.operators.joins import bounded_broadcast, day_interval_join
from tessera.operators.keys import assign_identity, max_id
from tessera.operators.promotions import match_promotions, promotion_match_keys
from tessera.settings import Settings
from tessera.sources.calendar import date_spine


def _t(name: str, alias: str | None = None) -> Column:
    return trim_spaces(F.col(name)).alias(alias or name)


def _z(name: str, s: Settings, alias: str | None = None) -> Column:
    return to_local(F.col(name), s.local_zone).alias(alias or name)


def _change(s: Settings) -> list[Column]:
    """The change-column pair: defaulted processing time, shifted landing time."""
    return [
        default_ts("LastProcessedChange_DateTime").alias("LastProcessedChange_DateTime"),
        _z("DataLakeModified_DateTime", s),
    ]


def _stamp(s: Settings) -> Column:
    return s.load_time().alias("UpdatedDateTime")


def _with_record(df: DataFrame) -> DataFrame:
    return df.where(F.col("RecordId").isNotNull())


# --------------------------------------------------------------------------
# Snapshot dimensions


def dim_currency(currency: DataFrame, s: Settings) -> DataFrame:
    return _with_record(currency).select(
        "CurrencyId",
        _t("Code", "CurrencyCode"),
        *_change(s),
        _t("Country"),
        _t("CurrencyName"),
        F.col("RecordId").alias("CurrencyRecordId"),
        _stamp(s),
        hash_key("RecordId").alias("CurrencyHashKey"),
    )


def dim_customer(custtable: DataFrame, s: Settings, zip_from_country: bool = True) -> DataFrame:
    """Customer dimension.

    By default the dimension's ZipCode holds the trimmed Country, the layout
    that readers of dimcusttable expect; ``zip_from_country=False`` takes the
    export's own ZipCode instead.
    """
    zip_col = _t("Country", "ZipCode") if zip_from_country else _t("ZipCode")
    return _with_record(custtable).select(
        "CustomerId",
        *_change(s),
        *[_t(c) for c in ("CustomerName", "Email", "Phone", "Address", "City", "State", "Country")],
        zip_col,
        _t("Region"),
        _z("SignupDate", s),
        F.col("RecordId").alias("CustRecordId"),
        _stamp(s),
        hash_key("RecordId").alias("PartyHashKey"),
    )


def dim_promotion(promotable: DataFrame, s: Settings) -> DataFrame:
    return _with_record(promotable).select(
        "PromotionId",
        *_change(s),
        _t("PromotionName"),
        _t("PromoCode"),
        _t("PromoType"),
        "PromoPercentage",
        _z("ValidFrom", s),
        _z("ValidTo", s),
        "IsActive",
        F.col("RecordId").alias("PromoRecordId"),
        _stamp(s),
        hash_key("RecordId").alias("PartyHashKey"),
    )


def dim_purchase_item(purchitem: DataFrame, s: Settings) -> DataFrame:
    return _with_record(purchitem).select(
        "ItemId",
        _t("Txt", "ProductName"),
        *_change(s),
        _z("ValidFrom", s),
        _z("ValidTo", s),
        F.col("Price").alias("ProductPerUnitCost"),
        F.col("RecordId").alias("PurchItemRecordId"),
        "CategoryID",
        _stamp(s),
        hash_key("RecordId").alias("PurchItemHashKey"),
    )


def dim_purchase_category(purchcategory: DataFrame, s: Settings) -> DataFrame:
    return _with_record(purchcategory).select(
        "CategoryId",
        _t("CategoryName"),
        *_change(s),
        "CategoryGroupId",
        F.col("RecordId").alias("PurchCategoryRecordId"),
        _stamp(s),
        hash_key("RecordId").alias("PurchCategoryHashKey"),
    )


def dim_vendor(venditems: DataFrame, s: Settings) -> DataFrame:
    return _with_record(venditems).select(
        F.col("VendId").alias("VendorId"),
        _t("VendorName"),
        *_change(s),
        *[_t(c) for c in ("Address", "City", "State", "Country", "ZipCode", "Region")],
        _z("ValidFrom", s),
        _z("ValidTo", s),
        "Active",
        F.col("RecordId").alias("VendorRecordId"),
        _t("TaxId"),
        _t("CurrencyCode"),
        _stamp(s),
        hash_key("RecordId").alias("VendorHashKey"),
        vendor_discount("Country").alias("Vendordiscount"),
    )


def dim_cost_center(costcenter: DataFrame, s: Settings) -> DataFrame:
    """VAT rate per cost centre, by the shared recipe (Vat stays text)."""
    return _with_record(costcenter).select(
        "CostCenterNumber",
        *_change(s),
        "Vat",
        F.col("RecordId").alias("CostCenterRecordId"),
        _stamp(s),
        hash_key("RecordId").alias("CostCenterHashKey"),
    )


def dim_party(parties: DataFrame, partyaddress: DataFrame, s: Settings) -> DataFrame:
    """Each party with each of its addresses; k addresses give k rows.

    Both sides grow with the data, so the join is left to Spark (sort-merge
    on the party id, with adaptive skew splitting); no broadcast hint.
    """
    p = parties.alias("p")
    a = partyaddress.alias("a")
    joined = p.join(a, F.col("p.PartyId") == F.col("a.PartyNumber"), "left").where(
        F.col("p.RecordId").isNotNull()
    )
    return joined.select(
        F.col("p.PartyId").alias("PartyId"),
        trim_spaces("p.PartyName").alias("PartyName"),
        default_ts("p.LastProcessedChange_DateTime").alias("LastProcessedChange_DateTime"),
        to_local("p.DataLakeModified_DateTime", s.local_zone).alias("DataLakeModified_DateTime"),
        trim_spaces("p.PartyAddressCode").alias("PartyAddressCode"),
        to_local("p.EstablishedDate", s.local_zone).alias("EstablishedDate"),
        trim_spaces("p.PartyEmailId").alias("PartyEmailId"),
        trim_spaces("p.PartyContactNumber").alias("PartyContactNumber"),
        F.col("p.RecordId").alias("PartyRecordId"),
        trim_spaces("p.TaxId").alias("TaxId"),
        *[trim_spaces(f"a.{c}").alias(c) for c in ("Address", "City", "State", "Country", "Region")],
        to_local("a.ValidFrom", s.local_zone).alias("ValidFrom"),
        default_ts("a.ValidTo").alias("ValidTo"),
        F.col("a.RecordId").alias("PartyAddressRecordId"),
        _stamp(s),
        hash_key("p.RecordId").alias("PartyHashKey"),
    )


def dim_date(spark: SparkSession, fiscalperiod: DataFrame, s: Settings) -> DataFrame:
    """One row per calendar day with the fiscal periods covering it.

    A day in no period keeps null fiscal columns; overlapping or repeated
    periods give several rows. Periods are joined by day (see
    ``day_interval_join``), so the spine is never compared to every period.
    """
    periods = fiscalperiod.where(F.col("RecordId").isNotNull()).drop("RecordId", "injested_timestamp")
    days = date_spine(spark, s.calendar_start, s.calendar_end, "Date")
    joined = day_interval_join(days, "Date", periods, "FiscalStartDate", "FiscalEndDate", s.broadcast_max_rows)
    date_id = date_key("Date")
    return joined.select(
        "Date",
        date_id.alias("DateId"),
        F.year("Date").alias("Year"),
        F.month("Date").alias("Month"),
        F.date_format("Date", "MMM").alias("MonthName"),
        F.dayofmonth("Date").alias("Day"),
        F.date_format("Date", "E").alias("DayName"),
        F.quarter("Date").alias("Quarter"),
        "FiscalPeriodName",
        "FiscalStartDate",
        "FiscalEndDate",
        "FiscalMonth",
        "FiscalYearStart",
        "FiscalYearEnd",
        "FiscalQuarter",
        "FiscalQuarterStart",
        "FiscalQuarterEnd",
        fiscal_year_label("FiscalYear").alias("FiscalYear"),
        _stamp(s),
        hash_key(date_id).alias("DateKey"),
    )


def dim_worker(workertable: DataFrame, dimvertical: DataFrame, s: Settings) -> DataFrame:
    """Workers with the id of their business vertical.

    The lookup is on the raw Vertical against the stored (trimmed) value, so
    space-padded values find no id.
    """
    w = _with_record(workertable).alias("w")
    v = bounded_broadcast(dimvertical.select("VerticalId", "Vertical"), s.broadcast_max_rows).alias("v")
    joined = w.join(v, F.col("w.Vertical") == F.col("v.Vertical"), "left")
    return joined.select(
        F.col("w.WorkerID").alias("WorkerID"),
        default_ts("w.LastProcessedChange_DateTime").alias("LastProcessedChange_DateTime"),
        to_local("w.DataLakeModified_DateTime", s.local_zone).alias("DataLakeModified_DateTime"),
        F.col("w.SupervisorId").alias("SupervisorId"),
        trim_spaces("w.WorkerName").alias("WorkerName"),
        trim_spaces("w.WorkerEmail").alias("WorkerEmail"),
        trim_spaces("w.Phone").alias("Phone"),
        to_local("w.DOJ", s.local_zone).alias("DOJ"),
        to_local("w.DOL", s.local_zone).alias("DOL"),
        F.col("v.VerticalId").alias("VerticalId"),
        F.col("w.Type").alias("Type"),
        F.col("w.PayPerAnnum").alias("PayPerAnnum"),
        F.col("w.Rate").alias("Rate"),
        F.col("w.RecordId").alias("WorkerRecordId"),
        _stamp(s),
        hash_key("w.RecordId").alias("WorkerHashKey"),
    )


# --------------------------------------------------------------------------
# Insert-only lookup dimensions


def vertical_values(workertable: DataFrame) -> DataFrame:
    """Distinct trimmed, non-null verticals of a worker batch."""
    return (
        workertable.select(trim_spaces("Vertical").alias("Vertical"))
        .where(F.col("Vertical").isNotNull())
        .distinct()
    )


def build_dim_vertical(spark: SparkSession, workertable: DataFrame, s: Settings) -> str:
    """Add each new vertical of the batch to dimvertical with a fresh id.

    The table is created if missing; stored rows never change. New values
    are the batch's distinct values minus the stored ones (bag difference),
    numbered in sorted order after the largest stored id.
    """
    name = s.silver("dimvertical")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (VerticalId BIGINT, Vertical STRING) USING {s.table_format}")
    stored = spark.table(name)
    new = vertical_values(workertable).exceptAll(stored.select("Vertical"))
    numbered = assign_identity(new, "VerticalId", ["Vertical"], start_after=max_id(stored, "VerticalId"))
    sinks.sink_insert_select(numbered, name, ["VerticalId", "Vertical"])
    return name


def build_dim_payment_type(spark: SparkSession, salesorderline: DataFrame, s: Settings, keep_existing: bool = False) -> str:
    """Normalise the raw payment texts of sales lines into dimpaymenttypes.

    By default the lookup is dropped and recreated empty, then every distinct
    raw PaymentTypeDesc (untrimmed, case-sensitive, null one member) is
    appended with ids 1..n. With ``keep_existing`` the stored rows and ids
    are kept and only absent values (compared null-safely) are appended.
    """
    name = s.silver("dimpaymenttypes")
    if not keep_existing:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (PaymentTypeId BIGINT, PaymentTypeDesc STRING) USING {s.table_format}"
    )
    stored = spark.table(name)
    values = salesorderline.select("PaymentTypeDesc").distinct()
    new = values.join(
        stored.select(F.col("PaymentTypeDesc").alias("_stored")),
        F.col("PaymentTypeDesc").eqNullSafe(F.col("_stored")),
        "left_anti",
    )
    numbered = assign_identity(new, "PaymentTypeId", ["PaymentTypeDesc"], start_after=max_id(stored, "PaymentTypeId"))
    sinks.sink_append(numbered.select("PaymentTypeId", "PaymentTypeDesc"), name, s.table_format)
    return name


# --------------------------------------------------------------------------
# Facts

SALES_FACT_COLUMNS = [
    "SalesOrderNumber", "SalesOrderLine", "LastProcessedChange_DateTime", "DataLakeModified_DateTime",
    "ItemId", "Qty", "Price", "TotalAmount", "TotalAmountWithDiscount", "VatPercentage", "VatAmount",
    "TotalOrderAmount", "CurrencyId", "BookDate", "BookDateKey", "ShippedDate", "ShippedDateKey",
    "DeliveredDate", "DeliveredKey", "TrackingNumber", "CustId", "PaymentTypeId", "PromotionId",
    "UpdatedDateTime", "SalesOrderLineRecordId",
]


def fact_sales_order_line(
    salesorderline: DataFrame,
    currency: DataFrame,
    promotable: DataFrame,
    dimpaymenttypes: DataFrame,
    s: Settings,
) -> DataFrame:
    """Sales lines with currency, payment type, matched promotion and amounts.

    Every line is kept (no RecordId filter). Currency and payment type are
    exact lookups (untrimmed, case-sensitive); promotions follow
    ``operators.promotions``. Amounts are unrounded doubles:
    TotalAmount = Qty * Price; TotalAmountWithDiscount applies the matched
    promotion's percentage; VatAmount and TotalOrderAmount build on it.
    Date keys use the UTC instants; the output times are shifted.

    The three lookup sides are small, bounded tables and are broadcast after
    a row-count check, so the sales lines are read once and never shuffled.
    """
    cap = s.broadcast_max_rows
    cur = bounded_broadcast(currency.select(F.col("Code").alias("_code"), "CurrencyId"), cap)
    pay = bounded_broadcast(
        dimpaymenttypes.select(F.col("PaymentTypeDesc").alias("_pdesc"), "PaymentTypeId"), cap
    )
    promos = bounded_broadcast(promotion_match_keys(promotable), cap)

    lines = salesorderline.join(cur, F.col("CurrencyCode") == F.col("_code"), "left")
    lines = lines.join(pay, F.col("PaymentTypeDesc") == F.col("_pdesc"), "left")
    lines = match_promotions(lines, promos)

    total = F.col("Qty") * read_number("Price")
    discounted = F.when(F.col("PromotionId").isNull(), total).otherwise(
        total * (F.lit(1.0) - read_number("PromoPercentage"))
    )
    vat = discounted * read_number("VatPercentage")
    return lines.select(
        "SalesOrderNumber",
        "SalesOrderLine",
        *_change(s),
        "ItemId",
        "Qty",
        "Price",
        total.alias("TotalAmount"),
        discounted.alias("TotalAmountWithDiscount"),
        "VatPercentage",
        vat.alias("VatAmount"),
        (discounted + vat).alias("TotalOrderAmount"),
        "CurrencyId",
        _z("BookDate", s),
        date_key("BookDate").alias("BookDateKey"),
        _z("ShippedDate", s),
        date_key("ShippedDate").alias("ShippedDateKey"),
        _z("DeliveredDate", s),
        date_key("DeliveredDate").alias("DeliveredKey"),
        "TrackingNumber",
        "CustId",
        "PaymentTypeId",
        "PromotionId",
        _stamp(s),
        hash_key("RecordId").alias("SalesOrderLineRecordId"),
    )


def fact_purchase_order(
    purchaseorders: DataFrame,
    dimcostcenter: DataFrame,
    dimcurrency: DataFrame,
    s: Settings,
) -> DataFrame:
    """Purchase lines with the cost centre's VAT rate and a VAT-inclusive total.

    Lines without a RecordId are dropped. VatAmount is the centre's rate (as
    text); TotalAmount = round(TotalOrder + TotalOrder * rate, 4), null when
    either is missing or not a number. The dimensions are small and broadcast
    after a row-count check.
    """
    cap = s.broadcast_max_rows
    cc = bounded_broadcast(dimcostcenter.select(F.col("CostCenterNumber").alias("_cc"), F.col("Vat").alias("_vat")), cap)
    cur = bounded_broadcast(dimcurrency.select(F.col("CurrencyCode").alias("_code"), F.col("CurrencyId").alias("_cid")), cap)
    lines = _with_record(purchaseorders)
    lines = lines.join(cc, F.col("CostCenter") == F.col("_cc"), "left")
    lines = lines.join(cur, F.col("currencycode") == F.col("_code"), "left")
    return lines.select(
        "PoNumber",
        "LineItem",
        F.col("VendId").alias("VendorKey"),
        *_change(s),
        "Qty",
        "PurchasePrice",
        "TotalOrder",
        F.col("CostCenter").alias("CostCenterKey"),
        F.col("_vat").alias("VatAmount"),
        vat_gross_up(read_number("TotalOrder"), read_number("_vat")).alias("TotalAmount"),
        "ExchangeRate",
        "Itemkey",
        F.col("_cid").alias("CurrencyKey"),
        _z("OrderDate", s),
        _z("ShipDate", s),
        _z("DeliveredDate", s),
        date_key("OrderDate").alias("OrderDateKey"),
        date_key("ShipDate").alias("ShipDateKey"),
        date_key("DeliveredDate").alias("DeliveredDateKey"),
        "TrackingNumber",
        F.col("Batchid").alias("BatchId"),
        "CreatedBy",
        F.col("RecordId").alias("PurchaseOrderRecordId"),
        F.col("CategoryId").alias("CategoryKey"),
        _stamp(s),
        hash_key("RecordId").alias("PurchaseOrderHashKey"),
    )
