"""Edge cases of the column rules and models, on small rows built here (all made up)."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tessera import Settings, runtime
from tessera.functions import date_key, hash_key, read_number, to_local, trim_spaces, vendor_discount
from tessera.operators.keys import assign_identity
from tessera.plans import silver
from tessera.sources.calendar import date_spine

RUN_TS = datetime(2024, 5, 1, 12, 0, 0)
CHANGE = "LastProcessedChange_DateTime timestamp, DataLakeModified_DateTime timestamp, RecordId long"


@pytest.fixture(scope="module")
def s(spark):
    runtime.use_utc(spark)
    return Settings.fresh(spark, "t_edge", run_ts=RUN_TS)


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    assert one(spark, trim_spaces, " a ", "string") == "a"
    assert one(spark, trim_spaces, "  ", "string") == ""
    assert one(spark, trim_spaces, "\ta\t", "string") == "\ta\t"
    assert one(spark, trim_spaces, " a", "string") == " a"


@pytest.mark.parametrize(
    "utc,local",
    [
        (datetime(2024, 1, 15, 3, 0), datetime(2024, 1, 14, 21, 0)),
        (datetime(2024, 7, 15, 3, 0), datetime(2024, 7, 14, 22, 0)),
        (datetime(2024, 11, 3, 6, 30), datetime(2024, 11, 3, 1, 30)),
        (datetime(2024, 11, 3, 7, 30), datetime(2024, 11, 3, 1, 30)),
    ],
)
def test_central_time_shift(spark, utc, local):
    runtime.use_utc(spark)
    assert one(spark, lambda c: to_local(c, "America/Chicago"), utc, "timestamp") == local


@pytest.mark.parametrize(
    "value,dtype,expected",
    [
        (1, "long", -7001672635703045582),
        (20180101, "long", 7965668502866512970),
        (-7, "long", -1663473129717591079),
        (1, "int", -6698625589789238999),
        (20180101, "int", -1882448227088105934),
        (None, "long", 42),
    ],
)
def test_hash_keys(spark, value, dtype, expected):
    assert one(spark, hash_key, value, dtype) == expected


def test_numbers_read_from_text(spark):
    got = [one(spark, read_number, v, "string") for v in ["12.5", "12.50", " 12.50", "N/A", "1,234.00", None, "TBD", "-3"]]
    assert got == [12.5, 12.5, 12.5, None, None, None, None, -3.0]


def test_default_calendar(spark):
    days = date_spine(spark, date(2018, 1, 1), date(2026, 12, 31))
    assert days.count() == 3287
    first = days.orderBy("Date").select(F.date_format("Date", "MMM"), F.date_format("Date", "E"), date_key("Date")).first()
    assert tuple(first) == ("Jan", "Mon", 20180101)


def test_vendor_discount(spark):
    df = spark.createDataFrame([(" US ",), ("UK",), ("us",), (None,)], "c string")
    assert [r[0] for r in df.select(vendor_discount("c")).collect()] == [0.01, 0.006, 0.0, 0.0]


SALES_SCHEMA = (
    "SalesOrderNumber string, SalesOrderLine long, ItemId long, Qty long, Price string, VatPercentage string, "
    "CurrencyCode string, BookDate timestamp, ShippedDate timestamp, DeliveredDate timestamp, TrackingNumber string, "
    "CustId long, PaymentTypeDesc string, " + CHANGE
)
PROMO_SCHEMA = (
    "PromotionId long, PromotionName string, PromoCode string, PromoType string, PromoPercentage string, "
    "ValidFrom timestamp, ValidTo timestamp, IsActive long, " + CHANGE
)


def sales_line(n, qty, book, price="10", vat="0.1", pay="Card", record=None):
    return (f"SO-{n}", 1, 1, qty, price, vat, "USD", book, None, None, None, 1, pay, None, None, record if record is not None else n)


def promo(pid, name, pct, frm, to):
    return (pid, name, None, None, pct, frm, to, 1, None, None, pid)


@pytest.fixture(scope="module")
def fact(spark, s):
    march = datetime(2024, 3, 10, 12, 0)
    lines = [
        sales_line(1, 10, march), sales_line(2, 11, march), sales_line(3, 20, march), sales_line(4, 21, march),
        sales_line(5, 40, march), sales_line(6, 41, march), sales_line(7, 60, march), sales_line(8, 61, march),
        sales_line(9, 10_000_000, march),
        sales_line(10, 1, datetime(2024, 1, 10, 12, 0)),     # two January promotions valid
        sales_line(11, 15, datetime(2023, 1, 10, 12, 0)),    # January, none valid
        sales_line(12, 15, None),                            # null booking date: tier rule
        sales_line(13, 20, datetime(2024, 2, 1, 3, 0), price="10", vat="0.1"),  # UTC February, Central January
        sales_line(14, 15, march, pay=None, record=None),
    ]
    lines[-1] = lines[-1][:-1] + (None,)
    promos = [
        promo(1, "Volume Discount 11 to 20", "0.25", datetime(2000, 1, 1), datetime(2030, 1, 1)),
        promo(2, "Volume Discount 21 to 40", "0.10", datetime(2000, 1, 1), datetime(2030, 1, 1)),
        promo(3, "Volume Discount 41 to 60", "0.10", datetime(2000, 1, 1), datetime(2030, 1, 1)),
        promo(4, "Volume Discount > 60", None, datetime(2000, 1, 1), datetime(2030, 1, 1)),
        promo(5, "Volume Discount 11 to 20 ", "0.50", datetime(2000, 1, 1), datetime(2030, 1, 1)),
        promo(6, "New Year", "0.05", datetime(2024, 1, 1), datetime(2024, 1, 31, 23, 59, 59)),
    ]
    sol = spark.createDataFrame(lines, SALES_SCHEMA)
    pro = spark.createDataFrame(promos, PROMO_SCHEMA)
    cur = spark.createDataFrame([(1, "USD", "US", "Dollar", None, None, 1)], "CurrencyId long, Code string, Country string, CurrencyName string, " + CHANGE)
    pay = spark.table(silver.build_dim_payment_type(spark, sol, s))
    return silver.fact_sales_order_line(sol, cur, pro, pay, s).cache()


def promotions_of(fact, order):
    rows = fact.where(F.col("SalesOrderNumber") == f"SO-{order}").collect()
    return sorted((r["PromotionId"] for r in rows), key=lambda x: (x is None, x))


def test_tier_bounds(fact):
    got = [promotions_of(fact, n) for n in range(1, 10)]
    assert got == [[None], [1], [1], [2], [2], [3], [3], [4], [None]]


def test_january_matches_every_valid_promotion(fact):
    assert promotions_of(fact, 10) == [1, 2, 3, 4, 5, 6]
    assert promotions_of(fact, 11) == [1, 2, 3, 4, 5]


def test_january_without_valid_promotion_keeps_line(spark, s):
    lines = spark.createDataFrame([sales_line(1, 15, datetime(2023, 1, 10))], SALES_SCHEMA)
    pro = spark.createDataFrame([promo(6, "New Year", "0.05", datetime(2024, 1, 1), datetime(2024, 1, 31))], PROMO_SCHEMA)
    cur = spark.createDataFrame([], "CurrencyId long, Code string, Country string, CurrencyName string, " + CHANGE)
    pay = spark.createDataFrame([], "PaymentTypeId long, PaymentTypeDesc string")
    rows = silver.fact_sales_order_line(lines, cur, pro, pay, s).collect()
    assert [(r["PromotionId"], r["TotalAmountWithDiscount"]) for r in rows] == [(None, 150.0)]


def test_null_booking_date_uses_tiers(fact):
    rows = fact.where(F.col("SalesOrderNumber") == "SO-12").collect()
    assert [(r["PromotionId"], r["BookDateKey"]) for r in rows] == [(1, None)]


def test_month_boundary_uses_utc(fact):
    r = fact.where(F.col("SalesOrderNumber") == "SO-13").collect()
    assert [(x["PromotionId"], x["BookDateKey"], x["BookDate"]) for x in r] == [(1, 20240201, datetime(2024, 1, 31, 21, 0))]


def test_sales_measures(fact):
    r = fact.where(F.col("SalesOrderNumber") == "SO-13").first()
    assert (r["TotalAmount"], r["TotalAmountWithDiscount"], r["VatAmount"], r["TotalOrderAmount"]) == (200.0, 150.0, 15.0, 165.0)


def test_null_percentage_gives_null_amounts(fact):
    r = fact.where(F.col("SalesOrderNumber") == "SO-8").first()
    assert r["TotalAmount"] == 610.0
    assert (r["TotalAmountWithDiscount"], r["VatAmount"], r["TotalOrderAmount"]) == (None, None, None)


def test_null_record_id_kept_with_hash_42(fact):
    r = fact.where(F.col("SalesOrderNumber") == "SO-14").first()
    assert r["SalesOrderLineRecordId"] == 42 and r["PaymentTypeId"] is None


def test_null_payment_type_is_one_member(spark, s):
    lines = spark.createDataFrame([sales_line(1, 1, None, pay=None), sales_line(2, 1, None, pay=None), sales_line(3, 1, None, pay="Card")], SALES_SCHEMA)
    for _ in range(2):
        rows = spark.table(silver.build_dim_payment_type(spark, lines, s, keep_existing=True)).collect()
    assert sorted((r[1] or "") for r in rows) == ["", "Card"]


def test_purchase_vat(spark, s):
    lines = spark.createDataFrame(
        [("PO", 1, 1, 1, "100", "100", 10, "usd", None, 1, None, None, None, None, None, None, 1, None, None, 1),
         ("PO", 2, 1, 1, "100", "100", 99, "usd", None, 1, None, None, None, None, None, None, 1, None, None, 2),
         ("PO", 3, 1, 1, "100", "100", 10, "usd", None, 1, None, None, None, None, None, None, 1, None, None, None)],
        "PoNumber string, LineItem long, VendId long, Qty long, PurchasePrice string, TotalOrder string, CostCenter long, "
        "currencycode string, ExchangeRate string, Itemkey long, OrderDate timestamp, ShipDate timestamp, "
        "DeliveredDate timestamp, TrackingNumber string, Batchid string, CreatedBy string, CategoryId long, " + CHANGE,
    )
    cc = spark.createDataFrame([(10, "0.2", None, None, 5)], "CostCenterNumber long, Vat string, " + CHANGE)
    cur = spark.createDataFrame([], "CurrencyId long, Code string, Country string, CurrencyName string, " + CHANGE)
    fact = silver.fact_purchase_order(lines, silver.dim_cost_center(cc, s), silver.dim_currency(cur, s), s)
    got = sorted((r["LineItem"], r["VatAmount"], r["TotalAmount"]) for r in fact.collect())
    assert got == [(1, "0.2", 120.0), (2, None, None)]


def test_party_fan_out_and_missing_address(spark, s):
    parties = spark.createDataFrame(
        [(1, "A", None, None, None, None, None, None, None, 11), (2, "B", None, None, None, None, None, None, None, 12)],
        "PartyId long, PartyName string, PartyAddressCode string, EstablishedDate timestamp, PartyEmailId string, "
        "PartyContactNumber string, TaxId string, " + CHANGE,
    )
    addresses = spark.createDataFrame(
        [(2, "x", None, None, None, None, None, datetime(2030, 1, 1), 21), (2, "y", None, None, None, None, None, None, 22)],
        "PartyNumber long, Address string, City string, State string, Country string, Region string, "
        "ValidFrom timestamp, ValidTo timestamp, RecordId long",
    )
    rows = silver.dim_party(parties, addresses, s).collect()
    one_ = [r for r in rows if r["PartyId"] == 1]
    two = [r for r in rows if r["PartyId"] == 2]
    assert len(one_) == 1 and one_[0]["ValidTo"] == datetime(1900, 1, 1) and one_[0]["Address"] is None
    assert len(two) == 2 and len({r["PartyHashKey"] for r in two}) == 1


def test_fiscal_ranges(spark, s):
    periods = spark.createDataFrame(
        [("P1", datetime(2018, 1, 1), datetime(2018, 1, 10), 1, None, None, 1, None, None, 2018, 1),
         ("P2", datetime(2018, 1, 10), datetime(2018, 1, 20), 2, None, None, 1, None, None, 2018, 2),
         ("P3", datetime(2018, 1, 25), datetime(2018, 1, 31), 3, None, None, 1, None, None, 2018, None)],
        "FiscalPeriodName string, FiscalStartDate timestamp, FiscalEndDate timestamp, FiscalMonth long, "
        "FiscalYearStart timestamp, FiscalYearEnd timestamp, FiscalQuarter long, FiscalQuarterStart timestamp, "
        "FiscalQuarterEnd timestamp, FiscalYear long, RecordId long",
    )
    cal = silver.dim_date(spark, periods, s.with_(calendar_end=date(2018, 1, 31)))
    per_day = {r[0].day: r[1] for r in cal.groupBy("Date").agg(F.collect_list("FiscalPeriodName")).collect()}
    assert sorted(per_day[1]) == ["P1"] and sorted(per_day[10]) == ["P1", "P2"]
    assert per_day[22] == [] and per_day[31] == []
    assert cal.where("FiscalYear = 'FY2018'").count() == 21


def test_padded_vertical_gets_no_id(spark, s):
    workers = spark.createDataFrame(
        [(1, None, "w", None, None, None, None, " Sales ", "Employee", None, None, None, None, 1),
         (2, None, "w", None, None, None, None, "Sales", "Employee", None, None, None, None, 2)],
        "WorkerID long, SupervisorId long, WorkerName string, WorkerEmail string, Phone string, DOJ timestamp, "
        "DOL timestamp, Vertical string, Type string, PayPerAnnum string, Rate string, " + CHANGE,
    )
    local = s.with_(silver_db=s.silver_db)
    spark.sql(f"DROP TABLE IF EXISTS {local.silver('dimvertical')}")
    verticals = spark.table(silver.build_dim_vertical(spark, workers, local))
    assert [tuple(r) for r in verticals.collect()] == [(1, "Sales")]
    ids = {r["WorkerID"]: r["VerticalId"] for r in silver.dim_worker(workers, verticals, s).collect()}
    assert ids == {1: None, 2: 1}


def test_identity_keeps_stored_ids(spark):
    first = assign_identity(spark.createDataFrame([("B",), ("C",)], "v string"), "id", ["v"])
    assert sorted(tuple(r) for r in first.collect()) == [("B", 1), ("C", 2)]
    new = spark.createDataFrame([("A",), ("B",)], "v string").join(first.select("v"), "v", "left_anti")
    assert [tuple(r) for r in assign_identity(new, "id", ["v"], start_after=2).collect()] == [("A", 3)]


def test_identity_numbers_many_rows_densely(spark):
    values = spark.range(0, 5000, 1, 7).select(F.format_string("%05d", F.col("id") * 7 % 5000).alias("v"))
    rows = assign_identity(values, "id", ["v"], start_after=10, single_task_rows=100).collect()
    assert sorted(r["id"] for r in rows) == list(range(11, 5011))
    assert [r["v"] for r in sorted(rows, key=lambda r: r["id"])] == sorted(r["v"] for r in rows)


def test_match_counts_equal_fact_fan_out(spark, fact):
    from tessera.operators.promotions import count_matches, promotion_candidates, promotion_match_keys

    march = datetime(2024, 3, 10, 12, 0)
    lines = spark.createDataFrame(
        [sales_line(1, 15, march), sales_line(2, 1, datetime(2024, 1, 10, 12, 0)), sales_line(3, 5, march),
         sales_line(4, 15, None), sales_line(5, 70, datetime(2024, 1, 31, 23, 59, 59))],
        SALES_SCHEMA,
    )
    promos = spark.createDataFrame(
        [promo(1, "Volume Discount 11 to 20", "0.25", datetime(2000, 1, 1), datetime(2030, 1, 1)),
         promo(6, "New Year", "0.05", datetime(2024, 1, 1), datetime(2024, 1, 31, 23, 59, 59)),
         promo(7, "Open", "0.05", datetime(2024, 1, 1), None)],
        PROMO_SCHEMA,
    )
    keyed = promotion_match_keys(promos)
    counted = {r["SalesOrderNumber"]: r["matches"] for r in count_matches(lines, promotion_candidates(keyed)).collect()}
    assert counted == {"SO-1": 1, "SO-2": 2, "SO-3": 0, "SO-4": 1, "SO-5": 2}
