"""Reference SQL (DuckDB) for histories, promotion and calendar checks."""

from tessera.plans.silver_sql import utc


def _scd2(table: str, key: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    return f"""
WITH v AS (SELECT * EXCLUDE (_rn) FROM (
             SELECT {key}, {cols}, DataLakeModified_DateTime,
                    row_number() OVER (PARTITION BY {key}, DataLakeModified_DateTime ORDER BY {order}) AS _rn
             FROM {table} WHERE {key} IS NOT NULL AND DataLakeModified_DateTime IS NOT NULL) WHERE _rn = 1)
SELECT {key}, {cols}, {utc('DataLakeModified_DateTime')} AS valid_from,
       {utc(f'lead(DataLakeModified_DateTime) OVER (PARTITION BY {key} ORDER BY DataLakeModified_DateTime)')} AS valid_to,
       lead(DataLakeModified_DateTime) OVER (PARTITION BY {key} ORDER BY DataLakeModified_DateTime) IS NULL AS is_current
FROM v
"""


CUSTOMER_HISTORY_SCD2_SQL = _scd2("cust_table", "CustomerId", ["CustomerName", "Address", "Phone", "Country"])
VENDOR_HISTORY_SCD2_SQL = _scd2("vend_table", "VendId", ["VendorName", "Address", "Country"])

TIER_CASE = """
CASE PromotionName WHEN 'Volume Discount 11 to 20' THEN {a} WHEN 'Volume Discount 21 to 40' THEN {b}
     WHEN 'Volume Discount 41 to 60' THEN {c} WHEN 'Volume Discount > 60' THEN {d} END"""

PROMOTION_TIER_LOOKUP_SQL = f"""
SELECT PromotionId, CAST({TIER_CASE.format(a=11, b=21, c=41, d=61)} AS INTEGER) AS VolumeStart,
       CAST({TIER_CASE.format(a=20, b=40, c=60, d=9999999)} AS INTEGER) AS VolumeEnd,
       {utc('ValidFrom')} AS ValidFrom, {utc('ValidTo')} AS ValidTo, PromoPercentage
FROM promotions
"""

PROMOTION_OVERLAPS_SQL = f"""
SELECT a.PromotionId AS promotion_a, b.PromotionId AS promotion_b,
       {utc('greatest(a.ValidFrom, b.ValidFrom)')} AS overlap_start,
       {utc('CASE WHEN a.ValidTo IS NULL THEN b.ValidTo WHEN b.ValidTo IS NULL THEN a.ValidTo ELSE least(a.ValidTo, b.ValidTo) END')} AS overlap_end
FROM promotions a JOIN promotions b ON a.PromotionId < b.PromotionId
WHERE (a.ValidTo IS NULL OR a.ValidTo >= b.ValidFrom) AND (b.ValidTo IS NULL OR b.ValidTo >= a.ValidFrom)
"""

JANUARY_PROMOTION_FANOUT_SQL = f"""
WITH p AS (SELECT PromotionId, ValidFrom, ValidTo,
                  {TIER_CASE.format(a=11, b=21, c=41, d=61)} AS vs, {TIER_CASE.format(a=20, b=40, c=60, d=9999999)} AS ve
           FROM promotions),
l AS (SELECT row_number() OVER () AS rid, RecordId, BookDate, Qty FROM sales_order_lines),
m AS (SELECT l.rid, l.RecordId, l.BookDate, count(p.PromotionId) AS matches FROM l LEFT JOIN p
      ON CASE WHEN month({utc('l.BookDate')}) = 1 THEN l.BookDate >= p.ValidFrom AND l.BookDate <= p.ValidTo
              ELSE l.Qty >= p.vs AND l.Qty <= p.ve END
      GROUP BY l.rid, l.RecordId, l.BookDate)
SELECT RecordId, {utc('arg_max(BookDate, matches)')} AS BookDate, max(matches) AS matches
FROM m WHERE matches >= 2 AND RecordId IS NOT NULL GROUP BY RecordId
"""

CALENDAR_FISCAL_COVERAGE_SQL = f"""
WITH d AS (SELECT CAST(range AS TIMESTAMP) AS Date FROM range(TIMESTAMP '2018-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY)),
p AS (SELECT {utc('FiscalStartDate')} AS s, {utc('FiscalEndDate')} AS e FROM fiscal_periods WHERE RecordId IS NOT NULL),
c AS (SELECT d.Date, count(p.s) AS period_rows FROM d LEFT JOIN p ON d.Date >= p.s AND d.Date <= p.e GROUP BY d.Date)
SELECT Date, period_rows FROM c WHERE period_rows <> 1
"""
