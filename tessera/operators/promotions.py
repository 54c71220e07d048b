"""Promotion matching for the sales fact.

A sales line booked in January (UTC) matches every promotion valid at its
booking instant, volume tiers included and whatever its quantity. Any other
line, a null booking date included, matches the volume-tier promotions whose
quantity range holds its quantity. Lines can therefore match several
promotions and fan out.

Instead of a nested-loop theta join, both rules become one equi-join on a
match key: a January line's key is its UTC year, as yyyy0101, and is matched by
promotions expanded to the years they touch (with the exact instant test kept
as a residual condition); any other line's key is its tier number,
matched by the tier promotions. The join can then be hashed or broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Volume-tier promotions: exact, untrimmed, case-sensitive promotion name,
# first and last quantity of the tier.
VOLUME_TIERS = [
    ("Volume Discount 11 to 20", 11, 20),
    ("Volume Discount 21 to 40", 21, 40),
    ("Volume Discount 41 to 60", 41, 60),
    ("Volume Discount > 60", 61, 9999999),
]

_TIER_KIND = "tier"
_YEAR_KIND = "year"


def tier_bounds(name: Column) -> tuple[Column, Column]:
    """VolumeStart and VolumeEnd (ints) for an exact tier name, else nulls."""
    start = end = None
    for tier_name, lo, hi in VOLUME_TIERS:
        start = (F.when if start is None else start.when)(name == tier_name, F.lit(lo))
        end = (F.when if end is None else end.when)(name == tier_name, F.lit(hi))
    return start.cast("int"), end.cast("int")


def _tier_number_of_name(name: Column) -> Column:
    expr = None
    for i, (tier_name, _, _) in enumerate(VOLUME_TIERS, start=1):
        expr = (F.when if expr is None else expr.when)(name == tier_name, F.lit(i))
    return expr.cast("long")


def _tier_number_of_qty(qty: Column) -> Column:
    expr = None
    for i, (_, lo, hi) in enumerate(VOLUME_TIERS, start=1):
        expr = (F.when if expr is None else expr.when)((qty >= lo) & (qty <= hi), F.lit(i))
    return expr.cast("long")


def is_january(book_date: Column) -> Column:
    return F.coalesce(F.month(book_date) == 1, F.lit(False))


def _year_key(year: Column) -> Column:
    return (year * 10000 + 101).cast("long")


def line_match_key(book_date: Column, qty: Column) -> Column:
    """Match key of a sales line: yyyy0101 in January, else its tier number."""
    return F.when(is_january(book_date), _year_key(F.year(book_date))).otherwise(_tier_number_of_qty(qty))


def promotion_match_keys(promotions: DataFrame) -> DataFrame:
    """Promotions keyed for the line match: tier rows and year rows.

    Output columns: _mkey, _mkind, _pfrom, _pto, PromotionId, PromoPercentage.
    There is one year row per promotion and touched year, so that promotions
    without a real end stay few enough to broadcast.
    """
    p = promotions.select(
        "PromotionId",
        "PromoPercentage",
        F.col("PromotionName").alias("_pname"),
        F.col("ValidFrom").alias("_pfrom"),
        F.col("ValidTo").alias("_pto"),
    )
    tiers = p.select(
        _tier_number_of_name(F.col("_pname")).alias("_mkey"),
        F.lit(_TIER_KIND).alias("_mkind"),
        "_pfrom",
        "_pto",
        "PromotionId",
        "PromoPercentage",
    ).where(F.col("_mkey").isNotNull())
    first_day, last_day = F.to_date("_pfrom"), F.to_date("_pto")
    years = p.where(first_day <= last_day).select(
        F.explode(F.sequence(F.year(first_day), F.year(last_day))).alias("_year"), "*"
    )
    years = years.select(
        _year_key(F.col("_year")).alias("_mkey"),
        F.lit(_YEAR_KIND).alias("_mkind"),
        "_pfrom",
        "_pto",
        "PromotionId",
        "PromoPercentage",
    )
    return tiers.unionByName(years)


def match_promotions(lines: DataFrame, keyed_promotions: DataFrame, book_date: str = "BookDate") -> DataFrame:
    """Left join lines to the promotions they match (see module doc).

    ``keyed_promotions`` comes from ``promotion_match_keys`` and may already
    carry a broadcast hint. Adds PromotionId and PromoPercentage (null when
    nothing matched); a line matching k promotions gives k rows.
    """
    keyed = lines.withColumn("_lkey", line_match_key(F.col(book_date), F.col("Qty")))
    cond = (F.col("_lkey") == F.col("_mkey")) & (
        (F.col("_mkind") == _TIER_KIND)
        | ((F.col(book_date) >= F.col("_pfrom")) & (F.col(book_date) <= F.col("_pto")))
    )
    return keyed.join(keyed_promotions, cond, "left").drop("_lkey", "_mkey", "_mkind", "_pfrom", "_pto")


def promotion_candidates(keyed_promotions: DataFrame) -> DataFrame:
    """One row per match key with the array of its candidate promotions."""
    return keyed_promotions.groupBy("_mkey").agg(
        F.collect_list(F.struct("_mkind", "_pfrom", "_pto", "PromotionId")).alias("_cands")
    )


def count_matches(lines: DataFrame, candidates: DataFrame, book_date: str = "BookDate") -> DataFrame:
    """Add ``matches``: how many promotions the line matches, without fanning lines out.

    Each line joins the single candidate row of its match key; the instant
    test is applied inside the candidate array, so every line stays one row.
    """
    keyed = lines.withColumn("_lkey", line_match_key(F.col(book_date), F.col("Qty")))
    joined = keyed.join(candidates, F.col("_lkey") == F.col("_mkey"), "left")
    bd = F.col(book_date)
    hit = lambda c: (c["_mkind"] == _TIER_KIND) | ((bd >= c["_pfrom"]) & (bd <= c["_pto"]))
    matches = F.coalesce(F.size(F.filter(F.col("_cands"), hit)), F.lit(0))
    return joined.withColumn("matches", F.greatest(matches, F.lit(0)).cast("long")).drop("_lkey", "_mkey", "_cands")
