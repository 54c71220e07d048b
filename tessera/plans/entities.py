"""Entity histories, duplicate clusters, promotion and calendar checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import runtime
from tessera.functions import trim_white
from tessera.operators.components import clusters
from tessera.operators.joins import bounded_broadcast, day_interval_join
from tessera.operators.promotions import count_matches, promotion_candidates, promotion_match_keys, tier_bounds
from tessera.operators.versions import pick_one
from tessera.settings import Settings
from tessera.sources.calendar import date_spine
from tessera.sources.raw import Exports

LANDED = "DataLakeModified_DateTime"


def _exports(spark: SparkSession, root: str) -> Exports:
    runtime.use_utc(spark)
    return Exports(spark, root)


# --------------------------------------------------------------------------
# Type-2 histories


def scd2_history(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per (key, landing time) version with its validity interval.

    Rows without a key or landing time are left out; rows equal in both
    count once (the one kept is the first by the attributes, so only the
    key, the attributes and the landing time are read). valid_to is the next version's landing time (null for the
    latest), so per key the intervals are ordered, contiguous and disjoint.
    """
    kept = df.select(key, *attributes, LANDED).where(F.col(key).isNotNull() & F.col(LANDED).isNotNull())
    versions = pick_one(kept, [key, LANDED], [F.col(c).asc_nulls_first() for c in attributes])
    w = Window.partitionBy(key).orderBy(LANDED)
    nxt = F.lead(LANDED).over(w)
    return versions.select(
        key,
        *attributes,
        F.col(LANDED).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the customer export."""
    cust = _exports(spark, root).cust_table
    return scd2_history(cust, "CustomerId", ["CustomerName", "Address", "Phone", "Country"])


def vendor_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of the vendor export."""
    vend = _exports(spark, root).vend_table
    return scd2_history(vend, "VendId", ["VendorName", "Address", "Country"])


# --------------------------------------------------------------------------
# Duplicate clusters


def party_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Parties linked by a shared e-mail or tax id, transitively."""
    parties = _exports(spark, root).parties
    links = parties.select(
        "PartyId", F.concat(F.lit("e:"), F.lower(trim_white("PartyEmailId"))).alias("token")
    ).unionByName(parties.select("PartyId", F.concat(F.lit("t:"), trim_white("TaxId")).alias("token")))
    links = links.where(~F.col("token").isin("e:", "t:"))
    return clusters(links, "PartyId", "token")


def customer_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customers linked by e-mail, or by name plus zip code, transitively."""
    cust = _exports(spark, root).cust_table
    name = F.lower(trim_white("CustomerName"))
    zip_code = trim_white("ZipCode")
    email = F.concat(F.lit("e:"), F.lower(trim_white("Email")))
    namezip = F.when((name != "") & (zip_code != ""), F.concat(F.lit("n:"), name, F.lit("\u0001"), zip_code))
    links = cust.select("CustomerId", email.alias("token")).unionByName(
        cust.select("CustomerId", namezip.alias("token"))
    )
    links = links.where(F.col("token").isNotNull() & (F.col("token") != "e:"))
    return clusters(links, "CustomerId", "token")


# --------------------------------------------------------------------------
# Promotions and calendar


def promotion_tier_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Volume-tier bounds of each promotion by its exact name."""
    promos = _exports(spark, root).promotions
    start, end = tier_bounds(F.col("PromotionName"))
    return promos.select(
        "PromotionId", start.alias("VolumeStart"), end.alias("VolumeEnd"), "ValidFrom", "ValidTo", "PromoPercentage"
    )


def promotion_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of promotions whose validity periods share an instant (null end = open).

    Periods meet in the years they touch, and a pair counts in the year its overlap starts.
    No overlap starts after the latest start of all, so open periods are followed no further.
    """
    # A period that ends before it starts holds no instant.
    promos = _exports(spark, root).promotions.select("PromotionId", "ValidFrom", "ValidTo").where("ValidTo IS NULL OR ValidTo >= ValidFrom")
    last = promos.select(F.max(F.year("ValidFrom"))).scalar()
    years = F.explode(F.sequence(F.year("ValidFrom"), F.least(F.year("ValidTo"), last))).alias("year")
    a, b = (
        promos.select(years, F.col("PromotionId").alias(f"promotion_{side}"), F.col("ValidFrom").alias(f"from_{side}"), F.col("ValidTo").alias(f"to_{side}"))
        for side in "ab"
    )
    start, end = F.greatest("from_a", "from_b"), F.least("to_a", "to_b")
    met = a.join(b, "year").where((F.col("promotion_a") < F.col("promotion_b")) & (F.year(start) == F.col("year")) & (end.isNull() | (start <= end)))
    return met.select("promotion_a", "promotion_b", start.alias("overlap_start"), end.alias("overlap_end"))


def january_promotion_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines the fact's promotion rule matches to two or more promotions.

    Matches are counted per line against the candidate promotions of its
    match key (one small broadcast row per key), so lines are never fanned
    out; only lines with two or more matches are grouped by RecordId.
    """
    ex = _exports(spark, root)
    lines = ex.sales_order_lines.select("RecordId", "BookDate", "Qty").where(F.col("RecordId").isNotNull())
    candidates = bounded_broadcast(promotion_candidates(promotion_match_keys(ex.promotions)), 200_000)
    multi = count_matches(lines, candidates).where(F.col("matches") >= 2)
    best = multi.groupBy("RecordId").agg(F.max(F.struct("matches", "BookDate")).alias("_m"))
    return best.select("RecordId", F.col("_m.BookDate").alias("BookDate"), F.col("_m.matches").alias("matches"))


def calendar_fiscal_coverage(spark: SparkSession, root: str, settings: Settings | None = None) -> DataFrame:
    """Calendar days covered by no fiscal period or by several."""
    s = settings or Settings()
    ex = _exports(spark, root)
    periods = ex.fiscal_periods.where(F.col("RecordId").isNotNull()).select(
        F.col("FiscalStartDate").alias("_from"), F.col("FiscalEndDate").alias("_to"), F.lit(1).alias("_hit")
    )
    days = date_spine(spark, s.calendar_start, s.calendar_end, "Date")
    joined = day_interval_join(days, "Date", periods, "_from", "_to", s.broadcast_max_rows)
    counts = joined.groupBy("Date").agg(F.count("_hit").alias("period_rows"))
    return counts.where(F.col("period_rows") != 1)
