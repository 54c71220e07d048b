"""Ordered computations per key that stay balanced when one key is huge.

A plain window partitioned by customer puts all of a customer's rows into
one task; a walk-in customer holding a tenth of all sales would then be
sorted by a single task. These operators split each key's sequence into
day chunks (UTC), work inside each chunk in parallel, and stitch chunks
together through a small per-(key, day) summary whose size is bounded by
the calendar, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def ordered_gaps(df: DataFrame, key: str, t: str, tiebreak: str) -> DataFrame:
    """Per key: n events, span (last - first) and largest gap between consecutive events.

    Output: key, n, span_seconds (double), max_gap_seconds (double, null when n = 1).
    The mean gap is span / (n - 1).
    """
    chunked = df.withColumn("_chunk", F.to_date(F.col(t)))
    inner = Window.partitionBy(key, "_chunk").orderBy(F.col(t), F.col(tiebreak))
    chunked = chunked.withColumn("_gap", (_micros(t) - F.lag(_micros(t)).over(inner)) / 1e6)
    chunks = chunked.groupBy(key, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(t).alias("_first"),
        F.max(t).alias("_last"),
        F.max("_gap").alias("_inner_gap"),
    )
    across = Window.partitionBy(key).orderBy("_chunk")
    chunks = chunks.withColumn(
        "_boundary_gap", (_micros("_first") - F.lag(_micros("_last")).over(across)) / 1e6
    )
    return chunks.groupBy(key).agg(
        F.sum("_n").alias("n"),
        ((F.max(_micros("_last")) - F.min(_micros("_first"))) / 1e6).alias("span_seconds"),
        F.greatest(F.max("_inner_gap"), F.max("_boundary_gap")).alias("max_gap_seconds"),
    )


def running_total(df: DataFrame, key: str, t: str, tiebreak: str, value: Column, out: str) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in (t, tiebreak) order, inclusive."""
    chunked = df.withColumn("_chunk", F.to_date(F.col(t))).withColumn("_v", value)
    inner = (
        Window.partitionBy(key, "_chunk")
        .orderBy(F.col(t), F.col(tiebreak))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    chunked = chunked.withColumn("_inner", F.sum("_v").over(inner))
    totals = chunked.groupBy(key, "_chunk").agg(F.sum("_v").alias("_chunk_total"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(key).alias("_okey"),
        F.col("_chunk").alias("_ochunk"),
        F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset"),
    )
    joined = chunked.join(
        offsets, (F.col(key) == F.col("_okey")) & (F.col("_chunk") == F.col("_ochunk"))
    )
    return joined.withColumn(out, (F.col("_offset") + F.col("_inner")).cast("bigint")).drop(
        "_chunk", "_v", "_inner", "_okey", "_ochunk", "_offset"
    )


def number_within(df: DataFrame, key: str, tiebreak: list[str], out: str, salt_buckets: int = 32) -> DataFrame:
    """Add ``out``: 1..k numbering of each key's k rows, without gaps or repeats.

    Which row gets which number is not specified. Each key's rows are spread
    over ``salt_buckets`` sub-groups by a hash of ``tiebreak``; rows are
    numbered inside each sub-group in parallel and shifted by the sizes of
    the key's earlier sub-groups (one small row per key and sub-group), so a
    key holding a large share of all rows is still numbered by many tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in tiebreak]), F.lit(salt_buckets)))
    inner = Window.partitionBy(key, "_salt").orderBy(*[F.col(c).asc_nulls_first() for c in tiebreak])
    salted = salted.withColumn("_local", F.row_number().over(inner))
    sizes = salted.groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(key).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col(key).alias("_okey"), F.col("_salt").alias("_osalt"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
    )
    joined = salted.join(offsets, F.col(key).eqNullSafe(F.col("_okey")) & (F.col("_salt") == F.col("_osalt")))
    return joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_salt", "_local", "_okey", "_osalt", "_offset"
    )
