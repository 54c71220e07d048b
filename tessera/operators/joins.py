"""Joins: size-checked broadcast lookups, point-in-interval and promotion matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Plan nodes that can make a frame larger than its inputs; with none of them
# the optimizer's size estimate (file bytes of the scans) bounds the frame.
_EXPANDING = ("Generate", "Join", "Expand", "Union", "Window", "Sample")

# Estimated bytes below which a non-expanding frame is broadcast without
# counting it (the estimate is of compressed files; Spark's own automatic
# broadcast threshold uses the same estimate at 10 MB).
BROADCAST_ESTIMATE_BYTES = 8 << 20


def estimated_bytes(df: DataFrame) -> int | None:
    """Optimizer size estimate when it bounds the frame, else None."""
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        text = plan.toString()
        if any(node in text for node in _EXPANDING):
            return None
        return int(str(plan.stats().sizeInBytes()))
    except (AttributeError, ValueError):
        return None


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only when its row count is proven small.

    Beyond the bound the frame is returned unhinted, so Spark plans a shuffle
    join (sort-merge, re-planned by adaptive execution, skew splitting on).
    A plain scan whose files are tiny is proven small by its statistics and
    is not counted.
    """
    size = estimated_bytes(df)
    if size is not None and size <= BROADCAST_ESTIMATE_BYTES:
        return F.broadcast(df)
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def day_interval_join(
    points: DataFrame,
    point_col: str,
    intervals: DataFrame,
    lo_col: str,
    hi_col: str,
    max_rows: int,
) -> DataFrame:
    """Left join each point to every interval with ``lo <= point <= hi``, hashed by day.

    Each interval is expanded to the UTC days it touches (interval sides are
    calendars: days per interval are bounded), so the join is an equi-join on
    the day plus an exact residual test on the instants. Spark can then hash
    or broadcast it instead of comparing every point with every interval.
    Interval columns must not share names with point columns.
    """
    expanded = intervals.withColumn(
        "_iday", F.explode(F.sequence(F.to_date(F.col(lo_col)), F.to_date(F.col(hi_col))))
    )
    keyed = points.withColumn("_pday", F.to_date(F.col(point_col)))
    cond = (
        (F.col("_pday") == F.col("_iday"))
        & (F.col(point_col) >= F.col(lo_col))
        & (F.col(point_col) <= F.col(hi_col))
    )
    return keyed.join(bounded_broadcast(expanded, max_rows), cond, "left").drop("_pday", "_iday")
