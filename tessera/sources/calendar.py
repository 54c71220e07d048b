"""The day spine behind the calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: date, end: date, column: str = "Date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as midnight UTC timestamps.

    The days are generated on the executors from a range of day offsets, so
    the spine is partitioned like any other table.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(None).cast("timestamp").alias(column)).limit(0)
    start_lit = F.lit(start.isoformat()).cast("date")
    return spark.range(days).select(
        F.date_add(start_lit, F.col("id").cast("int")).cast("timestamp").alias(column)
    )
