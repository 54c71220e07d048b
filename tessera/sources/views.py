"""Session views, so SQL and DataFrame code can build on the same named inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.raw import EXPORT_TABLES, raw_table


def temp_view(name: str, df: DataFrame) -> DataFrame:
    """Name ``df`` for ``spark.sql``; returns the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_exports(spark: SparkSession, root: str) -> list[str]:
    """Register every export table under ``root`` as a session view of its own name."""
    for name in EXPORT_TABLES:
        temp_view(name, raw_table(spark, root, name))
    return list(EXPORT_TABLES)
