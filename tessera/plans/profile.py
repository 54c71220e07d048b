"""A profile of every column of the export tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import runtime
from tessera.sources.raw import EXPORT_TABLES, SIDE_TABLES, raw_table

PADDED = r"^[ \t ]|[ \t ]\z"


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, blanks, padded, distinct_values, top_rows.

    Each table is read once. Its rows are turned into one row for each column, and equal
    values are counted before and after one shuffle that all tables share; everything
    else follows from these counts, so a value that fills a column moves once for each
    task. Tables without rows get their columns, with zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    long, columns = [], []
    for name, table in tables.items():
        fields = [
            F.struct(F.lit(k).alias("column"), F.col(f"`{f.name}`").cast("string").alias("value")) for k, f in enumerate(table.schema.fields)
        ]
        long.append(table.select(F.lit(name).alias("table_name"), F.inline(F.array(*fields))))
        columns += [(name, k, f.name, isinstance(f.dataType, T.StringType)) for k, f in enumerate(table.schema.fields)]
    values = reduce(DataFrame.unionByName, long).groupBy("table_name", "column", "value").agg(F.count("*").alias("n"))
    value, n, none = F.col("value"), F.col("n"), F.lit(0)
    blank = F.trim("value") == ""
    counted = values.groupBy("table_name", "column").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(value.isNull(), n)), none).alias("nulls"),
        F.coalesce(F.sum(F.when(blank, n)), none).alias("blanks"),
        F.coalesce(F.sum(F.when(~blank & value.rlike(PADDED), n)), none).alias("padded"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), none).alias("top_rows"),
    )
    names = F.broadcast(spark.createDataFrame(columns, "table_name string, column int, column_name string, is_text boolean"))

    def total(name: str):
        return F.coalesce(name, none).cast("long")

    return names.join(counted, ["table_name", "column"], "left").select(
        "table_name",
        "column_name",
        total("rows").alias("rows"),
        total("nulls").alias("nulls"),
        F.when(F.col("is_text"), total("blanks")).alias("blanks"),
        F.when(F.col("is_text"), total("padded")).alias("padded"),
        total("distinct_values").alias("distinct_values"),
        total("top_rows").alias("top_rows"),
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing, padded and skewed values of every column of every export table."""
    runtime.use_utc(spark)
    return profile_columns({name: raw_table(spark, root, name) for name in (*EXPORT_TABLES, *SIDE_TABLES)})
