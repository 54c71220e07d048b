"""The raw export tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Export tables of the commerce warehouse, named as the export names them.
EXPORT_TABLES = (
    "sales_order_lines",
    "purchase_orders",
    "cust_table",
    "purch_items",
    "vend_table",
    "parties",
    "party_addresses",
    "workers",
    "promotions",
    "currencies",
    "cost_centers",
    "fiscal_periods",
)

# Exports that the models do not read.
SIDE_TABLES = ("purch_categories", "purch_contracts", "payment_types", "delivery_quotes")


def raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read export table ``name`` stored under ``root`` as ``<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Exports:
    """Lazy access to the export tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in EXPORT_TABLES or name in SIDE_TABLES:
            return raw_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return raw_table(self.spark, self.root, name)
