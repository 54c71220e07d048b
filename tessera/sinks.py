"""Table writers: create, overwrite, append, insert-select and schema merge.

Tables live in the session catalog in the configured format (Parquet by
default). Parquet overwrites are not atomic: one writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaConflictError(ValueError):
    """A column's stored type differs from the type being written."""


class RowCounts:
    """Rows of the tables that a run writes, counted on their way to storage instead of read back."""

    def __init__(self) -> None:
        self._seen: dict[str, Observation] = {}

    def watch(self, df: DataFrame, name: str) -> DataFrame:
        """``df``, whose rows count as those of table ``name`` once they are written."""
        self._seen[name] = Observation()
        return df.observe(self._seen[name], F.count(F.lit(1)).alias("rows"))

    def rows(self, spark: SparkSession, name: str) -> int:
        """Rows of a written table; one that was not watched, as it keeps older rows, is counted in storage."""
        return self._seen[name].get["rows"] if name in self._seen else spark.table(name).count()


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def sink_create(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Create ``name`` from ``df``; fails with TABLE_OR_VIEW_ALREADY_EXISTS if present."""
    df.write.format(fmt).mode("errorifexists").saveAsTable(name)


def sink_overwrite(df: DataFrame, name: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the rows (and schema) of ``name`` with ``df``."""
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def sink_append(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Append rows, matching columns by name."""
    target_cols = df.sparkSession.table(name).columns
    df.select(*target_cols).write.format(fmt).mode("append").saveAsTable(name)


def sink_insert_select(df: DataFrame, name: str, columns: list[str]) -> None:
    """``INSERT INTO name (columns) SELECT columns FROM df``."""
    cols = ", ".join(f"`{c}`" for c in columns)
    df.sparkSession.sql(f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {{src}}", src=df)


def merged_schema_frame(df: DataFrame, stored: T.StructType) -> DataFrame:
    """``df`` projected onto the union of ``stored`` and its own columns.

    Stored columns come first in stored order (null where ``df`` lacks them),
    then the new columns in ``df`` order. Names compare case-insensitively, as
    Spark SQL does. A column whose type differs raises SchemaConflictError.
    """
    incoming = {f.name.lower(): f for f in df.schema.fields}
    projection = []
    for field in stored.fields:
        new = incoming.get(field.name.lower())
        if new is None:
            projection.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif new.dataType != field.dataType:
            raise SchemaConflictError(
                f"column {field.name}: stored {field.dataType.simpleString()}, "
                f"new {new.dataType.simpleString()}"
            )
        else:
            projection.append(F.col(f"`{new.name}`").alias(field.name))
    stored_names = {f.name.lower() for f in stored.fields}
    projection += [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in stored_names]
    return df.select(*projection)


def sink_merge_schema(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace the rows of ``name``; its schema becomes the union of old and new.

    Only the stored schema is read, never the stored rows, so the write does
    not read the table it replaces. A type conflict fails before anything is
    written, leaving the table unchanged.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        df = merged_schema_frame(df, spark.table(name).schema)
    sink_overwrite(df, name, fmt)


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Rows clustered by ``column`` for a partitioned write.

    Adaptive execution splits large values over several tasks and joins small ones, so
    neither the number of values nor one hot value limits the write.
    """
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE(`{column}`) */ * FROM {{rows}}", rows=df)
