"""Keyed upsert into a Parquet table: newest (or preferred) version wins.

Without a transactional table format, replacing a row means rewriting its
file, so a merge only appends: each batch is reduced to one preferred row per
key, and those rows that beat the stored ones are added with the number of
the merge. Of the stored rows a merge reads only the key and the columns that
decide, so it writes in proportion to its batch, not to the table, and each
batch is shuffled and sorted once. Readers take each key's last added row;
``compact`` drops the rows they replaced, if there are any.
Stored rows win ties, so replaying a batch changes nothing and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators.versions import pick_one

BUCKET = "_bucket"
MERGE = "_merge"
ROW = "_row"
KEY_PROPERTY = "tessera.merge.key"
NUMBER_PROPERTY = "tessera.merge.number"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def ensure_target(spark: SparkSession, table: str, schema_df: DataFrame, key: str, fmt: str = "parquet") -> None:
    """Create the bucketed target (empty) if it does not exist, and note its key."""
    if spark.catalog.tableExists(table):
        return
    empty = schema_df.limit(0).withColumn(MERGE, F.lit(0).cast("long")).withColumn(BUCKET, F.lit(0).cast("int"))
    empty.write.format(fmt).partitionBy(BUCKET).saveAsTable(table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{KEY_PROPERTY}' = '{key}')")


def _property(spark: SparkSession, table: str, name: str) -> str | None:
    return {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}.get(name)


def _next_number(spark: SparkSession, table: str) -> int:
    """The number of a new merge, noted before anything is written, so that an interrupted merge's number is not used again."""
    last = _property(spark, table, NUMBER_PROPERTY)
    if last is None:  # no merge yet, or only by versions that did not note it
        last = spark.table(table).agg(F.max(MERGE)).first()[0] or 0
    number = int(last) + 1
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{NUMBER_PROPERTY}' = '{number}')")
    return number


def _one_each(rows: DataFrame, key: str, keys: list[str], order: list[Column]) -> DataFrame:
    """``pick_one`` for rows whose keys seldom repeat: they are dealt out first, so that only the tasks after the shuffle sort."""
    return pick_one(rows.repartition(key), keys, order)


def merge_into(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    key: str,
    prefer: list[Column],
    buckets: int = 64,
    fmt: str = "parquet",
) -> int:
    """Merge ``batch`` into ``table`` by ``key``; per key the first row under ``prefer`` wins.

    Rows with a null key are ignored. Within the batch the same preference
    picks one row per key; against the stored row, the incoming one replaces
    it only when strictly preferred, so a replayed batch writes nothing.
    Returns the number of buckets that got rows.
    """
    ensure_target(spark, table, batch, key, fmt)
    columns = batch.columns
    number = _next_number(spark, table)
    stored = spark.table(table)
    # Only incoming rows carry themselves whole; the others come first in a tie, being null there.
    incoming = batch.where(F.col(key).isNotNull()).withColumn(ROW, F.struct(*columns))
    rows = stored.select(*columns, F.lit(None).cast(incoming.schema[ROW].dataType).alias(ROW)).unionByName(incoming)
    # Sorted by bucket first, as the files are written.
    first = _one_each(rows.withColumn(BUCKET, bucket_of(key, buckets)), key, [BUCKET, key], [*prefer, F.col(ROW).asc_nulls_first()])
    added = first.where(F.col(ROW).isNotNull()).select(f"{ROW}.*", F.lit(number).alias(MERGE), BUCKET)
    written = Observation()
    added.select(*stored.columns).observe(written, F.collect_set(BUCKET).alias("buckets")).write.insertInto(table)
    # A stream's batches have a session of their own; this one must list the new files too.
    spark.catalog.refreshTable(table)
    return len(written.get["buckets"])


def _last_added(spark: SparkSession, table: str) -> DataFrame:
    key = _property(spark, table, KEY_PROPERTY)
    return _one_each(spark.table(table), key, [key], [F.col(MERGE).desc()])


def read_target(spark: SparkSession, table: str) -> DataFrame:
    """The merged table: one row per key, without the merge's own columns."""
    return _last_added(spark, table).drop(MERGE, BUCKET)


def compact(spark: SparkSession, table: str) -> DataFrame:
    """Drop replaced rows from storage; returns the table, which then holds one row per key.

    Costs one pass over the table, so it belongs after many merges, not after each. Where
    no row was replaced, only the keys are read and the files stay as they are.
    """
    if spark.table(table).groupBy(_property(spark, table, KEY_PROPERTY)).count().where("count > 1").isEmpty():
        return spark.table(table).drop(MERGE, BUCKET)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Every bucket keeps a row of each of its keys, so each is replaced, once all are written.
        _last_added(spark, table).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.table(table).drop(MERGE, BUCKET)


def latest_first() -> list[Column]:
    """Later landing time wins (null oldest), then higher Qty."""
    return [F.col("DataLakeModified_DateTime").desc_nulls_last(), F.col("Qty").desc_nulls_last()]


def earliest_first() -> list[Column]:
    """Earlier landing time wins (null earliest), then lower Qty (null first)."""
    return [F.col("DataLakeModified_DateTime").asc_nulls_first(), F.col("Qty").asc_nulls_first()]
