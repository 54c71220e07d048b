"""Streaming jobs over landing folders and the sales-line feed.

Every job keeps its checkpoint next to its table (``<warehouse>/_checkpoints``
by default), so that the file log or the aggregation state and the rows
they describe are kept or discarded together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera import runtime
from tessera.functions import norm_code, read_number
from tessera.operators import merge
from tessera.settings import Settings
from tessera.sources.cdm import CdmEntity, dialect_from_manifest, schema_from_definition, stream_cdm_csv


class CheckpointMismatchError(RuntimeError):
    """The target table holds rows but its checkpoint is gone: a rerun would load them twice."""


def _jvm_path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and len(fs.listStatus(hpath)) > 0


def default_checkpoint(s: Settings, table: str) -> str:
    root = s.warehouse_root or s.landing_root
    return f"{root.rstrip('/')}/_checkpoints/{table}"


def guard_checkpoint(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Refuse to start when the table has rows but the checkpoint is missing or empty."""
    if spark.catalog.tableExists(table) and not _jvm_path_exists(spark, checkpoint):
        if spark.table(table).limit(1).count() > 0:
            raise CheckpointMismatchError(
                f"{table} holds rows but checkpoint {checkpoint} is missing; "
                "empty the table or restore the checkpoint before restarting"
            )


def start_file_ingest(
    spark: SparkSession,
    s: Settings,
    entity: CdmEntity,
    table: str,
    checkpoint: str | None = None,
    processing_time: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Append every not-yet-read CSV file of the entity's folder to ``table``.

    The schema and dialect come from the entity definition and manifest.
    With ``processing_time`` the query keeps running and checks for files at
    that interval; without it, it reads what is present and stops.
    """
    root = s.landing_root
    schema = schema_from_definition(spark, entity.definition_path(root))
    dialect = dialect_from_manifest(spark, entity.manifest_path(root), entity.name)
    checkpoint = checkpoint or default_checkpoint(s, table.replace(".", "_"))
    guard_checkpoint(spark, table, checkpoint)
    options.setdefault("recursiveFileLookup", "true")
    # Bounded micro-batches: a first run over a large backlog proceeds in steps.
    options.setdefault("maxFilesPerTrigger", "1000")
    if entity.pattern:
        options.setdefault("pathGlobFilter", entity.pattern)
    stream = stream_cdm_csv(spark, entity.data_folder(root), schema, dialect, **options)
    writer = stream.writeStream.format(s.table_format).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.toTable(table)


def run_file_ingest(spark: SparkSession, s: Settings, entity: CdmEntity, table: str, **kwargs) -> None:
    """One pass of the ingest: read every new file, then stop."""
    query = start_file_ingest(spark, s, entity, table, **kwargs)
    query.awaitTermination()


def _state_partitions(spark: SparkSession, s: Settings) -> int:
    return s.stream_state_partitions or spark.sparkContext.defaultParallelism


def daily_sales(lines: DataFrame) -> DataFrame:
    """Running daily totals per UTC booking day and currency (every row counts)."""
    return lines.groupBy(
        F.to_date("BookDate").alias("day"), norm_code("CurrencyCode").alias("currency")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("Qty") * read_number("Price")).alias("amount"))


def run_daily_sales(spark: SparkSession, s: Settings, lines: DataFrame, table: str, checkpoint: str | None = None) -> None:
    """Maintain ``table`` with the current totals; state lives in the checkpoint.

    Each micro-batch replaces the table with the full, updated totals
    (complete mode); the state holds one row per day and currency, bounded by
    the calendar.
    """
    checkpoint = checkpoint or default_checkpoint(s, table.replace(".", "_"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.format(s.table_format).mode("overwrite").saveAsTable(table)

    with runtime.shuffle_partitions(spark, _state_partitions(spark, s)):
        query = (
            daily_sales(lines).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(publish).trigger(availableNow=True).start()
        )
        query.awaitTermination()


def hourly_sales(lines: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Sales per booking hour, emitted once the hour is older than the watermark."""
    return (
        lines.where(F.col("BookDate").isNotNull())
        .withWatermark("BookDate", lateness)
        .groupBy(F.window("BookDate", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("Qty").alias("quantity"),
             F.sum(F.col("Qty") * read_number("Price")).alias("amount"))
        .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "lines", "quantity", "amount")
    )


def run_hourly_sales(spark: SparkSession, s: Settings, lines: DataFrame, table: str, lateness: str = "6 hours",
                     checkpoint: str | None = None) -> None:
    """Append each closed hour once to ``table``; rows later than the watermark are dropped.

    A lost checkpoint is an error while the table has rows, since every hour would be appended again.
    """
    checkpoint = checkpoint or default_checkpoint(s, table.replace(".", "_"))
    guard_checkpoint(spark, table, checkpoint)
    with runtime.shuffle_partitions(spark, _state_partitions(spark, s)):
        query = (
            hourly_sales(lines, lateness).writeStream.outputMode("append").format(s.table_format)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).toTable(table)
        )
        query.awaitTermination()


def run_keyed_upsert(
    spark: SparkSession, s: Settings, lines: DataFrame, table: str, key: str, prefer, checkpoint: str | None = None
) -> None:
    """Merge every micro-batch into ``table`` by ``key`` (see ``operators.merge``).

    The checkpoint records which batches were committed, so a restart does
    not reprocess them; a replayed batch changes nothing anyway, since stored
    rows win ties. Read the table with ``merge.read_target``; ``merge.compact``
    drops the rows that were replaced.
    """
    checkpoint = checkpoint or default_checkpoint(s, table.replace(".", "_"))

    def upsert(batch: DataFrame, _epoch: int) -> None:
        merge.merge_into(spark, table, batch, key, prefer, s.upsert_buckets, s.table_format)

    query = (
        lines.where(F.col(key).isNotNull()).writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(upsert).trigger(availableNow=True).start()
    )
    query.awaitTermination()
