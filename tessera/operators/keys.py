"""Identity keys for insert-only lookup dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import runtime


def assign_identity(
    new_values: DataFrame,
    id_col: str,
    order_cols: list[str],
    start_after: int = 0,
    single_task_rows: int = 1_000_000,
) -> DataFrame:
    """Number the rows of ``new_values`` ``start_after + 1, start_after + 2, ...``.

    Rows are numbered in ``order_cols`` order (nulls last). The new values
    are staged once (checkpointed to the shared folder) and counted. Up to
    ``single_task_rows`` rows, one window task numbers them (a proven, small
    bound). Beyond it the numbering is distributed: rows are range-partitioned
    and sorted, each partition counts its rows, and a running offset per
    partition (one small row per partition) is added to the position inside
    the partition, so no single task sees all rows.
    """
    spark = new_values.sparkSession
    runtime.ensure_checkpoint_dir(spark)
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    staged = new_values.checkpoint(eager=True)
    if staged.count() <= single_task_rows:
        return staged.withColumn(id_col, (F.lit(start_after) + F.row_number().over(Window.orderBy(*order))).cast(T.LongType()))
    ordered = (
        staged.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Position within the partition: monotonically_increasing_id puts the
    # partition id in the upper 31 bits and the row index in the lower 33.
    ordered = ordered.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(_unbounded_before("_pid")) - F.col("_n")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (F.lit(start_after) + F.col("_offset") + F.col("_pos") + 1).cast(T.LongType()))
        .drop("_pid", "_mono", "_pos", "_offset")
    )


def _unbounded_before(order_col: str):
    # One row per partition of the numbered frame: a single window task over
    # these few rows is bounded by the partition count.
    return Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one aggregate row to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
