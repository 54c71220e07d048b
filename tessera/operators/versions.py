"""Choosing one version per record: latest, earliest, first per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANDED = "DataLakeModified_DateTime"


def pick_one(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per ``keys``: the first under ``order``.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    per-key limit before the shuffle and a final one after it, so each key
    moves at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def project(df: DataFrame, needed: list[str] | None) -> DataFrame:
    """``df`` restricted to ``needed`` columns, kept in table order (all when None)."""
    if needed is None:
        return df
    wanted = set(needed)
    return df.select(*[c for c in df.columns if c in wanted])


def latest_version(
    df: DataFrame,
    key: str = "RecordId",
    tiebreak: list[Column] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Current rows: non-null ``key``, latest landing time (null oldest).

    Remaining ties go to ``tiebreak`` (by default the highest Qty); exact
    repeats collapse because whichever copy is kept, it is the same row.
    ``columns`` restricts the rows to what the caller needs (plus the key,
    landing time and tiebreak columns, which the caller must list), so the
    scan reads only those; the kept columns, in table order, are the final
    tiebreak, which makes the choice deterministic.
    """
    tiebreak = tiebreak if tiebreak is not None else [F.col("Qty").desc_nulls_last()]
    df = project(df, None if columns is None else [key, LANDED, *columns])
    order = [F.col(LANDED).desc_nulls_last(), *tiebreak, *[F.col(c).asc_nulls_first() for c in df.columns]]
    return pick_one(df.where(F.col(key).isNotNull()), [key], order)


def current_sales_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each sales line by RecordId, ties by highest Qty."""
    return latest_version(lines, "RecordId", columns=None if columns is None else ["Qty", *columns])


def current_purchase_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of each purchase line by RecordId, ties by highest Qty."""
    return latest_version(lines, "RecordId", columns=None if columns is None else ["Qty", *columns])


def current_workers(workers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version per WorkerID; ties: the row whose Vertical sorts last, nulls first."""
    cols = None if columns is None else ["Vertical", *columns]
    return latest_version(workers, "WorkerID", [F.col("Vertical").desc_nulls_last()], cols)
