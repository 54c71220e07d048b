"""Workforce reports: headcount, pay, supervision span and the reporting tree.

All of them work on current workers: per WorkerID the latest landed row
(ties: the row whose Vertical sorts last).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.settings import utc_instant
from tessera import runtime
from tessera.functions import read_number, trim_white
from tessera.operators import hierarchy
from tessera.operators.versions import current_workers
from tessera.sources.raw import Exports

YEAR_END_2025 = datetime(2025, 12, 31, 23, 59, 59)


def _workers(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Current workers restricted to ``columns`` (all when none are named)."""
    runtime.use_utc(spark)
    return current_workers(Exports(spark, root).workers, list(columns) or None)


def _vertical():
    return F.lower(trim_white("Vertical")).alias("vertical")


def worker_headcount_by_vertical(spark: SparkSession, root: str, as_of: datetime = YEAR_END_2025) -> DataFrame:
    """Active staff per vertical and worker type at ``as_of`` (UTC)."""
    at = utc_instant(as_of)
    active = _workers(spark, root, "Type", "DOJ", "DOL").where(
        F.col("DOJ").isNotNull() & (F.col("DOJ") <= at) & (F.col("DOL").isNull() | (F.col("DOL") > at))
    )
    return active.groupBy(_vertical(), "Type").agg(F.count(F.lit(1)).alias("headcount"))


def worker_pay_by_vertical(spark: SparkSession, root: str) -> DataFrame:
    """Per vertical: workers, salaried count and total, hourly count and mean rate."""
    w = _workers(spark, root, "PayPerAnnum", "Rate").select(
        _vertical(), read_number("PayPerAnnum").alias("pay"), read_number("Rate").alias("rate")
    )
    return w.groupBy("vertical").agg(
        F.count(F.lit(1)).alias("workers"),
        F.count("pay").alias("salaried"),
        F.sum("pay").alias("annual_pay"),
        F.count("rate").alias("hourly"),
        F.avg("rate").alias("avg_rate"),
    )


def supervisor_span(spark: SparkSession, root: str) -> DataFrame:
    """Direct reports per supervisor id among current workers, and whether it is a worker."""
    w = _workers(spark, root, "SupervisorId")
    reports = (
        w.where(F.col("SupervisorId").isNotNull() & (F.col("SupervisorId") != F.col("WorkerID")))
        .groupBy("SupervisorId")
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    ids = w.select(F.col("WorkerID").alias("_id")).distinct()
    joined = reports.join(ids, F.col("SupervisorId") == F.col("_id"), "left")
    return joined.select("SupervisorId", "direct_reports", F.col("_id").isNotNull().alias("known"))


def worker_reporting_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each worker's number of levels to the top, the top worker, and cycle flag."""
    return hierarchy.chains(_workers(spark, root, "SupervisorId"), "WorkerID", "SupervisorId")


def org_subtree_size(spark: SparkSession, root: str) -> DataFrame:
    """Each worker's direct reports and all staff below them, directly or indirectly."""
    return hierarchy.subtree_sizes(_workers(spark, root, "SupervisorId"), "WorkerID", "SupervisorId")
