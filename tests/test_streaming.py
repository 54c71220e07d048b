"""Streaming jobs on small made-up arrivals."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera import Settings, runtime
from tessera.streaming import jobs

SCHEMA = "SalesOrderNumber string, Qty long, Price string, CurrencyCode string, BookDate timestamp"


def test_hourly_watermark_emits_closed_hours_and_drops_late_rows(spark):
    runtime.use_utc(spark)
    s = Settings.fresh(spark, "t_hourly")
    feed = f"{s.landing_root}/feed"
    first = [("a", 1, "1", "USD", datetime(2024, 1, 1, 10, 5)), ("b", 2, "1", "USD", datetime(2024, 1, 1, 10, 50)),
             ("c", 1, "1", "USD", datetime(2024, 1, 1, 12, 10))]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.parquet(f"{feed}/1")
    stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(feed)
    table = s.silver("hourly")
    jobs.run_hourly_sales(spark, s, stream, table, lateness="1 hour")
    # made-up arrival: one row far behind the watermark, one that closes hour 12
    second = [("d", 5, "1", "USD", datetime(2024, 1, 1, 9, 30)), ("e", 1, "1", "USD", datetime(2024, 1, 1, 15, 0))]
    spark.createDataFrame(second, SCHEMA).coalesce(1).write.parquet(f"{feed}/2")
    jobs.run_hourly_sales(spark, s, stream, table, lateness="1 hour")
    jobs.run_hourly_sales(spark, s, stream, table, lateness="1 hour")
    rows = {r["hour_start"]: (r["lines"], r["quantity"]) for r in spark.table(table).collect()}
    assert rows[datetime(2024, 1, 1, 10)] == (2, 3)
    assert rows[datetime(2024, 1, 1, 12)] == (1, 1)
    assert datetime(2024, 1, 1, 9) not in rows
    assert datetime(2024, 1, 1, 15) not in rows
    with pytest.raises(jobs.CheckpointMismatchError):
        jobs.run_hourly_sales(spark, s, stream, table, lateness="1 hour", checkpoint=f"{s.landing_root}/lost")


def test_daily_totals_survive_a_restart(spark):
    runtime.use_utc(spark)
    s = Settings.fresh(spark, "t_daily")
    feed = f"{s.landing_root}/feed"
    rows = [("a", 2, " 1.5", " usd", datetime(2024, 1, 1, 10)), ("b", 1, "N/A", "USD", datetime(2024, 1, 1, 11)),
            ("c", 1, "2", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    df.limit(1).coalesce(1).write.parquet(f"{feed}/1")
    stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(feed)
    table = s.silver("daily")
    jobs.run_daily_sales(spark, s, stream, table)
    df.where(F.col("SalesOrderNumber") != "a").coalesce(1).write.parquet(f"{feed}/2")
    jobs.run_daily_sales(spark, s, stream, table)
    jobs.run_daily_sales(spark, s, stream, table)
    got = {(r["day"], r["currency"]): (r["lines"], r["amount"]) for r in spark.table(table).collect()}
    assert got == {(datetime(2024, 1, 1).date(), "USD"): (2, 3.0), (None, None): (1, 2.0)}
