"""Declared record separators, zoned times, repeatable samples and clustered writes."""

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.plans import entities, reports, silver, warehouse
from tessera.settings import Settings, utc_instant
from tessera.sinks import RowCounts, rebalanced, sink_append
from tessera.sources.cdm import CdmMetadataError, Dialect, dialect_from_manifest
from tessera.sources.raw import Exports


def test_declared_separator_round_trip(spark, tmp_path):
    dialect = Dialect(newline="\x1e")
    rows = [(1, "one"), (2, "two\nlines"), (3, "three")]
    spark.createDataFrame(rows, "a long, b string").coalesce(1).write.options(**dialect.writer_options()).csv(str(tmp_path / "x"))
    back = spark.read.schema("a long, b string").options(**dialect.reader_options()).csv(str(tmp_path / "x"))
    assert sorted(map(tuple, back.collect())) == rows


def test_unreadable_separator_is_an_error():
    with pytest.raises(CdmMetadataError):
        Dialect(newline="||").reader_options()


def test_unreadable_separator_names_its_entity(spark, tmp_path):
    arguments = '[{"name": "newline", "value": "||"}]'
    entry = f'{{"entityName": "Vendor", "dataPartitionPatterns": [{{"exhibitsTraits": [{{"arguments": {arguments}}}]}}]}}'
    (tmp_path / "manifest.json").write_text(f'{{"entities": [{entry}]}}')
    with pytest.raises(CdmMetadataError, match="Vendor"):
        dialect_from_manifest(spark, str(tmp_path / "manifest.json"), "Vendor")


def test_times_without_a_zone_are_utc(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        text = spark.range(1).select(F.date_format(utc_instant(datetime(2025, 12, 31, 23, 59, 59)), "yyyy-MM-dd HH:mm:ss")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2025-12-31 23:59:59"


def test_audit_sample_does_not_depend_on_splits(spark, data_dir):
    def drawn(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            return sorted(map(str, reports.sales_audit_sample(spark, os.path.join(data_dir, "sf0.01"), 0.05).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    assert drawn("128m") == drawn("64k") != []


def test_reversed_period_overlaps_nothing(spark, tmp_path):
    day = datetime
    rows = [(1, day(2024, 1, 1), day(2024, 12, 31)), (2, day(2024, 6, 1), day(2024, 5, 1)), (3, day(2024, 6, 1), None)]
    spark.createDataFrame(rows, "PromotionId long, ValidFrom timestamp, ValidTo timestamp").write.parquet(str(tmp_path / "promotions.parquet"))
    found = entities.promotion_overlaps(spark, str(tmp_path)).select("promotion_a", "promotion_b").collect()
    assert [tuple(r) for r in found] == [(1, 3)]


def test_one_large_month_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000, numPartitions=8).select("id", F.xxhash64("id").alias("x"), F.lit(202401).alias("month"))
        rebalanced(rows, "month").write.partitionBy("month").parquet(str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [f for f in os.listdir(tmp_path / "out" / "month=202401") if f.endswith(".parquet")]
    assert len(files) > 1 and spark.read.parquet(str(tmp_path / "out")).count() == 200_000


def test_written_rows_are_counted_without_reading_the_tables(spark, tiny):
    s, ex, counts = Settings.fresh(spark, "row_counts"), Exports(spark, tiny), RowCounts()
    orders = ex.purchase_orders.unionByName(ex.purchase_orders.limit(3)).unionByName(ex.purchase_orders.limit(2).withColumn("RecordId", F.lit(None).cast("long")))
    warehouse.build_fact_purchase_order(spark, s, orders, ex.cost_centers.where("false"), ex.currencies, counts)
    names = [s.silver(t) for t in ("factpurchaseorder", "dimcostcenter", "dimcurrency")]
    stored = [spark.table(name).count() for name in names]
    assert stored == [orders.where("RecordId IS NOT NULL").count(), 0, ex.currencies.where("RecordId IS NOT NULL").count()]
    for name in names:
        spark.sql(f"DROP TABLE {name}")
    assert [counts.rows(spark, name) for name in names] == stored


def test_a_table_that_keeps_its_rows_is_counted_in_storage(spark, tiny):
    s, counts = Settings.fresh(spark, "row_counts"), RowCounts()
    name = silver.build_dim_vertical(spark, Exports(spark, tiny).workers, s)
    before = counts.rows(spark, name)
    sink_append(spark.createDataFrame([(99, "Made up")], "VerticalId long, Vertical string"), name)
    assert counts.rows(spark, name) == before + 1
