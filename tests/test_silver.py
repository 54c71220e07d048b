from datetime import datetime

import pytest

from tessera import Settings
from tessera.plans import warehouse

RUN_TS = datetime(2024, 5, 1, 12, 0, 0)

STAMPED = [
    "dim_currency",
    "dim_customer",
    "dim_promotion",
    "dim_purchase_item",
    "dim_vendor",
    "dim_cost_center",
    "dim_party",
    "dim_date",
    "dim_worker",
    "fact_purchase_order",
]


def test_payment_lookup_keeps_ids_between_runs(spark, sf):
    from tessera.plans import silver
    from tessera.sources.raw import Exports

    s = Settings.fresh(spark, "t_pay_keep")
    lines = Exports(spark, sf).sales_order_lines
    first = {r[1]: r[0] for r in spark.table(silver.build_dim_payment_type(spark, lines, s, keep_existing=True)).collect()}
    again = {r[1]: r[0] for r in spark.table(silver.build_dim_payment_type(spark, lines, s, keep_existing=True)).collect()}
    assert first == again
    assert None in first


def test_party_address_rank_numbers_each_party(spark, sf):
    from pyspark.sql import functions as F

    got = warehouse.party_address_rank_job(spark, sf)
    party = warehouse.dim_party_job(spark, sf)
    assert got.count() == party.count()
    per = got.groupBy("PartyId").agg(
        F.count(F.lit(1)).alias("k"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
        F.countDistinct("rn").alias("d"), F.min("address_rows").alias("a1"), F.max("address_rows").alias("a2"),
    )
    assert per.where("lo != 1 OR hi != k OR d != k OR a1 != k OR a2 != k").count() == 0
    def pairs(df):
        rows = [(r[0], r[1]) for r in df.select("PartyId", "PartyAddressRecordId").collect()]
        return sorted(rows, key=lambda t: (t[0], t[1] is None, t[1] or 0))

    assert pairs(got) == pairs(party)


def test_monthly_export_partitions_and_rerun(spark, tiny):
    import glob
    import os

    from pyspark.sql import functions as F

    from tessera import runtime

    fact = warehouse.fact_sales_order_line_job(spark, tiny)
    folder = f"{runtime.work_folder(spark, 't_export')}/fact_by_month"
    for _ in range(2):
        warehouse.export_by_month(fact, folder)
    back = spark.read.parquet(folder)
    assert back.count() == fact.count()
    local = folder[5:] if folder.startswith("file:") else folder
    for part in glob.glob(os.path.join(local, "book_month=*")):
        value = part.rsplit("=", 1)[1]
        rows = spark.read.parquet(part)
        if value == "__HIVE_DEFAULT_PARTITION__":
            assert rows.where(F.col("BookDateKey").isNotNull()).count() == 0
        else:
            assert rows.where((F.col("BookDateKey") / 100).cast("int") != int(value)).count() == 0
