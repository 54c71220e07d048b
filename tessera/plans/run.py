"""The full landing-to-Silver run in dependency order."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import runtime, sinks
from tessera.plans import silver
from tessera.plans.bronze import load_entity
from tessera.plans.warehouse import build_fact_purchase_order, build_fact_sales_order_line
from tessera.settings import Settings

# Entities with Silver consumers, loaded by the full run.
CORE_ENTITIES = [
    "SalesOrderLine", "PurchaseOrder", "CustTable", "PurchItem", "VendTable", "Parties", "PartyAddress",
    "WorkerTable", "PromoTable", "Currency", "CostCenter", "FiscalPeriod",
]


def _parallel(tasks: dict[str, Callable[[], object]], workers: int) -> dict[str, object]:
    """Run independent jobs concurrently; Spark schedules jobs from separate threads side by side."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def landing_to_silver(
    spark: SparkSession, s: Settings, entities: list[str] | None = None, workers: int = 6
) -> DataFrame:
    """Load the Bronze tables, then build every Silver table in dependency order.

    Independent loads and models run concurrently (``workers`` at a time);
    dependencies are respected: dimvertical before dimworker, dimpaymenttypes
    before the sales fact, dimcostcenter and dimcurrency before the purchase
    fact. Returns one row per written table: layer, table_name, row_count.
    The settings carry the landing root, database names, calendar range,
    load time and whether create-mode Bronze loads may overwrite.
    """
    runtime.use_utc(spark)
    s.ensure_databases(spark)
    entities = entities or CORE_ENTITIES
    counts = sinks.RowCounts()
    names = _parallel({e: (lambda e=e: load_entity(spark, s, e, counts=counts)) for e in entities}, workers)
    bronze = {e: spark.table(n) for e, n in names.items()}
    written: list[tuple[str, str]] = [("bronze", names[e]) for e in entities]

    def write(df: DataFrame, table: str) -> str:
        name = s.silver(table)
        sinks.sink_overwrite(counts.watch(df, name), name, s.table_format)
        return name

    def workers_chain() -> list[str]:
        vertical = silver.build_dim_vertical(spark, bronze["WorkerTable"], s)
        worker = write(silver.dim_worker(bronze["WorkerTable"], spark.table(vertical), s), "dimworker")
        return [vertical, worker]

    def sales_chain() -> list[str]:
        build_fact_sales_order_line(spark, s, bronze["SalesOrderLine"], bronze["Currency"], bronze["PromoTable"], counts)
        return [s.silver("dimpaymenttypes"), s.silver("factsalesorderline")]

    def purchase_chain() -> list[str]:
        build_fact_purchase_order(spark, s, bronze["PurchaseOrder"], bronze["CostCenter"], bronze["Currency"], counts)
        return [s.silver("dimcostcenter"), s.silver("dimcurrency"), s.silver("factpurchaseorder")]

    tasks: dict[str, Callable[[], object]] = {
        "dimcusttable": lambda: [write(silver.dim_customer(bronze["CustTable"], s), "dimcusttable")],
        "dimpromotable": lambda: [write(silver.dim_promotion(bronze["PromoTable"], s), "dimpromotable")],
        "dimpurchitem": lambda: [write(silver.dim_purchase_item(bronze["PurchItem"], s), "dimpurchitem")],
        "dimvendor": lambda: [write(silver.dim_vendor(bronze["VendTable"], s), "dimvendor")],
        "dimparty": lambda: [write(silver.dim_party(bronze["Parties"], bronze["PartyAddress"], s), "dimparty")],
        "dimdate": lambda: [write(silver.dim_date(spark, bronze["FiscalPeriod"], s), "dimdate")],
        "workers": workers_chain,
        "sales": sales_chain,
        "purchase": purchase_chain,
    }
    if "PurchCategory" in bronze:
        tasks["dimpurchasecategory"] = lambda: [
            write(silver.dim_purchase_category(bronze["PurchCategory"], s), "dimpurchasecategory")
        ]
    done = _parallel(tasks, workers)
    written += [("silver", name) for names_ in done.values() for name in names_]

    counted = _parallel({name: (lambda name=name: counts.rows(spark, name)) for _, name in written}, workers)
    rows = [(layer, name.split(".", 1)[1], counted[name]) for layer, name in written]
    schema = T.StructType(
        [T.StructField("layer", T.StringType()), T.StructField("table_name", T.StringType()),
         T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(rows, schema).select("layer", "table_name", F.col("row_count"))
