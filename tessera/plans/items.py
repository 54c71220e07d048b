"""What sold items cost, and which items sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import runtime
from tessera.functions import norm_code, read_number
from tessera.operators.joins import bounded_broadcast
from tessera.operators.sequences import running_total
from tessera.operators.versions import current_purchase_lines, current_sales_lines
from tessera.sources.raw import Exports

MOST_UNITS = 100_000  # larger quantities are typing errors
SPAN_UNITS = 100_000
ORDER_BLOCK = 500


def _units(lines: DataFrame, item: str, moved: str, *kept: str) -> DataFrame:
    """(item, span, at, ...): each line's units as places in the item's queue, by moving time.

    A queue is cut into spans of ``SPAN_UNITS`` places, and a line that reaches into the next
    span has a row in both; ``at`` is its last place there. Lines without an item, time or
    usable quantity are left out.
    """
    lines = lines.where(F.col(item).isNotNull() & F.col(moved).isNotNull() & F.col("Qty").between(1, MOST_UNITS))
    placed = running_total(lines, item, moved, "RecordId", F.col("Qty"), "last")
    first, last = F.col("last") - F.col("Qty"), F.col("last") - 1
    spans = F.sequence(F.floor(first / SPAN_UNITS), F.floor(last / SPAN_UNITS))
    return placed.select(F.col(item).alias("ItemId"), F.explode(spans).alias("span"), "last", *kept).withColumn(
        "at", F.least("last", (F.col("span") + 1) * SPAN_UNITS)
    )


def fifo_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Units sold and their cost, first in first out, per item, year, costed and currency.

    The n-th unit shipped of an item takes the n-th unit received. Both queues are running
    totals, and their line ends cut them into runs of units that come from one purchase
    line and went to one sales line; no row stands for a single unit. Spans of a queue are
    matched in parallel, so a best-selling item is spread over many tasks.
    """
    sold = _units(sales, "ItemId", "ShippedDate", "ShippedDate").select("ItemId", "span", "at", F.year("ShippedDate").alias("sale_year"))
    received = _units(purchases, "Itemkey", "DeliveredDate", "PurchasePrice", "currencycode").select(
        "ItemId", "span", "at", F.struct(norm_code("currencycode").alias("currency"), read_number("PurchasePrice").alias("price")).alias("source")
    )
    ends = sold.unionByName(received, allowMissingColumns=True)
    # From the last place down: the lines seen latest are those that hold the units below this end.
    down = Window.partitionBy("ItemId", "span").orderBy(F.col("at").desc())
    so_far = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = ends.select(
        "ItemId",
        F.last("sale_year", ignorenulls=True).over(so_far).alias("sale_year"),
        F.last("source", ignorenulls=True).over(so_far).alias("source"),
        (F.col("at") - F.coalesce(F.lead("at").over(down), F.col("span") * SPAN_UNITS)).alias("n"),
    )
    return (
        runs.where("sale_year IS NOT NULL AND n > 0")
        .groupBy("ItemId", "sale_year", F.col("source").isNotNull().alias("costed"), F.col("source.currency").alias("currency"))
        .agg(F.sum("n").alias("units"), F.sum(F.col("n") * F.col("source.price")).alias("cost"))
    )


def fifo_cost_of_goods_sold(spark: SparkSession, root: str) -> DataFrame:
    """Cost of the goods sold each year, from current sales and purchase lines."""
    runtime.use_utc(spark)
    tables = Exports(spark, root)
    sales = current_sales_lines(tables.sales_order_lines, ["ItemId", "ShippedDate"])
    purchases = current_purchase_lines(tables.purchase_orders, ["Itemkey", "DeliveredDate", "PurchasePrice", "currencycode"])
    return fifo_cost(sales, purchases)


def item_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of items of one order, from distinct (SalesOrderNumber, ItemId, blocks).

    The items of an order are dealt into ``blocks`` blocks. Each meets the others in the
    cell of their two blocks, so the pairs of a very large order are made by many tasks.
    """
    own = F.pmod(F.xxhash64("ItemId"), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    a = baskets.select("SalesOrderNumber", F.col("ItemId").alias("item_a"), own.alias("row"), others.alias("column"))
    b = baskets.select("SalesOrderNumber", F.col("ItemId").alias("item_b"), own.alias("column"), others.alias("row"))
    return a.join(b, ["SalesOrderNumber", "row", "column"]).where("item_a < item_b").select("item_a", "item_b")


def bought_together(lines: DataFrame) -> DataFrame:
    """Per pair of items: orders holding both, their share of either item's orders, and the lift."""
    spark = lines.sparkSession
    folder = runtime.work_folder(spark, "baskets")
    held = lines.where("ItemId IS NOT NULL AND Qty > 0").select("SalesOrderNumber", "ItemId").distinct()
    held = runtime.stored(held, f"{folder}/held")
    sizes = held.groupBy("SalesOrderNumber").agg(F.ceil(F.count("*") / ORDER_BLOCK).alias("blocks"), F.count("*").alias("items"))
    # Orders with one item make no pair.
    baskets = held.join(sizes.where("items > 1"), "SalesOrderNumber")
    pairs = item_pairs(baskets).groupBy("item_a", "item_b").agg(F.count("*").alias("orders"))
    items = bounded_broadcast(runtime.stored(held.groupBy("ItemId").agg(F.count("*").alias("n")), f"{folder}/items"), 2_000_000)
    a, b = (items.select(F.col("ItemId").alias(f"item_{side}"), F.col("n").alias(f"n_{side}")) for side in "ab")
    everything = held.select(F.countDistinct("SalesOrderNumber")).scalar()
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a",
        "item_b",
        "orders",
        (F.col("orders") / F.col("n_a")).alias("share_a"),
        (F.col("orders") / F.col("n_b")).alias("share_b"),
        (F.col("orders") * everything / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which items customers buy together, from current sales lines."""
    runtime.use_utc(spark)
    return bought_together(current_sales_lines(Exports(spark, root).sales_order_lines, ["SalesOrderNumber", "ItemId"]))
