"""Item jobs and the column profile against SQL, and against plain queues and baskets on made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.plans import items, items_sql, profile

from sqlcheck import assert_same


def test_fifo_cost_matches_sql(spark, sf):
    assert_same(items.fifo_cost_of_goods_sold(spark, sf), items_sql.FIFO_COST_OF_GOODS_SOLD_SQL, sf)


def test_pairs_match_sql(spark, sf):
    assert_same(items.items_bought_together(spark, sf), items_sql.ITEMS_BOUGHT_TOGETHER_SQL, sf)


def test_profile_matches_sql(spark, sf):
    assert_same(profile.column_profile(spark, sf), items_sql.COLUMN_PROFILE_SQL, sf)


@pytest.mark.parametrize("span", [100_000, 7])
def test_fifo_cost_matches_a_queue_of_units(spark, monkeypatch, span):
    monkeypatch.setattr(items, "SPAN_UNITS", span)
    draw = random.Random(1)
    day = lambda: dt.datetime(2020, 12, 20) + dt.timedelta(days=draw.randint(0, 20))
    sales = [(k, draw.choice([1, 1, 1, 2, None]), draw.choice([1, 2, 9, 0, -1, 100_001, None]), draw.choice([day(), day(), None])) for k in range(80)]
    bought = [(k, draw.choice([1, 1, 3]), draw.randint(1, 12), day(), draw.choice(["1.5", "2", "N/A"]), draw.choice([" usd", "EUR", None])) for k in range(25)]
    queues, expected = defaultdict(list), Counter()
    for k, item, n, when, price, money in sorted(bought, key=lambda r: (r[3], r[0])):
        queues[item] += [(money and money.strip().upper(), None if price == "N/A" else float(price))] * n
    for k, item, n, when in sorted((r for r in sales if r[1] and r[3] and r[2] and 1 <= r[2] <= 100_000), key=lambda r: (r[3], r[0])):
        for _ in range(n):
            money, price = queues[item].pop(0) if queues[item] else ("none", None)
            expected[item, when.year, money != "none", None if money == "none" else money, "units"] += 1
            expected[item, when.year, money != "none", None if money == "none" else money, "cost"] += price or 0
    found = items.fifo_cost(
        spark.createDataFrame(sales, "RecordId long, ItemId long, Qty long, ShippedDate timestamp"),
        spark.createDataFrame(bought, "RecordId long, Itemkey long, Qty long, DeliveredDate timestamp, PurchasePrice string, currencycode string"),
    ).collect()
    keys = {tuple(r)[:4]: r for r in found}
    assert set(keys) == {k[:4] for k in expected}
    assert all((r.units, r.cost or 0) == (expected[*k, "units"], expected[*k, "cost"]) for k, r in keys.items())


def test_pairs_of_a_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(items, "ORDER_BLOCK", 4)
    orders = {"big": range(30), "small": [1, 2, 2], "one": [5]}
    rows = [(name, item, 1) for name, held in orders.items() for item in held] + [("none", None, 1), ("back", 3, -1)]
    expected = Counter(pair for held in orders.values() for pair in combinations(sorted(set(held)), 2))
    found = items.bought_together(spark.createDataFrame(rows, "SalesOrderNumber string, ItemId long, Qty long")).collect()
    assert {(r.item_a, r.item_b): r.orders for r in found} == dict(expected)
    (pair,) = [r for r in found if (r.item_a, r.item_b) == (1, 2)]
    assert (pair.share_a, pair.share_b, pair.lift) == (1.0, 1.0, 2 * 3 / 4)


def test_profile_of_empty_and_all_null_columns(spark):
    table = spark.createDataFrame([(None, " a"), (None, "  "), (None, "b\n")], "n long, t string")
    found = profile.profile_columns({"some": table, "none": table.where(F.lit(False))}).collect()
    rows = {(r.table_name, r.column_name): tuple(r)[2:] for r in found}
    assert rows == {("some", "n"): (3, 3, None, None, 0, 0), ("some", "t"): (3, 0, 1, 1, 3, 1), ("none", "n"): (0, 0, None, None, 0, 0), ("none", "t"): (0, 0, 0, 0, 0, 0)}
