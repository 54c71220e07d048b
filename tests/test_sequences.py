"""Skew-safe ordered operators against plain window computations (made-up rows, one hot key)."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.sequences import number_within, ordered_gaps, running_total


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = 0 if i % 3 == 0 else rng.randint(1, 60)  # key 0 holds a third of the rows
        t = start + timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        if i % 97 == 0 and rows:
            t = rows[-1][2]  # repeated instants
        qty = None if i % 50 == 0 else rng.randint(-5, 20)
        rows.append((i, key, t, qty))
    return spark.createDataFrame(rows, "id long, k long, t timestamp, q long").repartition(7)


def test_running_total_matches_a_single_window(spark, events):
    got = running_total(events, "k", "t", "id", F.coalesce(F.col("q"), F.lit(0)), "run")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = events.withColumn("run", F.sum(F.coalesce(F.col("q"), F.lit(0))).over(w))
    assert sorted(map(tuple, got.select("id", "run").collect())) == sorted(map(tuple, expected.select("id", "run").collect()))


def test_gaps_match_brute_force(spark, events):
    got = {r["k"]: (r["n"], r["span_seconds"], r["max_gap_seconds"]) for r in ordered_gaps(events, "k", "t", "id").collect()}
    by_key = {}
    for r in events.collect():
        by_key.setdefault(r["k"], []).append(r["t"])
    for k, ts in by_key.items():
        ts.sort()
        gaps = [(b - a).total_seconds() for a, b in zip(ts, ts[1:])]
        n, span, mx = got[k]
        assert n == len(ts)
        assert span == pytest.approx((ts[-1] - ts[0]).total_seconds())
        assert mx == (pytest.approx(max(gaps)) if gaps else None)


def test_numbering_is_dense_per_key(spark, events):
    got = number_within(events, "k", ["id"], "rn", salt_buckets=8).groupBy("k").agg(
        F.count(F.lit(1)).alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"), F.countDistinct("rn").alias("d")
    )
    for r in got.collect():
        assert (r["lo"], r["hi"], r["d"]) == (1, r["n"], r["n"])
