"""Groups of linked records against a union-find over the same links."""

import numpy as np

from tessera.operators.components import pair_components, token_components


def smallest(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in parent}


def test_shuffled_chain_of_ten_thousand_settles(spark):
    order = np.random.default_rng(0).permutation(10_000).tolist()
    pairs = list(zip(order, order[1:]))
    found = pair_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len(found) == 10_000 and {r.component for r in found} == {0}


def test_random_links_nulls_and_loops(spark):
    pairs = [tuple(map(int, p)) for p in np.random.default_rng(1).integers(0, 400, (300, 2))]
    rows = [*pairs, (None, 3), (5, None), (9_999, 9_999)]
    found = {r.node: r.component for r in pair_components(spark.createDataFrame(rows, "a long, b long"), "a", "b").collect()}
    assert found == smallest([p for p in pairs if p[0] != p[1]])


def test_no_links(spark):
    assert pair_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_tokens_link_records(spark):
    rows = [(1, "x"), (2, "x"), (2, "y"), (3, "y"), (4, "z"), (5, ""), (6, None)]
    found = token_components(spark.createDataFrame(rows, "r long, t string"), "r", "t")
    assert {r.r: r.component for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 4}
