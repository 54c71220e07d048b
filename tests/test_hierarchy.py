"""Reporting-tree operators against brute-force walks on small made-up trees."""

import random

import pytest

from tessera.operators import hierarchy


def brute_chain(parent: dict, node):
    seen, cur, steps = {node}, node, 0
    while True:
        p = parent.get(cur)
        if p is None or p not in parent:
            return steps, cur, False
        if p in seen:
            return None, None, True
        seen.add(p)
        cur, steps = p, steps + 1


def brute_below(parent: dict, a) -> int:
    count = 0
    for b in parent:
        if b == a:
            continue
        seen, cur = {b}, b
        while True:
            p = parent.get(cur)
            if p is None or p not in parent or p in seen:
                break
            if p == a:
                count += 1
                break
            seen.add(p)
            cur = p
    return count


GRAPHS = {
    # made-up trees: a plain tree, a dangling supervisor, a self-loop,
    # a 3-cycle with tails hanging into it, and two disjoint cycles
    "tree": {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 5, 7: 6},
    "dangling": {1: 99, 2: 1, 3: 2},
    "self_loop": {1: None, 2: 1, 3: 3, 4: 3, 5: 4},
    "cycle_with_tails": {1: 2, 2: 3, 3: 1, 4: 1, 5: 4, 6: 2, 7: None, 8: 7},
    "two_cycles": {1: 2, 2: 1, 3: 4, 4: 5, 5: 3, 6: 5, 7: 6},
}


def _random_graph(seed: int, n: int = 60) -> dict:
    rng = random.Random(seed)
    parent = {}
    for i in range(1, n + 1):
        r = rng.random()
        parent[i] = None if r < 0.05 else (rng.randint(1, n + 5) if r < 0.15 else rng.randint(1, max(1, i - 1)))
    return parent


for seed in range(3):
    GRAPHS[f"random_{seed}"] = _random_graph(seed)


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_chains_and_subtrees(spark, name):
    parent = GRAPHS[name]
    df = spark.createDataFrame([(k, v) for k, v in parent.items()], "WorkerID long, SupervisorId long")
    got = {r["WorkerID"]: (r["depth"], r["top_id"], r["in_cycle"]) for r in hierarchy.chains(df, "WorkerID", "SupervisorId").collect()}
    assert got == {k: brute_chain(parent, k) for k in parent}
    sizes = {r["WorkerID"]: (r["direct_reports"], r["total_reports"]) for r in hierarchy.subtree_sizes(df, "WorkerID", "SupervisorId").collect()}
    expected = {
        k: (sum(1 for b, p in parent.items() if p == k and b != k), brute_below(parent, k)) for k in parent
    }
    assert sizes == expected


def test_sizes_in_a_chain_of_a_thousand_levels(spark):
    # A made-up chain with one side branch of two nodes at its middle.
    rows = [(k, k - 1 if k else None) for k in range(1000)] + [(2000, 500), (2001, 2000)]
    df = spark.createDataFrame(rows, "WorkerID long, SupervisorId long")
    sizes = {r["WorkerID"]: r["total_reports"] for r in hierarchy.subtree_sizes(df, "WorkerID", "SupervisorId").collect()}
    assert sizes == {k: 999 - k + 2 * (k <= 500) for k in range(1000)} | {2000: 1, 2001: 0}
