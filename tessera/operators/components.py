"""Connected components of linked records.

Records are linked directly (pairs) or through shared tokens (customers with
one e-mail, parties with one tax id). Components are found by repeated random
contraction: every record picks, among itself and its neighbours, the one that
comes first in a random order; links are then moved to the picked records, and
links within one record vanish. The order is drawn anew every second round. The
first round of an order removes a constant share of the records whatever the
shape of the graph, so long chains settle in a number of rounds that grows with
the logarithm of their length; the second settles stars of any size, whose
members have all moved to the record that comes first. There is no limit on
rounds. The picks of all rounds are joined
backwards at the end, over tables that shrink towards the last round.

Each round is written as Parquet to the shared folder and read back, which
survives lost executors and keeps plans and size estimates small. Picks are
grouped aggregations with map-side partial aggregation, and no record pairs
are formed within a token's group, so a token shared by a huge number of
records never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import runtime


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pair_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has a link.

    ``pairs`` holds links between nodes in either direction; links with a null
    end or from a node to itself count for nothing.
    """
    folder = runtime.work_folder(pairs.sparkSession, "components")
    a, b = F.col(left), F.col(right)
    links = _stored(
        pairs.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(),
        f"{folder}/links-0",
    )
    picks: list[DataFrame] = []
    while not links.isEmpty():
        number = len(picks)

        def order(node: str, number: int = number):
            return F.struct(F.xxhash64(F.col(node), F.lit(number // 2)).alias("h"), F.col(node).alias("n"))

        ends = links.select("a", "b").union(links.select("b", "a"))
        pick = _stored(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("best"))
            .select("node", F.least("best", order("node"))["n"].alias("pick")),
            f"{folder}/picks-{number}",
        )
        picks.append(pick)
        moved = (
            links.join(pick.select(F.col("node").alias("a"), F.col("pick").alias("pa")), "a")
            .join(pick.select(F.col("node").alias("b"), F.col("pick").alias("pb")), "b")
            .where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
        links = _stored(moved, f"{folder}/links-{number + 1}")
    if not picks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = picks[-1]
    for number in range(len(picks) - 2, -1, -1):
        later = roots.select(F.col("node").alias("pick"), F.col("pick").alias("root"))
        roots = picks[number].join(later, "pick", "left").select("node", F.coalesce("root", "pick").alias("pick"))
        if number % 4 == 0:
            roots = _stored(roots, f"{folder}/roots-{number}")
    smallest = roots.groupBy("pick").agg(F.min(F.least("node", "pick")).alias("component"))
    return roots.join(smallest, "pick").select("node", "component")


def token_components(links: DataFrame, record: str, token: str) -> DataFrame:
    """(record, component) where component is the smallest record id of its group.

    ``links`` holds (record, token) pairs; null or empty tokens link nothing.
    Records without any token are absent from the result.
    """
    edges = _stored(
        links.select(F.col(record).alias("r"), F.col(token).alias("t"))
        .where(F.col("r").isNotNull() & F.col("t").isNotNull() & (F.col("t") != ""))
        .distinct(),
        runtime.work_folder(links.sparkSession, "tokens"),
    )
    first = edges.groupBy("t").agg(F.min("r").alias("first"))
    linked = pair_components(edges.join(first, "t"), "r", "first")
    return (
        edges.select("r")
        .distinct()
        .join(linked, F.col("r") == F.col("node"), "left")
        .select(F.col("r").alias(record), F.coalesce("component", "r").alias("component"))
    )


def clusters(links: DataFrame, record: str, token: str, min_size: int = 2) -> DataFrame:
    """(record, cluster_id, cluster_size) for records in groups of at least ``min_size``."""
    comp = token_components(links, record, token)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comp.join(sizes, "component")
        .where(F.col("cluster_size") >= min_size)
        .select(record, F.col("component").alias("cluster_id"), "cluster_size")
    )
