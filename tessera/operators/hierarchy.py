"""Parent-pointer hierarchies (reporting trees) as iterative DataFrame jobs.

A hierarchy is a table of (node, parent). Chains are resolved by pointer
doubling: every round each unresolved node jumps to its pointer's pointer,
so a chain of depth D is resolved in about log2(D) rounds, each one join of
the node table with itself. Subtree sizes are added up along the same kind of
pointers, one grouped aggregation per round. Nodes whose chain runs into a
cycle are detected and handled explicitly. Every round is checkpointed to the
shared folder, which cuts lineage and lets a lost executor's work be
recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import runtime
from tessera.operators.joins import bounded_broadcast

_LOOKUP_ROWS = 2_000_000


def successors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """(id, succ): the parent when it is itself a node, else null."""
    ids = nodes.select(F.col(node).alias("_known")).distinct()
    edges = nodes.select(F.col(node).alias("id"), F.col(parent).alias("_p"))
    joined = edges.join(bounded_broadcast(ids, _LOOKUP_ROWS), F.col("_p") == F.col("_known"), "left")
    return joined.select("id", F.col("_known").alias("succ"))


def _jump(state: DataFrame, small: bool) -> DataFrame:
    """One doubling round over (id, ptr, dist, done, low).

    ``small`` says the node table was counted and fits a broadcast; a larger
    one is joined by a shuffle on the pointer (adaptive skew splitting on),
    without the resolved nodes, which would gather at the tops they point to.
    A broadcast join takes them along unchanged: a union would double the
    number of partitions every round.
    """
    look = state.select(
        F.col("id").alias("_bid"),
        F.col("ptr").alias("_bptr"),
        F.col("dist").alias("_bdist"),
        F.col("done").alias("_bdone"),
        F.col("low").alias("_blow"),
    )
    look = F.broadcast(look) if small else look
    moving = state if small else state.where(~F.col("done"))
    moved = moving.join(look, F.col("ptr") == F.col("_bid"), "left").select(
        "id",
        F.col("_bptr").alias("ptr"),
        (F.col("dist") + F.col("_bdist")).alias("dist"),
        F.col("_bdone").alias("done"),
        F.least("low", "_blow").alias("low"),
    )
    return moved if small else state.where(F.col("done")).unionByName(moved)


def _initial(succ: DataFrame) -> DataFrame:
    return succ.select(
        "id",
        F.coalesce("succ", "id").alias("ptr"),
        F.when(F.col("succ").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("succ").isNull().alias("done"),
        F.least("id", F.coalesce("succ", "id")).alias("low"),
    )


def resolve(succ: DataFrame) -> DataFrame:
    """(id, ptr, dist, done, low) after doubling until no node resolves any more.

    Resolved nodes (done) point at the top of their chain at distance dist.
    Unresolved nodes lead into a cycle.
    """
    runtime.ensure_checkpoint_dir(succ.sparkSession)
    state = _initial(succ).checkpoint()
    counts = state.agg(F.count(F.lit(1)), F.count(F.when(F.col("done"), 1))).first()
    small, done = counts[0] <= _LOOKUP_ROWS, counts[1]
    while True:
        state = _jump(state, small).checkpoint()
        now = state.where("done").count()
        if now == done:
            return state
        done = now


def chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Per node: depth (steps to the top), top, in_cycle.

    The top of a chain is the first node whose parent is null or not a
    node. A chain that revisits a node (a self-parent included) is in a
    cycle and gets null depth and top.
    """
    state = resolve(successors(nodes, node, parent))
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("top_id"),
        (~F.col("done")).alias("in_cycle"),
    )


def _cycle_members(succ: DataFrame, open_ids: DataFrame) -> DataFrame:
    """(id, cycle) for nodes on a cycle, cycle = smallest id on it.

    After R doubling rounds with 2**R >= number of open nodes, the pointer of
    every open node lies on its cycle and every cycle node is someone's
    pointer; ``low`` then covers a whole turn of the cycle for its members.
    """
    sub = succ.join(open_ids, "id", "left_semi")
    n = sub.count()
    state = sub.select(
        "id", F.col("succ").alias("ptr"), F.lit(1).cast("long").alias("dist"),
        F.lit(False).alias("done"), F.least("id", "succ").alias("low"),
    ).checkpoint()
    rounds = max(1, int(n).bit_length())
    for _ in range(rounds):
        state = _jump(state, n <= _LOOKUP_ROWS).checkpoint()
    members = state.select(F.col("ptr").alias("id")).distinct()
    return state.join(members, "id", "left_semi").select("id", F.col("low").alias("cycle"))


def _below(forest: DataFrame) -> DataFrame:
    """(id, below): how many nodes lie below each node of a forest given as (id, succ).

    After k rounds ``size`` counts the node and all nodes fewer than 2**k steps below it,
    and ``ptr`` is the node 2**k steps above. A round adds the counts of the nodes that
    point here and lets every pointer jump as far again, so log2(depth) rounds suffice.
    """
    state = forest.select("id", F.col("succ").alias("ptr"), F.lit(1).cast("long").alias("size")).checkpoint()
    small = state.count() <= _LOOKUP_ROWS
    while not state.where("ptr IS NOT NULL").isEmpty():
        gained = state.where("ptr IS NOT NULL").groupBy(F.col("ptr").alias("id")).agg(F.sum("size").alias("gained"))
        above = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("above"))
        if small:
            gained, above = F.broadcast(gained), F.broadcast(above)
        state = (
            state.join(gained, "id", "left")
            .join(above, "ptr", "left")
            .select("id", F.col("above").alias("ptr"), (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size"))
            .checkpoint()
        )
    return state.select("id", (F.col("size") - 1).alias("below"))


def subtree_sizes(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Per node: direct_reports and total_reports (all nodes below it, itself excluded).

    B is below A when following parents from B reaches A after at least one
    step without revisiting a node. Nodes hanging into a cycle are below
    every node of that cycle; each cycle node has all others of its cycle
    below it.
    """
    succ = successors(nodes, node, parent).checkpoint()
    state = resolve(succ)
    direct = (
        succ.where(F.col("succ").isNotNull() & (F.col("succ") != F.col("id")))
        .groupBy(F.col("succ").alias("id"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    open_ids = state.where(~F.col("done")).select("id")
    members = _cycle_members(succ, open_ids) if open_ids.limit(1).count() else None

    if members is None:
        totals = _below(succ).withColumnRenamed("below", "total_reports")
    else:
        # Cut every cycle at its members: members become roots of their in-trees.
        member_flag = members.select("id", F.lit(True).alias("_member"))
        cut = succ.join(member_flag, "id", "left").select(
            "id", F.when(F.col("_member").isNull(), F.col("succ")).alias("succ")
        )
        sizes = _below(cut)
        per_cycle = sizes.join(members, "id").groupBy("cycle").agg(F.sum(F.col("below") + 1).alias("_cycle_total"))
        totals = (
            sizes.join(members, "id", "left")
            .join(per_cycle, "cycle", "left")
            .select(
                "id",
                F.when(F.col("cycle").isNotNull(), F.col("_cycle_total") - 1)
                .otherwise(F.col("below"))
                .alias("total_reports"),
            )
        )
    return (
        succ.select("id")
        .join(direct, "id", "left")
        .join(totals, "id", "left")
        .select(
            F.col("id").alias(node),
            F.coalesce("direct_reports", F.lit(0)).cast("long").alias("direct_reports"),
            F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
        )
    )
