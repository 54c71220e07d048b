"""A Merkle tree over a dataset, with a proof for every row.

Each source has a tree over its documents in order of their ids, and one more tree over
the sources leads to the root. Every three neighbouring nodes have one parent.

A tree is rolled up in blocks of up to 729 nodes. A node's place in its block is written
in base 3, one column a digit; grouping by all digits but the last makes the parents,
each holding its children as structs, and so on until one nested struct holds the whole
block. All of that happens in the task that holds the block. The tops of the blocks are
the nodes of the next round, so a source of any size takes few rounds and no task holds
more than its blocks. On the way down, each block learns what lies above it, and a
transform of its nested structs writes the proofs of its nodes, which an explode hands
out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm.vectors import stored
from tessera.operators.joins import bounded_broadcast

FANOUT = 3
DIGITS = 6
BLOCK = FANOUT**DIGITS
BROADCAST_ROWS = 200_000
STEPS = "array<struct<left:string,right:string>>"


def field(value: Column) -> Column:
    """A value as hashed: ``-`` for null, else its number of bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _places(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds ``place`` (from 0, in ``order`` within ``tree``) and ``size``, the nodes of the tree.

    Rows are sorted over all tasks, so a tree that holds most rows spans many of them.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    placed = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = placed.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id())
    placed = stored(placed, f"{folder}/sorted")
    # A tree has one row for each task that holds some of it; inside a task its nodes are neighbours.
    parts = placed.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(
        F.col("tree").alias("t"), F.col("part").alias("p"), (F.coalesce(before, F.lit(0)) - F.col("start")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    starts = stored(starts, f"{folder}/starts")
    here = F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p"))
    return placed.join(bounded_broadcast(starts, BROADCAST_ROWS), here).select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, size, block, node): each block of nodes (tree, size, place, hash, item) as one nested struct."""
    digits = [F.floor(F.col("place") / FANOUT**k) % FANOUT for k in range(DIGITS)]
    rows = nodes.select(
        "tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), *[d.alias(f"digit{k}") for k, d in enumerate(digits)], F.struct("hash", "item").alias("node")
    ).repartition("tree", "block")
    for level in range(DIGITS):
        keys = ["tree", "size", "block", *[f"digit{k}" for k in range(level + 1, DIGITS)]]
        kids = F.array_sort(F.collect_list(F.struct(f"digit{level}", "node")))
        rows = rows.groupBy(*keys).agg(F.transform(kids, lambda kid: kid["node"]).alias("kids"))
        # A tree that is down to one node grows no further.
        top = F.when(F.col("size") > FANOUT**level, digest(F.array_join("kids.hash", ""))).otherwise(F.col("kids")[0]["hash"])
        rows = rows.select(*keys, F.struct(top.alias("hash"), "kids").alias("node"))
    return rows


def _paths(node: Column, size: Column, levels: int) -> Column:
    """(item, path) of all nodes at the bottom of a nested struct; a path lists the siblings' digests upwards."""
    if not levels:
        return F.array(F.struct(node["item"].alias("item"), F.array().cast(STEPS).alias("path")))
    kids = node["kids"]

    def below(kid: Column, place: Column) -> Column:
        left, right = F.slice(kids, F.lit(1), place), F.slice(kids, place + 2, F.lit(FANOUT))
        step = F.struct(F.array_join(left["hash"], "").alias("left"), F.array_join(right["hash"], "").alias("right"))
        steps = F.when(size > FANOUT ** (levels - 1), F.array(step)).otherwise(F.array().cast(STEPS))
        return F.transform(_paths(kid, size, levels - 1), lambda leaf: F.struct(leaf["item"].alias("item"), F.concat(leaf["path"], steps).alias("path")))

    return F.flatten(F.transform(kids, below))


def _grown(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The blocks of every round, the last with one block for each tree."""
    rounds = [stored(_blocks(nodes), f"{folder}/round-0")]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        tops = rounds[-1].select("tree", size, F.col("block").alias("place"), "node.hash", F.col("block").alias("item"))
        rounds.append(stored(_blocks(tops), f"{folder}/round-{len(rounds)}"))
    return rounds


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, item, path, ...) of all nodes; ``above`` has each tree's ``path`` to the root and what else its nodes carry."""
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("item", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        a, b = blocks.alias("a"), above.alias("b")
        joined = a.join(b, F.col("a.tree").eqNullSafe(F.col("b.tree")) & (F.col("a.block") == F.col("b.item")))
        leaves = joined.select("a.tree", "b.path", *carried, F.explode(_paths(F.col("node"), F.col("size"), DIGITS)).alias("leaf"))
        above = leaves.select("tree", "leaf.item", F.concat("leaf.path", "path").alias("path"), *carried)
    return above


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
    changed: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per document: id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``columns`` are hashed into a document's leaf; the first is the id and the second the
    source. ``subroot`` is the top of the source's tree. ``proof_sha256`` is the digest of
    the siblings' digests from the leaf to the root. ``folded_root`` is the root that this
    proof gives for the document as it stands after ``changed``, new values by column name;
    ``verified`` says whether it is the true one. A null source is a source of its own.
    Null ids come first, and documents with one id are ordered by their digests. Other
    columns are ignored.
    """
    folder = runtime.work_folder(docs.sparkSession, "manifest")
    changed = changed or {}
    id_col, source_col = columns[:2]
    leaf = digest(*[field(F.col(c)) for c in columns])
    now = digest(*[field(changed.get(c, F.col(c))) for c in columns])
    leaves = stored(docs.select(F.col(source_col).alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"), now.alias("now")), f"{folder}/leaves")
    nodes = _places(leaves, ["id", "hash", "now"], f"{folder}/documents")
    trees = _grown(nodes.select("tree", "size", "place", "hash", F.struct("id", "hash", "now").alias("item")), f"{folder}/documents")
    tops = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "node.hash")
    sources = _places(tops, ["source"], f"{folder}/sources")
    whole = _grown(sources.select("tree", "size", "place", "hash", F.struct("source", "hash").alias("item")), f"{folder}/sources")
    root = whole[-1].select("tree", F.array().cast(STEPS).alias("path"), F.col("node.hash").alias("root"))
    above = _proofs(whole, root).select(F.col("item.source").alias("tree"), "path", F.col("item.hash").alias("subroot"), "root")
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("item.now"), lambda node, s: digest(s["left"], node, s["right"]))
    return (
        _proofs(trees, above)
        .select(F.col("item.id").alias(id_col), F.col("item.hash").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def documents_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proofs for the documents table, checked against copies of which half have lost their line breaks."""
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return build_manifest(spark.read.parquet(f"{root}/documents.parquet"), changed={"text": text})
