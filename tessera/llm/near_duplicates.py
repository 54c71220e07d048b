"""Near-duplicate documents by one-permutation MinHash.

Each document's distinct word shingles are hashed once and dealt over bins by
the leading bits of the hash; the smallest hash of each bin makes the signature,
and an empty bin copies the first filled bin of its own fixed random order, so
that two documents fill it alike as often as they are similar. Groups of rows of
the signature are band keys, and documents sharing a band key are candidates.

Within a bucket of candidates only a star is compared: first every document with the
smallest member of all its buckets, which settles a large group of near copies with one
comparison per member, then each bucket's smallest member with all others that are not in
its group yet. Candidates are confirmed on their full sets.

A bucket may still hold members of several groups, above all where many documents share
a long passage but little else. These documents are brought together anew by their
rarest shingles, as many as two similar documents cannot all differ in. What is left in
common buckets after that are families of documents close to the threshold. Each family
is cut into blocks, and the shared shingles of all documents of two blocks are counted
with matrix products in one task. So no link that the bands show is missed, and pairs are
never written out.

Documents with equal sets (exact copies above all) are one node from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm import tokens
from tessera.llm.vector_duplicates import anchors
from tessera.llm.vectors import stored
from tessera.operators.components import pair_components
from tessera.operators.joins import bounded_broadcast

ROWS_PER_BAND = 10
MISSED = 1e-6
BROADCAST_IDS = 1_000_000
#: Cells in which shingles are counted to tell common from rare ones.
SLOTS = 1 << 16
BLOCK_SHINGLES = 500_000
CELL_BLOCKS = 8
COLUMNS = 2048


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes, sorted; ``np.unique`` takes several times as long on arrays as short as these."""
    hashes = np.sort(hashes)
    first = np.ones(len(hashes), dtype=bool)
    np.not_equal(hashes[1:], hashes[:-1], out=first[1:])
    return hashes[first]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each document's sorted distinct shingle hashes; fewer words than ``width`` make one shingle."""
    factors = np.random.default_rng(width).integers(1, 2**62, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for _, _, data, offsets in tokens.text_runs(column):
        words, firsts = tokens.word_hashes(data, offsets)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            rolled += words[k : k + len(rolled)] * factors[k]
        rolled = tokens.mix(rolled)
        for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if end - first >= width:
                yield _distinct(rolled[first : end - width + 1])
            elif end > first:
                whole = words[first:end] * factors[: end - first]
                yield tokens.mix(whole.sum(keepdims=True) + np.uint64(end - first))
            else:
                yield np.zeros(0, dtype=np.uint64)


class Signer:
    """Band keys of shingle sets for a similarity threshold."""

    def __init__(self, threshold: float):
        chance = threshold**ROWS_PER_BAND
        self.bands = math.ceil(math.log(MISSED) / math.log1p(-chance))
        self.bins = self.bands * ROWS_PER_BAND
        random = np.random.default_rng(self.bins)
        self.orders = random.permuted(np.tile(np.arange(self.bins, dtype=np.int16), (self.bins, 1)), axis=1)
        #: Place of each bin (row) in the order of each other bin (column).
        self.places = np.ascontiguousarray(np.argsort(self.orders, axis=1).astype(np.int16).T)
        self.factors = random.integers(1, 2**62, (self.bands, ROWS_PER_BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Band keys of a non-empty sorted set."""
        bins = ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        first = np.ones(len(bins), dtype=bool)
        np.not_equal(bins[1:], bins[:-1], out=first[1:])
        filled = np.zeros(self.bins, dtype=bool)
        filled[bins[first]] = True
        signature = np.zeros(self.bins, dtype=np.uint64)
        signature[bins[first]] = hashes[first]
        empty = np.flatnonzero(~filled)
        if 4 * len(empty) > 3 * self.bins:  # a short text: looking up its few filled bins is less than searching the orders
            nearest = self.places[bins[first]].min(axis=0)[empty]
            signature[empty] = signature[self.orders[empty, nearest]]
            empty = empty[:0]
        start, width = 0, 8
        while len(empty):
            order = self.orders[empty, start : start + width]
            hit = filled[order]
            rows, at = np.arange(len(empty)), hit.argmax(axis=1)
            found = hit[rows, at]
            signature[empty[found]] = signature[order[rows, at][found]]
            empty = empty[~found]
            start, width = start + width, 2 * width
        table = signature.reshape(self.bands, ROWS_PER_BAND) * self.factors
        return tokens.mix(table.sum(axis=1)).view(np.int64)


def _signed(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """(id, n, k1, k2, bands) of documents given as (id, text); k1 and k2 identify the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(threshold)
        for batch in batches:
            sizes, one, two, keys = [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                one.append(found.sum(dtype=np.uint64))
                two.append(tokens.mix(found).sum(dtype=np.uint64))
                if len(found):
                    keys.append(signer.keys(found))
            lengths = np.where(np.array(sizes) > 0, signer.bands, 0)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                names=["id", "n", "k1", "k2", "bands"],
            )

    return docs.mapInArrow(run, "id long, n long, k1 long, k2 long, bands array<long>")


def _confirmed(edges: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs (a, b) whose full sets are similar enough."""
    ids = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    docs = docs.join(bounded_broadcast(ids, BROADCAST_IDS), "id", "left_semi")
    pairs = (
        edges.join(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, keep = batch.slice(start, 500), []
                for one, other in zip(shingle_sets(part.column(2), width), shingle_sets(part.column(3), width), strict=True):
                    both = np.concatenate([one, other])
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * shared >= percent * (len(both) - shared))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a long, b long")


def _by_rare_shingles(docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """(id, n, bucket): each document's rarest shingles, in an order by frequency that all documents share."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch.column(1), width):
                np.add.at(counts, (found >> np.uint64(40)) % np.uint64(SLOTS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    rows = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect()
    common = np.zeros(SLOTS, np.int64)
    for slot, n in rows:
        common[slot] = n

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept = [], []
            for found in shingle_sets(batch.column(1), width):
                order = np.lexsort((found, common[(found >> np.uint64(40)) % np.uint64(SLOTS)]))
                kept.append(found[order[: len(found) - -(-percent * len(found) // 100) + 1]].view(np.int64))
                sizes.append(len(found))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in kept])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*kept, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), lists], names=["id", "n", "buckets"])

    # Stored, because the buckets are read twice: to find the mixed ones and to list their members.
    found = stored(docs.mapInArrow(rarest, "id long, n long, buckets array<long>"), f"{folder}/rarest")
    return found.select("id", "n", F.explode("buckets").alias("bucket"))


def _tops(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) when every node has one link at most, to a smaller one: follow it to the end."""
    tops = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    for step in range(64):  # each step doubles the way
        above = tops.select(F.col("node").alias("component"), F.col("component").alias("top"))
        tops = stored(tops.join(above, "component", "left").select("node", F.coalesce("top", "component").alias("component"), F.col("top").alias("moved")), f"{folder}/tops-{step}")
        if tops.where("moved IS NOT NULL").isEmpty():
            break
        tops = tops.drop("moved")
    tops = tops.select("node", "component")
    return tops.union(tops.select("component", "component").distinct())


def _joined(labels: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """The labels after new links: only the groups that these links join are looked at."""
    for end in ("a", "b"):
        named = labels.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        links = links.join(named, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
    merged = pair_components(links, "group_a", "group_b").select(F.col("node").alias("old"), F.col("component").alias("new"))
    merged = stored(merged, f"{path}-merged")
    moved = labels.join(merged, F.col("component") == F.col("old"), "left").select("node", F.coalesce("new", "component").alias("component"))
    fresh = merged.join(labels.select(F.col("node").alias("old")), "old", "left_anti")
    return stored(moved.union(fresh), path)


def _still_open(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members (bucket, id, n) of buckets with more than one group, with their group's label."""
    named = members.join(labels.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "bucket", "id", "n", F.coalesce("component", "id").alias("label")
    )
    mixed = named.groupBy("bucket").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l != h")
    return named.join(mixed.select("bucket"), "bucket")


def linked_sets(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the pairs of sets that are similar enough."""
    sizes, names = [np.array([len(x) for x in side]) for side in (left, right)], [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(_distinct(names[0]), _distinct(names[1]), assume_unique=True)
    shared = np.zeros((len(left), len(right)), np.float32)
    # Each side's common shingles as (column, row), in the order of the columns, so that a slice fills a table.
    cells = []
    for size, name in zip(sizes, names, strict=True):
        at = np.searchsorted(common, name)
        hit = np.flatnonzero(common[np.minimum(at, len(common) - 1)] == name) if len(common) else at[:0]
        hit = hit[np.argsort(at[hit])]
        cells.append((at[hit], np.repeat(np.arange(len(size)), size)[hit]))
    # A shingle of one set on each side counts for this pair only; most of a family's shingles are such ones, and need no product.
    single = np.logical_and(*[np.bincount(columns, minlength=len(common)) == 1 for columns, _ in cells])
    np.add.at(shared, tuple(rows[single[columns]] for columns, rows in cells), 1)
    numbers = np.cumsum(~single) - 1
    cells = [(numbers[columns[~single[columns]]], rows[~single[columns]]) for columns, rows in cells]
    for start in range(0, len(common) - int(single.sum()), COLUMNS):
        tables = []
        for size, (columns, rows) in zip(sizes, cells, strict=True):
            part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
            table = np.zeros((len(size), COLUMNS), np.float32)
            table[rows[part], columns[part] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return 100 * shared >= percent * (sizes[0][:, None] + sizes[1][None, :] - shared)


def _family_links(members: DataFrame, docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """(a, b): links that join the similar documents of each family, found block by block."""
    first = members.groupBy("bucket").agg(F.min("id").alias("first"))
    family = pair_components(members.join(first, "bucket"), "id", "first").withColumnRenamed("node", "id")
    sized = stored(members.select("id", "n").distinct().join(family, "id"), f"{folder}/family")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    dealt = sized.join(parts, "component").select("id", "component", F.pmod(F.xxhash64("id"), F.col("parts")).alias("block"))

    def pack(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"], width))
        row = [np.array([len(x) for x in sets]).tobytes(), np.concatenate(sets).tobytes()]
        named = table.select(["component", "block"]).slice(0, 1)
        columns = [table["id"].to_numpy().tobytes(), *row]
        for name, value in zip(("ids", "sizes", "sets"), columns, strict=True):
            named = named.append_column(name, pa.array([value], pa.binary()))
        return named

    rows = docs.join(bounded_broadcast(dealt, BROADCAST_IDS), "id").select("component", "block", "id", "text")
    blocks = stored(
        rows.groupBy("component", "block").applyInArrow(pack, "component long, block long, ids binary, sizes binary, sets binary"), f"{folder}/blocks"
    )
    # Blocks meet in cells of a few blocks by a few, so that the pairs of one family are spread over many tasks.
    cells = F.floor((F.col("parts") - 1) / CELL_BLOCKS)
    own = F.floor(F.col("block") / CELL_BLOCKS)
    blocks = blocks.join(parts, "component")
    one, two = (
        blocks.select(F.col("component").alias("family"), own.alias(mine), F.explode(F.sequence(*others)).alias(theirs), *[F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "sizes", "sets")])
        for s, mine, theirs, others in (("a", "row", "column", (own, cells)), ("b", "column", "row", (F.lit(0).cast("long"), own)))
    )

    def opened(row: dict, side: str) -> tuple[np.ndarray, list[np.ndarray]]:
        ends = np.cumsum(np.frombuffer(row[f"sizes_{side}"], np.int64))
        return np.frombuffer(row[f"ids_{side}"], np.int64), np.split(np.frombuffer(row[f"sets_{side}"], np.uint64), ends[:-1])

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for row in left.to_pylist():
            ids, sets = opened(row, "a")
            for other_row in right.to_pylist():
                if row["block_a"] <= other_row["block_b"]:
                    other_ids, other_sets = opened(other_row, "b")
                    own, other = anchors(linked_sets(sets, other_sets, percent))
                    linked = other < len(ids)
                    a, b = np.concatenate([ids, other_ids[linked]]), np.concatenate([ids[own], ids[other[linked]]])
                    found.append((a[a != b], b[a != b]))
        return pa.table({name: np.concatenate(side) for name, side in zip("ab", zip(*found, strict=True), strict=True)})

    cell = ["family", "row", "column"]
    return one.groupBy(*cell).cogroup(two.groupBy(*cell)).applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles
    of the two; component_id is the smallest id reachable by links and kept marks
    the document with that id. Null, empty and blank texts have no shingles and
    are linked with nothing. Rows with a null id are left out, and ids are taken
    as unique. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    folder = runtime.work_folder(spark, "near-duplicates")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    signed = stored(_signed(docs, width, percent / 100), f"{folder}/signed")
    sets = ["n", "k1", "k2"]
    nodes = signed.where("n > 0").groupBy(*sets).agg(F.min("id").alias("node"))
    nodes = stored(nodes, f"{folder}/nodes")

    banded = signed.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").select("id", "n", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(banded.join(shared.select("bucket"), "bucket").withColumn("label", F.col("id")), f"{folder}/members-0")

    for step in (0, 1):
        centres = members.groupBy("bucket").agg(F.min(F.struct("id", "n", "label")).alias("centre"))
        candidates = members.join(centres, "bucket").where(
            (F.col("centre.label") != F.col("label"))
            & (100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n"))  # or the sizes alone rule a link out
        )
        if step == 0:
            candidates = candidates.groupBy("id").agg(F.min("centre").alias("centre"))
        candidates = stored(candidates.select(F.col("centre.id").alias("a"), F.col("id").alias("b")).distinct(), f"{folder}/candidates-{step}")
        found = stored(_confirmed(candidates, docs, width, percent), f"{folder}/links-{step}")
        labels = _joined(labels, found, f"{folder}/labels-1") if step else stored(_tops(found, folder), f"{folder}/labels-0")
        rest = members.drop("label")
        if step == 1:  # the centres have met all others of their buckets
            rest = rest.join(centres.select("bucket", F.col("centre.id").alias("id")), ["bucket", "id"], "left_anti")
        members = stored(_still_open(rest, labels), f"{folder}/members-{step + 1}")
    if not members.isEmpty():
        ids = members.select("id").distinct()
        open_docs = docs.join(bounded_broadcast(ids, BROADCAST_IDS), "id", "left_semi").select("id", "text")
        members = stored(_still_open(_by_rare_shingles(open_docs, width, percent, folder), labels), f"{folder}/families")
    if not members.isEmpty():
        links = stored(_family_links(members, docs, width, percent, folder), f"{folder}/links-2")
        labels = _joined(labels, links, f"{folder}/labels-2")

    component = F.coalesce("component", "node", "id")
    return (
        signed.select("id", *sets)
        .join(nodes, sets, "left")
        .join(labels.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            component.alias("component_id"),
            (F.col("id") == component).alias("kept"),
        )
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents table: three-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=3, percent=85)
