"""Near-duplicate vectors, found through randomised-rotation binary codes.

Vectors of one label are cut into blocks of about a thousand, near ones together,
and each pair of blocks is compared once, in one task, unless the angle between the
blocks' centres and their radii rule out any link. Every vector keeps a code, the
signs of its coordinates after a random rotation, with a correction factor: the
inner product of the code and the vector itself. Code times rotated vector, divided
by that factor, is an unbiased estimate of the cosine, and the factor also gives a
confidence bound for its error. Only pairs whose upper bound reaches the threshold
are computed again in double precision, and that result alone decides.

The bound is taken at 6 standard units, where a missed link has a chance below one
in a hundred million. Equal vectors count as one node with a multiplicity. Pairs are
never written out: a task returns link counts and one link per vector to its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm.vectors import finite_vector, matrix, stored
from tessera.operators.components import pair_components

BLOCK_ROWS = 1024
CONFIDENCE = 6.0
SLICE = 200_000


def rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rotated unit vectors, codes of +-1/sqrt(width), correction factors)."""
    turned = unit @ rotation(unit.shape[1])
    codes = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(unit.shape[1])
    return turned, codes, np.einsum("ij,ij->i", codes, turned)


def possible(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs (row of turned, row of codes) whose estimated cosine may reach the threshold."""
    estimate = (turned.astype(np.float32) @ codes.astype(np.float32).T) / factors.astype(np.float32)
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factors**2)) / factors / np.sqrt(max(1, codes.shape[1] - 1))
    return estimate + (error + 1e-5).astype(np.float32) >= threshold


def links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the pairs of rows whose cosine reaches the threshold."""
    one, two = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (left, right))
    turned = (left / one[:, None]) @ rotation(left.shape[1])
    _, codes, factors = encode(right / two[:, None])
    found = possible(turned, codes, factors, threshold)
    rows, columns = np.nonzero(found)
    for at in range(0, len(rows), SLICE):
        i, j = rows[at : at + SLICE], columns[at : at + SLICE]
        found[i, j] = np.einsum("ij,ij->i", left[i], right[j]) / (one[i] * two[j]) >= threshold
    return found


def anchors(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each linked row and column, the smallest row of its connected group."""
    none = len(found)
    rows = np.arange(len(found))
    while True:
        columns = np.where(found, rows[:, None], none).min(axis=0, initial=none)
        again = np.minimum(rows, np.where(found, columns[None, :], none).min(axis=1, initial=none))
        if np.array_equal(rows, again):
            return rows, columns
        rows = again


def _side(df: DataFrame, name: str) -> DataFrame:
    """The columns besides the label, renamed for one side of a pair."""
    return df.select("label", *[F.col(c).alias(f"{c}_{name}") for c in df.columns if c != "label"])


def _packed(nodes: DataFrame, width: int) -> DataFrame:
    """One row per block: ids, multiplicities and vectors, with centre and angular radius."""

    def run(table: pa.Table) -> pa.Table:
        x = matrix(table["vector"].combine_chunks(), width)
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        centre = unit.mean(axis=0)
        length = np.linalg.norm(centre)
        centre = centre / length if length > 1e-9 else unit[0]
        radius = float(np.arccos(np.clip(unit @ centre, -1, 1)).max())

        def pick(name: str) -> list[bytes]:
            return [table[name].combine_chunks().to_numpy().astype(np.int64).tobytes()]

        return pa.table(
            {
                "label": table["label"].slice(0, 1).combine_chunks(),
                "block": table["block"].slice(0, 1).combine_chunks(),
                "centre": [centre.tolist()],
                "radius": [radius],
                "ids": pick("node"),
                "copies": pick("copies"),
                "data": [np.ascontiguousarray(x).tobytes()],
            }
        )

    return nodes.groupBy("label", "block").applyInArrow(
        run, "label long, block long, centre array<double>, radius double, ids binary, copies binary, data binary"
    )


def _compared(pairs: DataFrame, width: int, threshold: float) -> DataFrame:
    """(node, anchor, n): links counted for each vector of a block pair, and its group's anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = [np.frombuffer(row[f"ids_{s}"], np.int64) for s in "ab"]
                copies = [np.frombuffer(row[f"copies_{s}"], np.int64) for s in "ab"]
                x = [np.frombuffer(row[f"data_{s}"], np.float64).reshape(-1, width) for s in "ab"]
                found = links(*x, threshold)
                same = row["block_a"] == row["block_b"]
                if same:
                    np.fill_diagonal(found, False)
                    found |= found.T
                rows, columns = np.flatnonzero(found.any(axis=1)), np.flatnonzero(found.any(axis=0))
                if not len(rows):
                    continue
                found = found[np.ix_(rows, columns)]
                own, other = anchors(found | np.eye(len(found), dtype=bool) if same else found)
                parts = [(ids[0][rows], ids[0][rows][own], found @ copies[1][columns])]
                if not same:
                    parts.append((ids[1][columns], ids[0][rows][other], copies[0][rows] @ found))
                node, anchor, n = (np.concatenate(c) for c in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(anchor), pa.array(n)], names=["node", "anchor", "n"])

    return pairs.mapInArrow(run, "node long, anchor long, n long")


def vector_duplicates(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    Vectors of equal label are linked when their cosine reaches ``threshold``;
    component_id is the smallest id reachable by links. Vectors that are null,
    empty, zero or hold null or non-finite components, and those without a label,
    have no links. Vectors of different lengths are not compared. Rows with a null
    id are left out; other columns are ignored.
    """
    folder = runtime.work_folder(vectors.sparkSession, "vector-duplicates")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), finite_vector(F.col(vector_col)).alias("vector")
    ).where("id IS NOT NULL")
    usable = rows.where(F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0))
    nodes = stored(
        usable.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")), f"{folder}/nodes"
    )
    found = None
    for (width,) in nodes.select(F.size("vector")).distinct().collect():
        same = nodes.where(F.size("vector") == width)
        # Vectors are ordered along a few rotated signs before they are cut into blocks.
        turn = rotation(width)
        signs = [
            F.aggregate(
                F.zip_with("vector", F.array(*[F.lit(float(v)) for v in turn[:, k]]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b
            )
            >= 0
            for k in range(min(3, width))
        ]
        cell = sum((s.cast("long") * 2**k for k, s in enumerate(signs)), F.lit(0))
        celled = same.withColumn("cell", cell)
        sizes = celled.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
        blocked = celled.join(sizes, ["label", "cell"]).withColumn(
            "block", F.col("cell") + 8 * F.pmod(F.xxhash64("node"), F.col("parts"))
        )
        packed = stored(_packed(blocked.select("label", "block", "node", "copies", "vector"), width), f"{folder}/blocks-{width}")
        outline = packed.select("label", "block", "centre", "radius")
        dot = F.aggregate(F.zip_with("centre_a", "centre_b", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        apart = F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot))) - F.col("radius_a") - F.col("radius_b")
        near = (
            _side(outline, "a")
            .join(_side(outline, "b"), "label")
            .where((F.col("block_a") <= F.col("block_b")) & (apart <= float(np.arccos(threshold)) + 1e-6))
            .select("label", "block_a", "block_b")
        )
        data = packed.select("label", "block", "ids", "copies", "data")
        pairs = near.join(_side(data, "a"), ["label", "block_a"]).join(_side(data, "b"), ["label", "block_b"])
        part = _compared(pairs, width, threshold)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
        )
    found = stored(found, f"{folder}/links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    labels = pair_components(found, "node", "anchor").withColumnRenamed("component", "smallest")
    summed = stored(
        nodes.join(counts, "node", "left")
        .join(labels, "node", "left")
        .select(
            "label", "vector", F.coalesce("smallest", "node").alias("smallest"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")
        ),
        f"{folder}/groups",
    )
    component = F.coalesce("smallest", "id")
    return rows.join(summed, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.93."""
    return vector_duplicates(spark.read.parquet(f"{root}/embeddings.parquet"))
