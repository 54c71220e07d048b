"""Exact top-k search by inner product with the threshold algorithm.

Components are scaled and floored to integers, so scores are exact. The rows are
packed into blocks; each block keeps, for every dimension, its rows sorted by that
component. For a query the lists are read from their best end (the top where the
query's component is positive, the bottom where it is negative), a slice of all
lists at a time; every row met is scored in full once. The scores that the rows at
the reading positions could reach together bound all rows not met yet, and reading
stops once that bound is below the k-th best score found. The blocks' results are
merged per query. Queries are packed too, and each block of rows meets each block of
queries once, spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm.vectors import finite_vector, matrix, stored

SLICE = 16
SPREAD = 16


def best_rows(x: np.ndarray, order: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the k best rows of x for a query, best first, ties to smaller ids."""
    n, width = x.shape
    used = np.flatnonzero(query)
    lists = np.where(query[used] > 0, -1, 1)
    seen = np.zeros(n, dtype=bool)
    kept_ids, kept = np.zeros(0, np.int64), np.zeros(0, x.dtype)
    at = 0
    if not len(used):
        used, lists = np.array([0]), np.array([1])
    while at < n:
        to = min(n, at + SLICE)
        places = np.arange(at, to)[:, None]
        met = order[np.where(lists > 0, places, n - 1 - places), used]
        fresh = np.zeros(n, dtype=bool)
        fresh[met.ravel()] = True
        fresh &= ~seen
        seen |= fresh
        rows = np.flatnonzero(fresh)
        rows = rows[ids[rows] != own]
        kept_ids = np.concatenate([kept_ids, ids[rows]])
        kept = np.concatenate([kept, x[rows] @ query])
        best = np.lexsort((kept_ids, -kept))[:k]
        kept_ids, kept = kept_ids[best], kept[best]
        bound = (x[met[-1], used] * query[used]).sum()
        if len(kept) == k and kept[-1] > bound:
            break
        at = to
    return kept_ids, kept


def _packed(rows: DataFrame) -> DataFrame:
    """Blocks (width, ids, data) of rows (id, vector), as they are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                for start in range(0, part.num_rows, 4096):
                    block = part.slice(start, 4096)
                    data = matrix(block.column(1), int(width))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(width)]), pa.array([block.column(0).to_numpy().tobytes()]), pa.array([data.tobytes()])],
                        names=["width", "ids", "data"],
                    )

    return rows.select("id", "vector", F.size("vector").alias("width")).mapInArrow(run, "width long, ids binary, data binary")


def _searched(pairs: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                x = np.frombuffer(row["data"], np.float64).reshape(len(ids), -1)
                queries = np.frombuffer(row["query_data"], np.float64).reshape(len(own), -1)
                if np.abs(x).max() * np.abs(queries).max() * x.shape[1] >= 2**53:  # doubles would round
                    x, queries = x.astype(np.int64), queries.astype(np.int64)
                order = np.argsort(x, axis=0)
                found = [best_rows(x, order, ids, q, me, k) for q, me in zip(queries, own, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's k best other rows.

    Scores are inner products of floor(scale * component); ties go to smaller ids.
    Vectors that are null, empty or hold null or non-finite components take no part,
    and vectors of different lengths are not compared. Other columns are ignored.
    """
    folder = runtime.work_folder(vectors.sparkSession, "top-k")
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), finite_vector(F.col(vector_col)).alias("vector"), is_query.alias("asked"))
        .where("id IS NOT NULL AND vector IS NOT NULL")
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    )
    blocks = stored(_packed(rows), f"{folder}/rows").withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(SPREAD)))
    queries = stored(_packed(rows.where("asked")), f"{folder}/queries")
    queries = queries.select(
        "width", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("slot")
    )
    found = _searched(blocks.join(queries, ["width", "slot"]), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
