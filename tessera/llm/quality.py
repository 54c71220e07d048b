"""Text quality by votes of the nearest labelled documents.

A document is described by its words, by how often pairs of character classes follow each
other, and by how much its words repeat. Counts are damped and weighted by rarity, words
also by how much of the labels they explain, and a singular value decomposition of the
labelled documents gives a small latent space. The labelled
vectors are few by a documented bound and are broadcast; every document's cosines with
all of them are computed in blocks, and its nearest neighbours vote with their labels,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tokens

DIMENSIONS = 48
ITERATIONS = 10
NEIGHBOURS = 25
LABELLED = 4000
SHARPNESS = 8
CUT = 0.7


def _classes() -> np.ndarray:
    """Class of each byte: every ASCII mark is its own, letters and digits are grouped."""
    groups = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789"]
    table = np.zeros(256, dtype=np.int64)
    for number, letters in enumerate(groups, 1):
        table[list(letters.encode())] = number
    number = len(groups) + 1
    for byte in range(9, 128):
        if byte >= 32 and not table[byte] or byte in b"\t\n\r":
            table[byte] = number
            number += 1
    table[128:] = number
    return table


CLASSES = _classes()
KINDS = int(CLASSES.max()) + 1
WORD_BITS = 11
#: Places of the hashed words, after the pairs of classes and the measures of repetition.
WORDS = slice(KINDS * KINDS + 24, KINDS * KINDS + 24 + (1 << WORD_BITS))
TERMS = WORDS.stop
#: Weight of a word that explains the labels alone, against a term of another kind.
WORD_WEIGHT = 10


def term_counts(column: pa.Array) -> np.ndarray:
    """Rows of term frequencies per thousand, damped by a logarithm; zero for empty text and a single space."""
    out = np.zeros((len(column), TERMS), dtype=np.float32)
    for first, _, data, offsets in tokens.text_runs(column):
        pairs = CLASSES[data]
        pairs = pairs[:-1] * KINDS + pairs[1:]
        words, firsts = tokens.word_hashes(data, offsets)
        for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
            if b - a > 1:
                out[row, : KINDS * KINDS] = np.bincount(pairs[a : b - 1], minlength=KINDS * KINDS) * (1000 / (b - a - 1))
            own = words[firsts[row - first] : firsts[row - first + 1]]
            if len(own):
                again = float(np.mean(own[1:] == own[:-1])) if len(own) > 1 else 0.0
                single = len(np.unique(own)) / len(own)
                out[row, KINDS * KINDS + min(11, int(12 * again))] = 400
                out[row, KINDS * KINDS + 12 + min(11, int(12 * single))] = 100
                places = (tokens.mix(own) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
                out[row, WORDS] = np.bincount(places, minlength=1 << WORD_BITS) * (1000 / len(own))
    return np.log1p(out, out=out)


class NeighbourVotes:
    """Latent vectors and labels of the labelled documents."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.weights = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 0.3
        self.labels = labels.astype(np.float32)
        self.prior = float(self.labels.mean()) if len(labels) else 0.5
        self.weights[WORDS] *= WORD_WEIGHT * self._explained(counts[:, WORDS] > 0)
        self.centre = counts.mean(axis=0) * self.weights if len(counts) else np.zeros(TERMS, np.float32)
        self.axes = self._main_axes(counts)
        blocks = range(0, len(counts), 500)
        self.vectors = np.concatenate([np.zeros((0, DIMENSIONS), np.float32), *[self.place(counts[k : k + 500]) for k in blocks]])

    def _explained(self, present: np.ndarray) -> np.ndarray:
        """Share of the labels' variance that the presence of each word explains."""
        if not len(present):
            return np.zeros(present.shape[1], np.float32)
        share = present.mean(axis=0)
        together = (self.labels - self.prior) @ present / len(present)
        return (together**2 / np.maximum(share * (1 - share) * self.prior * (1 - self.prior), 1e-9)).astype(np.float32)

    def _main_axes(self, counts: np.ndarray) -> np.ndarray:
        """First right singular vectors of the weighted counts, by subspace iteration."""
        axes = np.random.default_rng(0).standard_normal((TERMS, DIMENSIONS + 16)).astype(np.float32)
        for _ in range(ITERATIONS):
            axes = np.linalg.qr(axes)[0].astype(np.float32)
            before, axes = axes, np.zeros(axes.shape)
            for start in range(0, len(counts), 500):  # one block at a time, to keep the copies small
                block = counts[start : start + 500] * self.weights - self.centre
                axes += block.T @ (block @ before)
        _, turn = np.linalg.eigh(before.T @ axes)
        return (before @ turn[:, ::-1][:, :DIMENSIONS]).astype(np.float32)

    def place(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; zero for texts without terms."""
        vectors = (counts * self.weights - self.centre) @ self.axes
        vectors[~counts.any(axis=1)] = 0
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the neighbours' weighted votes for label 1; the labels' mean for empty texts."""
        out = np.full(len(counts), self.prior)
        near = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(counts) if near else 0, 512):
            vectors = self.place(counts[start : start + 512])
            cosines = vectors @ self.vectors.T
            best = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, best, axis=1), 0).astype(np.float64) ** SHARPNESS
            total = weights.sum(axis=1)
            fine = total > 1e-12
            votes = (weights * self.labels[best]).sum(axis=1)
            out[start : start + 512][fine] = votes[fine] / total[fine]
        return np.clip(out, 0.0, 1.0)


def remainder(id_col: Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``; -1 for a null id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts, F.lit(-1))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str, text_col: str) -> tuple[pa.Array, np.ndarray]:
    """(texts, labels) of at most ``most`` labelled rows, the same rows in every run."""
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label IN (0, 1)")
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(most)
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
    table = rows.select("_id", "_text", "_label").toArrow().sort_by("_id")
    return table["_text"].combine_chunks(), table["_label"].to_numpy()


def score_quality(docs: DataFrame, model: NeighbourVotes, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score``: 0 to 1, higher where label 1 is likelier."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "score")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                scores = shared.value.score(term_counts(part.column(len(kept))))
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], pa.array(scores)], names=[*(f.name for f in kept), "score"])

    return docs.select(*[f"`{f.name}`" for f in kept], text_col).mapInArrow(run, schema)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id", text_col: str = "text", most: int = LABELLED) -> NeighbourVotes:
    """Vectors of at most ``most`` labelled documents; labels other than 0 and 1 are ignored."""
    texts, known = labelled_sample(docs, labels, label, most, id_col, text_col)
    return NeighbourVotes(term_counts(texts), known)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Labels of a fourth of the documents, marked held_out, are not learnt from.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 4) == 2
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
