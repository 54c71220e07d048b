"""Packing documents into training sequences of several permitted lengths.

A document counts its words and one end mark as tokens. Documents longer than the
largest permitted length are cut into pieces of that length and a rest, so nothing is
truncated. Pieces are dealt over shards of about a million tokens by a hash, and each
shard is packed in one task by variable-capacity best fit: pieces are placed from the
longest to the shortest, each into the open sequence with the least room that still
holds it. When none does, a new sequence is opened with the length whose cost for each
token is least, judged by how far all pieces still to come could fill it. At the end
every sequence takes the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import runtime
from tessera.llm import tokens
from tessera.llm.vectors import stored

LENGTHS = (512, 1024, 2048, 4096, 8192)
SHARD_TOKENS = 1_000_000


def word_counts(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` with ``name``, the words of ``text_col``, in that column's place; 0 for null.

    Words are runs of characters other than space and 0x09-0x0D. They are counted in
    whole batches, which is steadier than a regular expression on every text.
    """
    kept = [f for f in docs.schema.fields if f.name != text_col]
    schema = T.StructType([*kept, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.zeros(batch.num_rows, np.int64)
            for first, end, data, offsets in tokens.text_runs(batch.column(len(kept))):
                sizes[first:end] = np.diff(tokens.word_spans(data, offsets)[2])
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(sizes)], names=schema.names)

    return docs.select(*[f"`{f.name}`" for f in kept], f"`{text_col}`").mapInArrow(run, schema)


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence: linear layers, and attention that grows with the square."""
    return length + length * length / 32_768


def room_left(room: int, start: int, falling: list[int], sums: list[int]) -> int:
    """What stays free when the pieces from ``start`` on fill ``room``, each taken if it still fits.

    ``falling`` holds the negated sizes and ``sums`` the total size before each piece. Pieces
    in a row are taken at once. After each such row less than half the room is left, so there
    are few of them.
    """
    while room:
        start = max(start, bisect_left(falling, -room))
        if start >= len(falling):
            break
        end = bisect_right(sums, sums[start] + room) - 1
        room -= sums[end] - sums[start]
        start = end
    return room


def best_fit(sizes: list[int], lengths: tuple[int, ...]) -> tuple[list[int], list[int], list[int]]:
    """(sequence of each piece, its position there, length of each sequence) for sizes in falling order."""
    lengths = tuple(sorted(lengths))
    falling, sums = [-s for s in sizes], list(accumulate(sizes, initial=0))
    rooms: list[tuple[int, int]] = []
    bins, positions, used, room_of = [], [], [], []
    for i, size in enumerate(sizes):
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            _, number = rooms.pop(at)
        else:
            best = None
            for length in lengths:
                if length < size:
                    continue
                price = sequence_cost(length) / (length - room_left(length - size, i + 1, falling, sums))
                if best is None or price < best[0]:
                    best = price, length
            number = len(used)
            used.append(0)
            room_of.append(best[1])
        bins.append(number)
        positions.append(used[number])
        used[number] += size
        room = room_of[number] - used[number]
        if room:
            insort(rooms, (room, number))
    return bins, positions, [lengths[bisect_left(lengths, u)] for u in used]


def pack(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, first_token, n_tokens, sequence_id, sequence_length, position.

    Null, empty and blank texts are one end mark. Repeated rows are packed as often
    as they occur; rows with a null id are packed too. Other columns are ignored.
    """
    top = max(lengths)
    sized = word_counts(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "text", "words")
    sized = stored(sized.select("id", (F.col("words") + 1).alias("tokens")), runtime.work_folder(docs.sparkSession, "packing"))
    total = sized.agg(F.sum("tokens")).first()[0] or 0
    shards = max(1, round(total / SHARD_TOKENS))
    pieces = sized.select(
        "id", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(top).cast("long"))).alias("first_token")
    ).select(
        "id",
        "first_token",
        F.least(F.lit(top).cast("long"), F.col("tokens") - F.col("first_token")).alias("n_tokens"),
        F.pmod(F.xxhash64("id", "first_token"), F.lit(shards)).alias("shard"),
    )

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("id", "ascending"), ("first_token", "ascending")])
        bins, positions, chosen = best_fit(table["n_tokens"].to_pylist(), lengths)
        number = np.array(bins, np.int64)
        shard = table["shard"][0].as_py()
        return table.select(["id", "first_token", "n_tokens"]).append_column(
            "sequence_id", pa.array(number * shards + shard)
        ).append_column("sequence_length", pa.array(np.array(chosen, np.int64)[number])).append_column(
            "position", pa.array(np.array(positions, np.int64))
        )

    packed = pieces.groupBy("shard").applyInArrow(
        run, "id long, first_token long, n_tokens long, sequence_id long, sequence_length long, position long"
    )
    return packed.withColumnRenamed("id", id_col)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The documents table packed into sequences of 512 to 8192 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
