"""Removal of byte strings that occur more than once in a collection of texts.

Every byte covered by a string of LENGTH bytes that also starts anywhere else, in the
same text or another, is removed. Texts are cut into strings at anchors: of the grams
inside a string, the one with the smallest hash is its anchor, so equal strings have
equal anchors at equal places, and only strings around equal anchors need comparing.
The strings of one anchor lie side by side and form its context.

- An anchor gram that occurs once repeats nothing, and a context that occurs twice is
  repeated as a whole. Both are settled by counting hashes.
- Contexts that occur twice within a run of texts are settled where they are read, and only
  one of each goes on, with its number, to be compared with other runs. So a line repeated
  over and over, or a passage that many texts share, does not fill one task with its copies.
- The other contexts are gathered by anchor gram and compared through an enhanced suffix
  array: the suffixes from the anchors on are sorted, and a stack scan over the common
  prefixes of neighbours gives the tree of common-prefix intervals. All occurrences in an
  interval share its prefix. How far they also agree to the left is tested inside each
  interval: where they all do, the repeat is longer than the interval shows, and where
  they differ, it is maximal, and every occurrence gets its longest agreement with any
  other, not just with its neighbour in the array.
- A gram with very many different contexts (a line that half of all texts share) would
  overwhelm one task. Its strings are split by their place around the anchor into two
  halves, each gathered by the longer gram that all strings of that half contain, again
  and again until the groups are small. Nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm import tokens
from tessera.llm.vectors import stored

LENGTH = 200
GRAM = 32
GROUP = 500
TASK_ROWS = 10_000


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of values[i : i + width], the first of equals, for each i."""
    place_bits = np.uint64((1 << 28) - 1)
    low = (values & ~place_bits) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[: len(low) - step], low[step:])
        done += step
    return (low & place_bits).astype(np.int64)


def anchored(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, first string, last string, anchor, gram hash, context hash) of a run's anchors.

    Strings are given by their first byte in the run; a context reaches from the first
    string's start to the last one's end.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none, none
    sums = tokens.prefix_hashes(data)
    grams = np.arange(len(data) - gram + 1)
    grams = tokens.span_hashes(sums, grams, grams + gram)
    anchors = _sliding_argmin(grams, length - gram + 1)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    starts = np.flatnonzero(room >= length)
    if not len(starts):
        return none, none, none, none, none, none
    own = anchors[starts]
    cut = np.flatnonzero(own[1:] != own[:-1]) + 1
    first, last = starts[np.append(0, cut)], starts[np.append(cut - 1, len(starts) - 1)]
    at = own[np.append(0, cut)]
    context = tokens.span_hashes(sums, first, last + length)
    context = tokens.mix(context + (at - first).astype(np.uint64) * np.uint64(1000003) + (last - first).astype(np.uint64))
    return np.searchsorted(offsets, first, "right") - 1, first, last, at, grams[at].view(np.int64), context.view(np.int64)


def _anchors(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """(id, first, before, after, gram, context, copies) of the texts' anchors.

    ``before`` and ``after`` count bytes from first to the anchor and to the last string.
    There is one row for each context of a run of texts, and ``copies`` says how often the run
    holds it. Where it does so more than once, all of them are repeated: rows with 0 copies
    give the strings that this settles, as ranges without an anchor.
    """
    names = ["id", "first", "before", "after", "gram", "context", "copies"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for begin, _, data, offsets in tokens.text_runs(batch.column(1)):
                text, first, last, at, grams, contexts = anchored(data, offsets, length, gram)
                _, one, which, copies = np.unique(contexts, return_index=True, return_inverse=True, return_counts=True)
                columns = [ids[begin + text], first - offsets[text], at - first, last - first, grams, contexts]
                yield pa.RecordBatch.from_arrays([*(pa.array(c[one]) for c in columns), pa.array(copies)], names=names)
                several = np.flatnonzero(copies[which] > 1)
                if len(several):
                    # Overlapping ranges become one; those of different texts never overlap.
                    cut = np.flatnonzero(first[several[1:]] >= last[several[:-1]] + length) + 1
                    begins, ends = several[np.append(0, cut)], several[np.append(cut - 1, len(several) - 1)]
                    none = np.zeros(len(begins), np.int64)
                    columns = [columns[0][begins], columns[1][begins], none, last[ends] - first[begins], none, none, none]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def _common(rows: np.ndarray, others: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row pair, at most ``room``."""
    same = rows == others
    return np.minimum(np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1)), room)


def prefix_intervals(common: list[int], least: int) -> list[tuple[int, int, int]]:
    """(first, last, depth) of all common-prefix intervals of depth ``least`` or more.

    ``common[i]`` is the common prefix of the sorted suffixes i and i + 1.
    """
    found, stack = [], []
    for place, depth in enumerate([*common, 0]):
        first = place
        while stack and stack[-1][1] > depth:
            first, deeper = stack.pop()
            found.append((first, place, deeper))
        if depth >= least and (not stack or stack[-1][1] < depth):
            stack.append((first, depth))
    return found


def repeated_strings(keys: np.ndarray, contexts: pa.Array, before: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, the smallest and largest distance of a repeated string's start before the anchor.

    Strings are repeated when another context with the same key holds them at the same
    distance; where there are none, the largest is -1.
    """
    contexts = contexts.cast(pa.large_binary())
    n = len(contexts)
    offsets = np.frombuffer(contexts.buffers()[1], np.int64)[contexts.offset : contexts.offset + n + 1]
    data = np.frombuffer(contexts.buffers()[2], np.uint8)
    anchor, right_room = offsets[:-1] + before, np.diff(offsets) - before
    right = np.zeros((n, 8 + length), np.uint8)
    right[:, :8] = keys.astype(">i8").view(np.uint8).reshape(n, 8)
    steps = np.arange(length)
    right[:, 8:] = np.where(steps < right_room[:, None], data[np.minimum(anchor[:, None] + steps, len(data) - 1)], 0)
    left = np.where(steps < before[:, None], data[np.maximum(anchor[:, None] - 1 - steps, 0)], 0).astype(np.uint8)
    order = np.argsort(right.view(f"S{8 + length}").ravel(), kind="stable")
    right, left, before, right_room = right[order], left[order], before[order], right_room[order]
    common = _common(right[1:], right[:-1], 8 + np.minimum(right_room[1:], right_room[:-1]))
    smallest, largest = np.full(n, length), np.full(n, -1)

    def settle(rows: np.ndarray, reach: np.ndarray, depth: np.ndarray | int) -> None:
        """Strings start up to ``reach`` before the anchor and end within ``depth`` after it."""
        fine = reach + depth >= length
        np.minimum.at(smallest, rows[fine], np.maximum(0, length - (depth[fine] if isinstance(depth, np.ndarray) else depth)))
        np.maximum.at(largest, rows[fine], reach[fine])

    intervals = np.array(prefix_intervals(common.tolist(), 8 + gram), np.int64).reshape(-1, 3)
    pairs = intervals[intervals[:, 1] - intervals[:, 0] == 1]
    reach = _common(left[pairs[:, 0]], left[pairs[:, 1]], np.minimum(before[pairs[:, 0]], before[pairs[:, 1]]))
    for side in (0, 1):
        settle(pairs[:, side], reach, pairs[:, 2] - 8)
    larger = intervals[intervals[:, 1] - intervals[:, 0] > 1]
    if len(larger):
        by_left = np.empty(n, np.int64)
        by_left[np.argsort(np.ascontiguousarray(left).view(f"S{length}").ravel(), kind="stable")] = np.arange(n)
        for first, last, depth in larger.tolist():
            rows = first + np.argsort(by_left[first : last + 1])
            reach = _common(left[rows[1:]], left[rows[:-1]], np.minimum(before[rows[1:]], before[rows[:-1]]))
            settle(rows, np.maximum(np.append(reach, 0), np.append(0, reach)), depth - 8)
    back = np.empty(n, np.int64)
    back[order] = np.arange(n)
    return smallest[back], largest[back]


def _compared(units: DataFrame, length: int, gram: int) -> DataFrame:
    """(unit, low, high): the range of repeated strings of each context, compared within its key."""
    tasks = max(1, units.count() // TASK_ROWS)

    def run(table: pa.Table) -> pa.Table:
        bytes_ = table["bytes"].combine_chunks()
        low, high = repeated_strings(table["key"].to_numpy(), bytes_, table["before"].to_numpy(), length, gram)
        # Strings outside a unit's own range belong to other anchors or other halves.
        low, high = np.maximum(low, table["low"].to_numpy()), np.minimum(high, table["high"].to_numpy())
        out = pa.table({"unit": table["unit"], "low": low, "high": high})
        return out.filter(pc.less_equal(out["low"], out["high"]))

    dealt = units.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(run, "unit long, low long, high long")


def _settled(units: DataFrame, folder: str, length: int, gram: int) -> DataFrame:
    """(unit, low, high) for all contexts, splitting large groups by the strings' place."""
    parts, level = [], 0
    while True:
        sizes = units.groupBy("key").agg(F.count(F.lit(1)).alias("members"))
        small = units.join(sizes.where((F.col("members") > 1) & (F.col("members") <= GROUP)).select("key"), "key")
        parts.append(stored(_compared(small, length, gram), f"{folder}/compared-{level}"))
        large = units.join(sizes.where(F.col("members") > GROUP).select("key"), "key")
        middle = F.floor((F.col("from") + F.col("to")) / 2)
        halves = F.array(
            F.struct(F.col("from").alias("from"), middle.alias("to")), F.struct((middle + 1).alias("from"), F.col("to").alias("to"))
        )
        split = (
            large.withColumn("half", F.explode(halves))
            .where(F.col("half")["from"] <= F.col("half")["to"])
            .withColumns({"from": F.col("half")["from"], "to": F.col("half")["to"]})
            .withColumns({"low": F.greatest("low", "from"), "high": F.least("high", "to")})
            .where("low <= high")
        )

        def piece(start, end):
            return F.substring(F.col("bytes"), (F.col("before") - start + 1).cast("int"), (start + end).cast("int"))

        # Bytes that all strings of the half contain, and those that any of them contains.
        core = piece(F.col("from"), length - F.col("to"))
        split = split.select(
            "unit", F.xxhash64("gram", "from", "to", core).alias("key"), "gram", "from", "to", "low", "high",
            piece(F.col("high"), length - F.col("low")).alias("bytes"), F.col("high").alias("before"),
        )
        split = stored(split, f"{folder}/split-{level}")
        if split.isEmpty():
            break
        # Equal pieces are repeated as a whole; one of them goes on to be compared with the others.
        same = ["key", "low", "high", "bytes"]
        equal = stored(split.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min("unit").alias("unit")), f"{folder}/equal-{level}")
        parts.append(
            split.select("unit", *same).join(equal.where("n > 1").select(*same), same, "left_semi").select("unit", "low", "high")
        )
        several = equal.groupBy("key").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
        units = split.join(equal.join(several, "key").select("unit", "key"), ["unit", "key"], "left_semi")
        level += 1
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.groupBy("unit").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def repeated_spans(texts: DataFrame, folder: str, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """(id, spans): byte ranges (start, end) of each text (id, text) that are repeated; they may overlap."""
    found = stored(_anchors(texts, length, gram), f"{folder}/anchors")
    end = F.col("first") + F.col("after") + length
    settled_early = found.where("copies = 0").select("id", F.col("first").alias("start"), end.alias("end"))
    anchors = found.where("copies > 0")
    grams = (
        anchors.groupBy("gram")
        .agg(F.sum("copies").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
        .where("n > 1")
        .select("gram", (F.col("a") != F.col("b")).alias("mixed"))
    )
    shared = stored(anchors.join(grams, "gram"), f"{folder}/shared")
    whole = shared.where("NOT mixed AND copies = 1").select("id", F.col("first").alias("start"), end.alias("end"))

    mixed = shared.where("mixed")
    contexts = stored(
        mixed.groupBy("gram", "context")
        .agg(F.sum("copies").alias("n"), F.min(F.struct("id", "first", "before", "after")).alias("place"))
        .select("gram", "context", "n", "place.*", F.xxhash64("gram", "context").alias("unit")),
        f"{folder}/contexts",
    )
    wanted = contexts.groupBy("id").agg(F.collect_list(F.struct("unit", "gram", "first", "before", "after")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["unit", "gram", "first", "before", "after"]
        for batch in batches:
            for row in range(batch.num_rows):
                text = (batch.column(0)[row].as_py() or "").encode()
                places = batch.column(1)[row].values
                columns = [places.field(name) for name in names]
                pieces = [text[s : s + n + length] for s, n in zip(columns[2].to_pylist(), columns[4].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], names=[*names, "bytes"])

    pieces = texts.join(wanted, "id").select("text", "places").mapInArrow(
        cut, "unit long, gram long, first long, before long, after long, bytes binary"
    )
    units = stored(
        pieces.select(
            "unit", F.col("gram").alias("key"), "gram",
            F.lit(0).cast("long").alias("from"), F.lit(length - gram).cast("long").alias("to"),
            (F.col("before") - F.col("after")).alias("low"), F.col("before").alias("high"), "bytes", "before",
        ),
        f"{folder}/units",
    )
    settled = _settled(units, folder, length, gram)
    ranges = (
        contexts.select("gram", "context", "n", "unit")
        .join(settled, "unit", "left")
        .where("n > 1 OR low IS NOT NULL")
        .select("gram", "context", F.expr("n > 1").alias("all"), "low", "high")
    )
    anchor = F.col("first") + F.col("before")
    partly = mixed.where("copies = 1").join(ranges, ["gram", "context"]).select(
        "id",
        F.when(F.col("all"), F.col("first")).otherwise(anchor - F.col("high")).alias("start"),
        F.when(F.col("all"), end).otherwise(anchor - F.col("low") + length).alias("end"),
    )
    return settled_early.union(whole).union(partly).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per text: id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    Texts are UTF-8 bytes and null is an empty text. A removed run may begin or end inside
    a character. Ids must be unique and not null; other columns are ignored.
    """
    folder = runtime.work_folder(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts, folder, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                text = (batch.column(1)[row].as_py() or "").encode()
                spans = batch.column(2)[row].values
                if spans is None:
                    rows.append((len(text), 0, 0, text))
                    continue
                edge = np.zeros(len(text) + 1, np.int64)
                np.add.at(edge, spans.field("start").to_numpy(), 1)
                np.add.at(edge, spans.field("end").to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)] if rows else None
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (
        texts.join(spans, "id", "left")
        .mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is removed from each document of the documents table, and the SHA-256 of the rest."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
