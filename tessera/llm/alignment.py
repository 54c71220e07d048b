"""How the tokens of two vocabularies line up over the same texts.

Vocabulary A is byte-level and reads a space and the text; vocabulary B is made of pieces
and puts that space there itself. Both cut the same bytes into tokens. Offsets at which
tokens of both end cut a text into groups, and two tokens are linked where their bytes
overlap.

Most groups are one token of A and one of B with the same bytes. An array from each A id
to the B id with its bytes, made once, tells them apart, and their links are counted in
vectors as long as the vocabulary. Only the links of other groups are shuffled by pair.

The links of each document are stored with it. Once all are counted, a second pass over
them adds up their counts. The vectors and the most frequent other pairs, up to a fixed
number, travel to all tasks; links of rarer pairs are joined with the table of pairs. None
of these has many rows, so no key is hot.

Words repeat, so tokens are found once for each chunk of text between places where
tokens of both vocabularies always end.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm import vocabularies
from tessera.llm.vectors import stored

KEPT_CHUNKS = 100_000
RUN_CHARACTERS = 500_000
SCORED_ROWS = 500
FREQUENT_PAIRS = 1_000_000
DOCUMENT, EXACT, SAME_BYTES, OTHER = 0, 1, 2, 3
ROWS = (
    "kind int, a int, b int, n long, "
    "id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
)


def spelled(values: list[bytes], ids: list[list[int]], texts: list[bytes]) -> np.ndarray:
    """Whether each list of ids stands for exactly its text."""
    return np.array([b"".join([values[t] for t in own]) == text for own, text in zip(ids, texts, strict=True)], bool)


class Alignment:
    """Tokens, groups and links of the chunks met so far; chunk ``c`` stands for a space and ``c``.

    Attributes by chunk are ``n_a``, ``n_b``, ``n_groups`` and ``groups``, its groups as text;
    ``fits`` says whether the tokens of both vocabularies spell the chunk. Links are flat:
    ``a``, ``b``, ``owner`` (the chunk) and ``kind``.
    """

    def __init__(self, a_file: bytes, b_file: bytes):
        self.a_tokenizer = vocabularies.byte_tokenizer(a_file, True)
        self.b_tokenizer = vocabularies.piece_tokenizer(b_file)
        patterns = {vocabularies.cut_pattern(f) for f in (a_file, b_file)}
        self.cut = patterns.pop() if len(patterns) == 1 else vocabularies.WHOLE
        self.a_bytes, self.b_bytes = vocabularies.byte_values(a_file), vocabularies.byte_values(b_file)
        self.a_sizes, self.b_sizes = (np.array([len(b) for b in v], np.int64) for v in (self.a_bytes, self.b_bytes))
        b_id = {value: i for i, value in reversed(list(enumerate(self.b_bytes))) if value}
        self.same = np.array([b_id.get(value, -1) for value in self.a_bytes], np.int64)
        # Each id as text, with what may follow it: another of its side, the other side, the next group.
        longest = max(len(self.a_bytes), len(self.b_bytes))
        self.written = {mark: np.array([f"{i}{mark}" for i in range(longest)], object) for mark in ",|;"}
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.fits = np.zeros(0, bool)
        self.n_a = self.n_b = self.n_groups = np.zeros(0, np.int64)
        self.a = self.b = self.owner = self.kind = np.zeros(0, np.int64)

    def chunks(self, text: str) -> list[str]:
        first, *rest = self.cut.split(f" {text}")
        return [first[1:], *rest] if first else rest

    def learn(self, chunks: list[str]) -> None:
        """Find the tokens of new chunks."""
        a_ids = [e.ids for e in self.a_tokenizer.encode_batch_fast([f" {c}" for c in chunks], add_special_tokens=False)]
        b_ids = self.b_tokenizer.encode(chunks, num_threads=1)
        own = [f" {c}".encode() for c in chunks]
        fits = spelled(self.a_bytes, a_ids, own) & spelled(self.b_bytes, b_ids, own)
        for i in np.flatnonzero(~fits).tolist():
            a_ids[i] = b_ids[i] = []
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_ids, b_ids))
        a, b = (np.array(list(chain.from_iterable(side)), np.int64) for side in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        # A shared end stands in both sorted lists, so it is next to itself in the sorted whole.
        both = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = both[1:] == both[:-1]
        ends, cuts = both[1:][again], both[np.concatenate([[True], ~again])[: len(both)]]
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        in_a, in_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        # Between two neighbouring ends of either side lie bytes of one token of each: that is one link.
        link_a, link_b, group = a[np.searchsorted(a_ends, cuts)], b[np.searchsorted(b_ends, cuts)], np.searchsorted(ends, cuts)
        same = self.same[link_a] == link_b
        kind = np.where(same, np.where((in_a[group] == 1) & (in_b[group] == 1), EXACT, SAME_BYTES), OTHER)
        a_owner = np.repeat(np.arange(len(chunks)), n_a)
        owner = a_owner[np.searchsorted(a_ends, cuts)]
        # Groups as text: the tokens of A, then those of B, group by group.
        text = np.empty(len(a) + len(b), object)
        a_last, b_last = a_ends == ends[a_group], b_ends == ends[b_group]
        text[np.arange(len(a)) + np.concatenate([[0], np.cumsum(in_b)])[a_group]] = np.where(a_last, self.written["|"][a], self.written[","][a])
        text[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = np.where(b_last, self.written[";"][b], self.written[","][b])
        borders = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        text = text.tolist()

        known = len(self.number)
        self.number.update(zip(chunks, range(known, known + len(chunks)), strict=True))
        self.groups += ["".join(text[s:e]) for s, e in zip(borders, borders[1:])]
        self.fits = np.concatenate([self.fits, fits])
        n_groups = np.bincount(a_owner[a_last], minlength=len(chunks))
        for name, new in (("n_a", n_a), ("n_b", n_b), ("n_groups", n_groups), ("a", link_a), ("b", link_b), ("owner", owner + known), ("kind", kind)):
            setattr(self, name, np.concatenate([getattr(self, name), new]))

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(chunks of all texts, number of chunks of each); texts that do not fit have none."""
        parts = [self.chunks(text) if text else [] for text in texts]
        new = set().union(*parts).difference(self.number)
        if new:
            self.learn(list(new))
        sizes = np.array([len(p) for p in parts], np.int64)
        numbers = np.array(list(map(self.number.__getitem__, chain.from_iterable(parts))), np.int64)
        row = np.repeat(np.arange(len(texts)), sizes)
        wrong = np.zeros(len(texts), bool)
        wrong[row[~self.fits[numbers]]] = True
        return numbers[~wrong[row]], np.where(wrong, 0, sizes)


@lru_cache(maxsize=1)
def alignment(a_file: bytes, b_file: bytes) -> Alignment:
    """Tasks that run one after the other in a process share the chunks they have met."""
    return Alignment(a_file, b_file)


def _aligned(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """A row for each document with its links, and the links counted within each task.

    A link is written as its A id when the B id has the same bytes, else as a number of
    its own beyond these ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = alignment(*files)
        length, width = len(aligned.same), len(aligned.b_bytes)
        code = np.uint32 if length * (width + 1) < 2**32 else np.uint64
        seen = np.zeros(len(aligned.number), np.int64)

        def rows(**columns) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields], schema=fields
            )

        def counted() -> pa.RecordBatch:
            times = seen[aligned.owner]
            exact = (aligned.kind == EXACT) & (times > 0)
            vector = np.bincount(aligned.a[exact], times[exact], length).astype(np.int64)
            found = np.flatnonzero(vector)
            rest = (aligned.kind != EXACT) & (times > 0)
            pairs, place = np.unique(aligned.a[rest] * width + aligned.b[rest], return_inverse=True)
            n = np.bincount(place, times[rest], len(pairs)).astype(np.int64)
            a, b = np.concatenate([found, pairs // width]), np.concatenate([aligned.same[found], pairs % width])
            kind = np.where(aligned.same[a] == b, SAME_BYTES, OTHER)
            kind[: len(found)] = EXACT
            return rows(kind=kind, a=a, b=b, n=np.concatenate([vector[found], n]))

        for batch in batches:
            for first, texts in vocabularies.text_batches([t or "" for t in batch.column(1).to_pylist()], RUN_CHARACTERS):
                numbers, sizes = aligned.read(texts)
                seen = np.bincount(numbers, minlength=len(aligned.number)) + np.pad(seen, (0, len(aligned.number) - len(seen)))
                ends = np.concatenate([[0], np.cumsum(sizes)])
                n_links = aligned.n_a + aligned.n_b - aligned.n_groups
                n_a, n_b, n_groups, links = (np.concatenate([[0], np.cumsum(v[numbers])])[ends] for v in (aligned.n_a, aligned.n_b, aligned.n_groups, n_links))
                # The links of a text are those of its chunks, one run for each.
                own = n_links[numbers]
                before = (np.cumsum(n_links) - n_links)[numbers] - (np.cumsum(own) - own)
                at = np.repeat(before, own) + np.arange(own.sum())
                written = np.where(aligned.kind == OTHER, length + aligned.a * width + aligned.b, aligned.a).astype(code)[at].tobytes()
                groups = ["".join(map(aligned.groups.__getitem__, numbers[s:e].tolist()))[:-1] for s, e in zip(ends.tolist(), ends[1:].tolist())]
                size = np.dtype(code).itemsize
                yield rows(
                    kind=np.full(len(texts), DOCUMENT),
                    id=batch.column(0).slice(first, len(texts)),
                    n_a=np.diff(n_a),
                    n_b=np.diff(n_b),
                    n_groups=np.diff(n_groups),
                    groups_sha256=[hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups],
                    links=[written[s * size : e * size] for s, e in zip(links.tolist(), links[1:].tolist())],
                )
                if len(seen) > KEPT_CHUNKS:
                    yield counted()
                    aligned.forget()
                    seen = np.zeros(0, np.int64)
        yield counted()

    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, types[kind]) for name, kind in (column.split(" ") for column in ROWS.split(", "))])
    return docs.select("id", "text").mapInArrow(run, ROWS)


def _vector(rows: DataFrame, key: str, value, length: int) -> np.ndarray:
    """One value for each id; there are at most as many rows as the vocabulary has ids."""
    table = rows.groupBy(key).agg(value.alias("value")).toArrow()
    out = np.zeros(length, np.int64)
    out[table[key].to_numpy()] = table["value"].to_numpy()
    return out


def _scored(docs: DataFrame, exact: np.ndarray, best_of_same: np.ndarray, codes: np.ndarray, counts: np.ndarray, best: np.ndarray) -> DataFrame:
    """Adds the sums over links, and lists the links whose counts are not at hand.

    ``exact`` counts the pairs with the same bytes by A id and ``counts`` the pairs of the
    sorted ``codes``; ``best_of_same`` and ``best`` say which have their B id's highest count.
    """
    kept = ["id", "n_a", "n_b", "n_groups", "groups_sha256"]
    code = np.uint32 if codes[-1] < 2**32 else np.uint64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, SCORED_ROWS) for b in batches for start in range(0, b.num_rows, SCORED_ROWS)):
            column = batch.column(len(kept))
            n = np.array([len(v) for v in column.to_pylist()], np.int64) // np.dtype(code).itemsize
            links = np.frombuffer(b"".join(column.to_pylist()), code)
            same = links < len(exact)
            other = links[~same]
            place = np.searchsorted(codes, other)
            at_hand = codes[place] == other
            count, highest = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
            count[same], highest[same] = exact[links[same]], best_of_same[links[same]]
            count[~same], highest[~same] = np.where(at_hand, counts[place], 0), at_hand & best[place]
            ends = np.concatenate([[0], np.cumsum(n)])
            sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(v)])[ends])) for v in (highest, count)]
            away = np.zeros(len(links), np.int64)
            away[~same] = ~at_hand
            offsets = np.concatenate([[0], np.cumsum(away)])[ends]
            rare = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(other[~at_hand].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *sums, rare], names=[*kept, "n_best", "count_sum", "rare"])

    schema = "id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long, rare array<long>"
    return docs.select(*kept, "links").mapInArrow(run, schema)


def _with_rare(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the links of pairs that do not travel to all tasks: by their bound, none of them has many."""
    links = scored.select("row", F.explode("rare").alias("code")).join(pairs, "code")
    sums = links.groupBy("row").agg(F.sum("n").alias("more"), F.count(F.when(F.col("best"), 1)).alias("more_best"))
    return (
        scored.join(sums, "row", "left")
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
    )


def align(docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``a_path`` is a byte-level .json tokenizer and ``b_path`` a .model of pieces that puts a
    space before the text. A pair of ids counts its links in all texts. ``n_best`` are the
    document's links whose pair has the highest count of all pairs with that B id, and
    ``count_sum`` is the sum of the counts over its links. ``groups_sha256`` is the digest of
    the groups written as ``a1,a2|b1;a3|b2,b3``. Texts that are null, empty or not spelled by
    both vocabularies have zeros and an empty digest, and their links count nowhere.
    Repeated rows and rows with a null id each get their row. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = runtime.work_folder(spark, "alignment")
    files = vocabularies.token_file(a_path), vocabularies.token_file(b_path)
    text = F.when(F.is_valid_utf8(text_col), F.col(text_col)).alias("text")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text)
    rows = stored(_aligned(docs, files), f"{folder}/rows")
    same, width = alignment(*files).same, len(alignment(*files).b_bytes)

    total = F.sum("n")
    irregular = rows.where(F.col("kind").isin(SAME_BYTES, OTHER)).groupBy("kind", "a", "b").agg(total.alias("n"))
    pairs = stored(irregular, f"{folder}/pairs")
    other = pairs.where(F.col("kind") == OTHER)
    exact = _vector(rows.where(F.col("kind") == EXACT), "a", total, len(same)) + _vector(pairs.where(F.col("kind") == SAME_BYTES), "a", total, len(same))
    best = _vector(other, "b", F.max("n"), width)
    np.maximum.at(best, same[same >= 0], exact[same >= 0])

    # The lowest power of two above which no more pairs lie than may travel to all tasks.
    power = F.floor(F.log2("n")).cast("int")
    frequent, least = 0, 0
    for row in sorted(other.groupBy(power.alias("power")).count().collect(), reverse=True):
        frequent += row["count"]
        if frequent > FREQUENT_PAIRS:
            least = 2 ** (row.power + 1)
            break
    highest = spark.createDataFrame(pa.table({"b": np.arange(width), "highest": best}))
    other = other.join(F.broadcast(highest), "b").select(
        (F.col("a").cast("long") * width + F.col("b") + len(same)).alias("code"), "n", (F.col("n") == F.col("highest")).alias("best")
    )
    table = other.where(F.col("n") >= least).toArrow().sort_by("code")
    # One more entry, beyond all codes, so that every search ends inside the list.
    codes, counts, is_best = (np.append(table[c].to_numpy(), end) for c, end in (("code", len(same) * (width + 1)), ("n", 0), ("best", False)))
    scored = _scored(rows.where(F.col("kind") == DOCUMENT), exact, exact == best[same], codes, counts, is_best)
    if least:
        scored = _with_rare(stored(scored.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored"), other.where(F.col("n") < least))
    return scored.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )


def vocabulary_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level vocabulary of 50,000 and the piece vocabulary of 32,000 cut the documents table."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
