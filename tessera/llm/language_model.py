"""Scoring text with a Katz back-off model of word pairs.

A word's probability after another is its Good-Turing discounted share of the pairs
counted in the training texts. Pairs never seen back off to the word's own probability,
(count + 1) / (words + distinct words + 1), times the weight that makes the context's
probabilities add up to exactly 1. A context never seen leaves the word's own. Counts
above five give up a hundredth, so that every context keeps something for new words.

Neither words nor pairs fit one machine, so everything moves as packed arrays:

1. Texts become chunks of about a million tokens: a table of the chunk's distinct words and
   each token's place in it, stored once.
2. Distinct words with their training counts go to buckets by hash, which add them up
   and answer each chunk with its words' numbers and total counts.
3. Each chunk sends its distinct pairs to buckets by context, with the documents they
   stand in. A bucket holds all pairs of its contexts, so it has the pair counts and the
   back-off sums, and returns a partial score for each document. A context with more
   pairs than a bucket should hold is spread over several, and its sums are added later.
4. The discounts depend on how many pairs occur once, twice and so on in all buckets.
   Partial scores therefore leave them open, and the last step fills them in.

Pair counts live only in the task of their bucket; what is stored are the partial scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import runtime
from tessera.llm import tokens
from tessera.llm.quality import remainder
from tessera.llm.vectors import stored

CHUNK_TOKENS = 1_000_000
BUCKET_WORDS = 2_000_000
BUCKET_TOKENS = 1_500_000
#: Counts up to this one are discounted by Good and Turing's estimate; larger ones give up LARGE.
SMALL = 5
LARGE = 0.01
END = np.uint64(0x656E64206F662074)
_KINDS = "BHIQ"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers in the smallest width that holds them, compressed with equal places of their bytes together."""
    top = int(values.max()) if len(values) else 0
    kind = next(k for k in _KINDS if top <= np.iinfo(k).max)
    planes = values.astype(kind).view(np.uint8).reshape(len(values), -1 if len(values) else np.dtype(kind).itemsize).T
    return kind.encode() + len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    kind, size = np.dtype(chr(data[0])), int.from_bytes(data[1:9], "little")
    planes = np.frombuffer(pa.decompress(data[9:], size * kind.itemsize, codec="zstd"), np.uint8).reshape(kind.itemsize, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel().astype(np.int64)


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """First places of runs of equal rows."""
    if not len(sorted_columns[0]):
        return np.zeros(0, np.int64)
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(new)


def _rows(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=schema)


def _one_by_one(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows; each is a whole chunk, so only one is copied at a time."""
    return (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows))


def _chunked(texts: DataFrame) -> DataFrame:
    """Chunks of whole documents (id, text, train), each a row."""
    schema = pa.schema(
        [("chunk", pa.int64()), ("words", pa.int64()), ("ids", pa.binary()), ("lengths", pa.binary()), ("train", pa.binary()),
         ("vocabulary", pa.binary()), ("places", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def chunk() -> pa.RecordBatch:
            ids, lengths, train, words = (np.concatenate(c) for c in zip(*held, strict=True))
            vocabulary, places = np.unique(words, return_inverse=True)
            row = [number, len(vocabulary), ids.tobytes(), pack(lengths), pack(train), vocabulary.tobytes(), pack(places)]
            return _rows({f.name: [v] for f, v in zip(schema, row, strict=True)}, schema)

        for batch in batches:
            ids, train = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in tokens.text_runs(batch.column(1)):
                words, firsts = tokens.word_hashes(data, offsets)
                words = np.insert(words, firsts[1:], END)
                held.append((ids[first:end], np.diff(firsts) + 1, train[first:end], words))
                size += len(words)
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    number, held, size = number + 1, [], 0
        if held:
            yield chunk()

    ddl = "chunk long, words long, ids binary, lengths binary, train binary, vocabulary binary, places binary"
    return texts.mapInArrow(run, ddl)


def _counted(chunks: DataFrame) -> DataFrame:
    """(chunk, bucket, ids, counts, tokens, distinct): numbers and training counts of each chunk's words, by bucket."""
    buckets = max(1, -(-(chunks.agg(F.sum("words")).first()[0] or 0) // BUCKET_WORDS))
    schema = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
                learnt = np.repeat(unpack(row["train"]), unpack(row["lengths"])) > 0
                counts = np.bincount(unpack(row["places"])[learnt], minlength=len(vocabulary))
                bucket = ((vocabulary >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                edges = np.append(_starts(bucket), len(bucket))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    columns = {"chunk": [row["chunk"]], "bucket": [int(bucket[a])], "hashes": [vocabulary[a:b].tobytes()], "counts": [pack(counts[a:b])]}
                    yield _rows(columns, schema)

    def add(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        distinct, own = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.bincount(own, np.concatenate([unpack(c) for c in table["counts"].to_pylist()]), len(distinct)).astype(np.int64)
        numbers = np.arange(len(distinct)) * buckets + table["bucket"][0].as_py() + 1
        owns = np.split(own, np.cumsum([len(p) for p in parts])[:-1])
        once = [1] + [0] * (len(parts) - 1)
        return pa.table(
            {
                "chunk": table["chunk"], "bucket": table["bucket"],
                "ids": pa.array([pack(numbers[o]) for o in owns], pa.binary()), "counts": pa.array([pack(counts[o]) for o in owns], pa.binary()),
                "tokens": pa.array([int(counts.sum()) * f for f in once]), "distinct": pa.array([int((counts > 0).sum()) * f for f in once]),
            }
        )

    sent = chunks.select("chunk", "lengths", "train", "vocabulary", "places").mapInArrow(send, "chunk long, bucket long, hashes binary, counts binary")
    return sent.groupBy("bucket").applyInArrow(add, "chunk long, bucket long, ids binary, counts binary, tokens long, distinct long")


PAIR_COLUMNS = ("contexts", "runs", "spread", "words", "word_counts", "times", "learnt", "documents")


@dataclass
class Totals:
    """What the training texts hold: tokens, distinct words, texts; and the number of pair buckets."""

    tokens: int
    distinct: int
    texts: int
    buckets: int

    def log_word(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the words' own probabilities."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))


def _pairs(joined: DataFrame, totals: Totals) -> DataFrame:
    """Each chunk's pairs by bucket, and on one row of the chunk its documents with what is settled already."""
    schema = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), *[(c, pa.binary()) for c in (*PAIR_COLUMNS, "texts")]])

    def settled(row: dict, firsts: np.ndarray, known: np.ndarray, base: np.ndarray, score: np.ndarray) -> bytes:
        ids, lengths = np.frombuffer(row["ids"], np.int64), unpack(row["lengths"])
        sums = [np.add.reduceat(v, firsts).astype(np.float64) for v in (known, base, score)]
        return np.stack([ids.view(np.float64), unpack(row["train"]), lengths, *sums]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _one_by_one(batch):
                answers = sorted(row["answers"], key=lambda a: a["bucket"])
                ids, counts = (np.concatenate([unpack(a[name]) for a in answers]) for name in ("ids", "counts"))
                places, lengths = unpack(row["places"]), unpack(row["lengths"])
                firsts = np.cumsum(lengths) - lengths
                word, count = ids[places], counts[places]
                context, context_count = np.append(0, word[:-1]), np.append(0, count[:-1])
                context[firsts], context_count[firsts] = 0, totals.texts
                base = totals.log_word(count)
                live = context_count > 0
                score = np.where(live, -np.log10(np.maximum(context_count, 1)), base)
                texts = settled(row, firsts, (count > 0).astype(np.int64), base, score)

                document = np.repeat(np.arange(len(lengths)), lengths)[live]
                learnt = np.repeat(unpack(row["train"]), lengths)[live]
                word, count, context, context_count = word[live], count[live], context[live], context_count[live]
                spread = 1 + context_count * totals.buckets // max(1, totals.tokens)
                part = tokens.mix(word.astype(np.uint64)) % spread.astype(np.uint64)
                bucket = ((tokens.mix(context.astype(np.uint64) + np.uint64(7)) + part) % np.uint64(totals.buckets)).astype(np.int64)
                order = np.lexsort((word, context, bucket))
                bucket, context, word = bucket[order], context[order], word[order]
                # A chunk without pairs still sends its documents.
                edges = np.append(_starts(bucket), len(bucket)) if len(bucket) else np.zeros(2, np.int64)
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    number = int(bucket[a]) if b > a else 0
                    own = order[a:b]
                    pair = _starts(context[a:b], word[a:b])
                    run_ = _starts(context[a:b][pair])
                    columns = [
                        context[a:b][pair][run_], np.diff(np.append(run_, len(pair))), spread[own][pair][run_], word[a:b][pair], count[own][pair],
                        np.diff(np.append(pair, b - a)), np.add.reduceat(learnt[own], pair) if len(pair) else pair, document[own],
                    ]
                    packed = {name: [pack(c)] for name, c in zip(PAIR_COLUMNS, columns, strict=True)}
                    yield _rows({"bucket": [number], "chunk": [row["chunk"]], **packed, "texts": [texts]}, schema)
                    texts = None

    ddl = f"bucket long, chunk long, {', '.join(f'{c} binary' for c in PAIR_COLUMNS)}, texts binary"
    return joined.mapInArrow(run, ddl)


def _class_counts(group: np.ndarray, counts: np.ndarray, groups: int) -> np.ndarray:
    """For each group, how many of its pairs were counted once, ..., SMALL times, and more often."""
    seen = counts > 0
    kind = np.minimum(counts[seen], SMALL + 1) - 1
    return np.bincount(group[seen] * (SMALL + 1) + kind, minlength=groups * (SMALL + 1)).reshape(groups, SMALL + 1)


def _partly_scored(pairs: DataFrame, totals: Totals) -> DataFrame:
    """Partial scores of each chunk's documents, with open discounts, and the bucket's counts."""

    def run(table: pa.Table) -> pa.Table:
        rows = [{c: unpack(r[c]) for c in PAIR_COLUMNS} for r in table.select(list(PAIR_COLUMNS)).to_pylist()]
        joined = {c: np.concatenate([r[c] for r in rows]) for c in PAIR_COLUMNS if c not in ("times", "documents")}
        context = np.repeat(joined["contexts"], joined["runs"])
        order = np.lexsort((joined["words"], context))
        first = _starts(context[order], joined["words"][order])
        pair = np.empty(len(order), np.int64)
        pair[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
        counts = np.bincount(pair, joined["learnt"], len(first)).astype(np.int64)
        contexts, group = np.unique(context[order][first], return_inverse=True)
        classes = _class_counts(group, counts, len(contexts))
        word_logs = totals.log_word(joined["word_counts"])
        taken = np.bincount(group, np.where(counts > 0, 10 ** word_logs[order][first], 0), len(contexts))
        wide = np.zeros(len(contexts), bool)
        wide[np.searchsorted(contexts, joined["contexts"][joined["spread"] > 1])] = True

        partial, gaps, wide_gaps, at = [], [], [], 0
        for row in rows:
            size = len(row["words"])
            own, logs = np.repeat(pair[at : at + size], row["times"]), np.repeat(word_logs[at : at + size], row["times"])
            at += size
            document, count, context_place = row["documents"], counts[own], group[own]
            present, place = np.unique(document, return_inverse=True)
            gap = count == 0
            settled = np.where(count > SMALL, np.log10(np.maximum(count - LARGE, 0.5)), np.log10(np.maximum(count, 1)))
            narrow = gap & ~wide[context_place]
            settled[gap] = logs[gap]
            settled[narrow] -= np.log10(1 - taken[context_place[narrow]])
            sums = np.bincount(place, settled, len(present))
            small = (count > 0) & (count <= SMALL)
            kinds = np.bincount(place[small] * SMALL + count[small] - 1, minlength=len(present) * SMALL)
            partial.append((sums.tobytes(), pack(kinds), pack(present)))
            used, which = np.unique(context_place[narrow], return_inverse=True)
            gaps.append([pack(document[narrow]), pack(which), pack(classes[used].ravel())])
            open_ = gap & wide[context_place]
            wide_gaps.append([pack(document[open_]), pack(contexts[context_place[open_]])])
        empty = [b""] * (len(rows) - 1)
        spread = np.flatnonzero(wide)
        wide_sums = np.column_stack([contexts[spread], classes[spread], taken[spread]]).astype(np.float64)
        columns = {
            "chunk": table["chunk"], "bucket": table["bucket"], "texts": table["texts"], "sums": pa.array([p[0] for p in partial], pa.binary()), "kinds": pa.array([p[1] for p in partial], pa.binary()),
            "present": pa.array([p[2] for p in partial], pa.binary()),
            **{name: pa.array([g[k] for g in gaps], pa.binary()) for k, name in enumerate(("gap_texts", "gap_contexts", "gap_classes"))},
            **{name: pa.array([g[k] for g in wide_gaps], pa.binary()) for k, name in enumerate(("wide_texts", "wide_contexts"))},
            "wide_sums": pa.array([wide_sums.tobytes(), *empty], pa.binary()),
            "repeats": pa.array([np.bincount(np.minimum(counts, SMALL + 2), minlength=SMALL + 3).tolist()] + [None] * len(empty), pa.list_(pa.int64())),
        }
        return pa.table(columns)

    return pairs.groupBy("bucket").applyInArrow(
        run,
        "chunk long, bucket long, texts binary, sums binary, kinds binary, present binary, gap_texts binary, gap_contexts binary, gap_classes binary, "
        "wide_texts binary, wide_contexts binary, wide_sums binary, repeats array<long>",
    )


def discounts(repeats: list[int]) -> np.ndarray:
    """Good-Turing discounts for counts 1 to SMALL; ``repeats[r]`` pairs were counted r times.

    Where small collections leave an estimate outside (0, 1), the count gives up the
    share n1 / (n1 + 2 n2) of one instead.
    """
    n = np.array(repeats, dtype=np.float64)
    flat = min(0.95, max(0.05, (n[1] + 0.5) / (n[1] + 2 * n[2] + 1)))
    out = []
    for r in range(1, SMALL + 1):
        tail = (SMALL + 1) * n[SMALL + 1] / n[1] if n[1] else 1.0
        estimate = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else -1.0
        out.append(estimate if 0.01 < estimate < 0.999 else (r - flat) / r)
    return np.array(out)


def _scored(partial: DataFrame, cuts: np.ndarray, wide: np.ndarray) -> DataFrame:
    """(id, train, n_tokens, n_known, base_score, score) of every document."""
    given = np.append(np.arange(1, SMALL + 1) * (1 - cuts), LARGE)
    wide_logs = np.log10(np.maximum(wide[:, 1:-1] @ given, 1e-300)) - np.log10(1 - wide[:, -1]) if len(wide) else np.zeros(0)
    wide_names = wide[:, 0].astype(np.int64) if len(wide) else np.zeros(0, np.int64)

    def run(table: pa.Table) -> pa.Table:
        texts = next(t for t in table["texts"].to_pylist() if t is not None)
        columns = np.frombuffer(texts, np.float64).reshape(6, -1)
        score = columns[5].copy()
        for row in table.drop_columns(["texts"]).to_pylist():
            score[unpack(row["present"])] += np.frombuffer(row["sums"], np.float64) + unpack(row["kinds"]).reshape(-1, SMALL) @ np.log10(cuts)
            classes = unpack(row["gap_classes"]).reshape(-1, SMALL + 1)
            np.add.at(score, unpack(row["gap_texts"]), np.log10(classes @ given)[unpack(row["gap_contexts"])])
            np.add.at(score, unpack(row["wide_texts"]), wide_logs[np.searchsorted(wide_names, unpack(row["wide_contexts"]))])
        return pa.table(
            {
                "id": columns[0].view(np.int64), "train": columns[1] > 0, "n_tokens": columns[2].astype(np.int64),
                "n_known": columns[3].astype(np.int64), "base_score": columns[4], "score": score,
            }
        )

    columns = ["chunk", "texts", "sums", "kinds", "present", "gap_texts", "gap_contexts", "gap_classes", "wide_texts", "wide_contexts"]
    return partial.select(*columns).groupBy("chunk").applyInArrow(
        run, "id long, train boolean, n_tokens long, n_known long, base_score double, score double"
    )


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: id, train, n_tokens, n_known, train_tokens, base_score, score.

    ``train`` marks the rows to learn from; all rows are scored. Tokens are the words of a
    text and its end, so null, empty and blank texts have one. ``n_known`` counts tokens
    seen in training, ``base_score`` is the log10 probability of the words on their own and
    ``score`` that of the back-off model. Ids must be integers; other columns are ignored.
    """
    folder = runtime.work_folder(docs.sparkSession, "language-model")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chunks = stored(_chunked(texts.where("id IS NOT NULL")), f"{folder}/chunks")
    words = stored(_counted(chunks), f"{folder}/words")
    seen, distinct = words.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    learnt = texts.where("id IS NOT NULL AND train").count()
    totals = Totals(seen, distinct, learnt, max(1, -(-seen // BUCKET_TOKENS)))
    answers = words.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "ids", "counts")).alias("answers"))
    joined = chunks.select("chunk", "ids", "lengths", "train", "places").join(answers, "chunk")
    partial = stored(_partly_scored(_pairs(joined, totals), totals), f"{folder}/pairs")
    repeats = partial.select(F.posexplode("repeats")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    repeats = [n for _, n in sorted(map(tuple, repeats))] or [0] * (SMALL + 3)
    # At most one context for each bucket is wide on average, so these sums are few.
    parts = [np.frombuffer(r[0], np.float64).reshape(-1, SMALL + 3) for r in partial.select("wide_sums").where("length(wide_sums) > 0").collect()]
    wide = np.concatenate(parts) if parts else np.zeros((0, SMALL + 3))
    names, place = np.unique(wide[:, 0], return_inverse=True)
    wide = np.column_stack([names, *[np.bincount(place, wide[:, k], len(names)) for k in range(1, SMALL + 3)]])
    return _scored(partial, discounts(repeats), wide).select(
        F.col("id").alias(id_col), "train", "n_tokens", "n_known", F.lit(int(seen)).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents, learnt from those that are not held out (six in seven)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score_texts(docs, remainder(F.col("doc_id"), 7) != 2)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
