"""Toxic text, found by a small bidirectional recurrent network over overlapping windows.

Each word enters the network with what the labelled documents say about the word as a
whole and about its characters (its first three to five and its last four): how much
more often it stands in toxic documents than in others, leaving out the document at
hand during training. Gated recurrent units read every window of words in both
directions, attention pools their states, and a document's score is that of its most
toxic window. Windows overlap by half, so no phrase is cut in all of them, and cover the
whole text. The network is trained here, with numpy, on a bounded sample of labelled
documents: in each pass every document speaks through its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import tokens
from tessera.llm.quality import labelled_sample, remainder

WINDOW = 32
STEP = WINDOW // 2
UNITS = 8
TABLE = 1 << 18
LABELLED = 6000
LABELLED_CHARS = 20_000
PASSES = 40
LEAST_STEPS = 400
CUT = 0.7
#: Texts scored together; sums of windows, and so the last digits of scores, depend on it.
RUN_BYTES = 2_000_000
#: Ends of a word that enter besides the whole: numbers of first bytes, and of last bytes below zero.
PARTS = (3, 4, 5, -4)
INPUTS = len(PARTS) + 1


def word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(table places of each word's inputs, first word of each document and the total)."""
    data = tokens.lower(data)
    starts, ends, firsts = tokens.word_spans(data, offsets)
    sums = tokens.prefix_hashes(data)
    keys = np.empty((len(starts), INPUTS), dtype=np.int32)
    marks = np.isin(data[ends - 1], np.frombuffer(b".,;:!?", np.uint8)) & (ends - starts > 1)
    ends = ends - marks
    keys[:, 0] = tokens.span_hashes(sums, starts, ends) >> np.uint64(46)
    for column, part in enumerate(PARTS, 1):
        first = starts if part > 0 else np.maximum(starts, ends + part)
        last = np.minimum(ends, starts + part) if part > 0 else ends
        keys[:, column] = tokens.span_hashes(sums, first, last) >> np.uint64(46)
    return keys, firsts


def windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, document) of the windows; a last, shorter one ends each document."""
    lengths = np.diff(firsts)
    counts = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP)), 0)
    owner = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return firsts[owner] + number * STEP, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """Gated recurrent units in both directions with attention pooling."""

    def __init__(self, seed: int = 0, inputs: int = INPUTS, units: int = UNITS):
        random = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.units = units
        self.weights = {}
        for way in ("ahead", "back"):
            self.weights |= {f"w_{way}": draw(inputs, 3 * units), f"u_{way}": draw(units, 3 * units), f"b_{way}": np.zeros(3 * units, np.float32)}
        self.weights |= {"attend": draw(2 * units), "out": draw(2 * units), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, way: str, keep: list | None) -> np.ndarray:
        """States (steps, windows, units) of one direction."""
        steps, count, h = len(x), x.shape[1], self.units
        entered = x @ self.weights[f"w_{way}"] + self.weights[f"b_{way}"]
        u = self.weights[f"u_{way}"]
        state = np.zeros((count, h), x.dtype)
        states = np.empty((steps, count, h), x.dtype)
        for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
            inner = state @ u
            gates = _sigmoid(entered[t, :, : 2 * h] + inner[:, : 2 * h])
            new = np.tanh(entered[t, :, 2 * h :] + gates[:, h:] * inner[:, 2 * h :])
            following = new + gates[:, :h] * (state - new)
            following = np.where(mask[t, :, None], following, state)
            if keep is not None:
                keep.append((t, state, inner, gates, new))
            states[t] = state = following
        return states

    def logits(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log odds of each window; x is (steps, windows, inputs), mask marks real words."""
        kept = {"ahead": None, "back": None} if keep is None else {"ahead": [], "back": []}
        states = np.concatenate([self._read(x, mask, way, kept[way]) for way in ("ahead", "back")], axis=2)
        energy = np.where(mask, states @ self.weights["attend"], np.float32(-1e9))
        share = np.exp(energy - energy.max(axis=0))
        share /= share.sum(axis=0)
        votes = states @ self.weights["out"]
        if keep is not None:
            keep |= kept | {"states": states, "share": share, "votes": votes}
        return (share * votes).sum(axis=0) + self.weights["bias"]

    def gradients(self, x: np.ndarray, mask: np.ndarray, slope) -> dict[str, np.ndarray]:
        """Gradients of a loss whose slope at the logits is ``slope(logits)``."""
        keep: dict = {}
        logits = self.logits(x, mask, keep)
        d = slope(logits)
        states, share, votes, h = keep["states"], keep["share"], keep["votes"], self.units
        d_votes = share * d
        d_energy = share * (votes - (share * votes).sum(axis=0)) * d
        out = {
            "bias": d.sum(keepdims=True),
            "out": np.einsum("tn,tnk->k", d_votes, states),
            "attend": np.einsum("tn,tnk->k", d_energy, states),
        }
        d_states = d_votes[:, :, None] * self.weights["out"] + d_energy[:, :, None] * self.weights["attend"]
        for way, part in (("ahead", d_states[:, :, :h]), ("back", d_states[:, :, h:])):
            u = self.weights[f"u_{way}"]
            d_entered = np.zeros((*part.shape[:2], 3 * h), x.dtype)
            d_u, carried = np.zeros_like(u), np.zeros(part.shape[1:], x.dtype)
            for t, state, inner, gates, new in reversed(keep[way]):
                carried = carried + part[t]
                real = mask[t, :, None]
                after = np.where(real, carried, 0)
                z, r = gates[:, :h], gates[:, h:]
                d_new = after * (1 - z) * (1 - new * new)
                d_gates = np.concatenate([after * (state - new), d_new * inner[:, 2 * h :]], axis=1) * gates * (1 - gates)
                d_inner = np.concatenate([d_gates, d_new * r], axis=1)
                d_entered[t] = np.concatenate([d_gates, d_new], axis=1)
                d_u += state.T @ d_inner
                carried = np.where(real, after * z, carried) + d_inner @ u.T
            out |= {f"u_{way}": d_u, f"w_{way}": np.einsum("tni,tnk->ik", x, d_entered), f"b_{way}": d_entered.sum(axis=(0, 1))}
        return out


def fed(evidence: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(inputs, mask) of windows given by their first word and the end of their document."""
    places = starts + np.arange(WINDOW)[:, None]
    mask = places < ends
    return evidence[np.minimum(places, len(evidence) - 1)], mask


class ToxicityModel:
    """Evidence tables and the trained network."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, passes: int = PASSES):
        self.network = Network()
        counts = np.zeros((2, INPUTS, TABLE), dtype=np.float32)
        docs = []
        for first, end, data, offsets in tokens.text_runs(texts):
            keys, firsts = word_keys(data, offsets)
            for row in range(first, end):
                own = keys[firsts[row - first] : firsts[row - first + 1]]
                if len(own):
                    docs.append((own, int(labels[row])))
                    for column in range(INPUTS):
                        counts[int(labels[row]), column, np.unique(own[:, column])] += 1
        known = np.array([label for _, label in docs], dtype=np.float32)
        self.prior = float((known.sum() + 1) / (len(known) + 2))
        self.table = self._evidence(counts[0], counts[1]).astype(np.float32)
        self.trained = bool(len(known)) and 0 < known.sum() < len(known)
        if self.trained:
            self._train(docs, known, counts, passes)

    def _evidence(self, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Log odds of toxic against the average, drawn towards 0 where counts are small."""
        p = self.prior
        return (np.log((toxic + 4 * p) / (clean + 4 * (1 - p))) - np.log(p / (1 - p))) / 2

    def _train(self, docs: list, known: np.ndarray, counts: np.ndarray, passes: int) -> None:
        random = np.random.default_rng(1)
        toxic = np.flatnonzero(known == 1)
        clean = np.flatnonzero(known == 0)
        chosen = np.concatenate([toxic, random.permutation(clean)[: max(300, 2 * len(toxic))]])
        columns = np.arange(INPUTS)
        evidence = []
        for number in chosen:
            keys, label = docs[number]
            own = [counts[k][columns, keys] for k in (0, 1)]
            own[label] = own[label] - 1  # what the other documents say
            evidence.append(self._evidence(*own).astype(np.float32))
        lengths = np.array([len(e) for e in evidence])
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        evidence, target = np.concatenate(evidence), known[chosen].astype(np.float32)
        starts, owner = windows(firsts)
        x, mask = fed(evidence, starts, firsts[owner + 1])
        # At first a document speaks through the window with the strongest single word.
        strength = np.where(mask, x.sum(axis=2), -1e9).max(axis=0)
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.network.weights.items()}
        share, parts = float(target.mean()), max(1, len(target) // 256)
        step, passes = 0, max(passes, LEAST_STEPS // parts)
        for number in range(passes):
            if number and number % (passes // 10) == 0:
                strength = self.network.logits(x, mask)
            order = np.lexsort((strength, owner))
            speaking = order[np.flatnonzero(np.append(owner[order][1:] != owner[order][:-1], True))]
            for part in np.array_split(random.permutation(speaking), parts):
                y = target[owner[part]]
                w = np.where(y == 1, 1 / share, 1 / (1 - share)) / len(y) / 2
                grads = self.network.gradients(x[:, part], mask[:, part], lambda logits, y=y, w=w: (_sigmoid(logits) - y) * w)
                step += 1
                for key, grad in grads.items():
                    first, second = moments[key]
                    first += 0.1 * (grad - first)
                    second += 0.01 * (grad * grad - second)
                    rate = 0.02 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    self.network.weights[key] -= (rate * first / (np.sqrt(second) + 1e-7)).astype(np.float32)

    def score(self, column: pa.Array) -> np.ndarray:
        """Highest chance of toxicity over all windows of each text; 0 for texts without words."""
        out = np.zeros(len(column))
        columns = np.arange(INPUTS)
        for first, end, data, offsets in tokens.text_runs(column, RUN_BYTES):
            keys, firsts = word_keys(data, offsets)
            if not len(keys):
                continue
            if not self.trained:
                out[first:end][np.diff(firsts) > 0] = self.prior
                continue
            evidence = self.table[columns, keys]
            starts, owner = windows(firsts)
            best = np.full(end - first, -np.inf)
            for at in range(0, len(starts), 4096):
                part = slice(at, at + 4096)
                np.maximum.at(best, owner[part], self.network.logits(*fed(evidence, starts[part], firsts[owner[part] + 1])))
            out[first:end] = _sigmoid(np.maximum(best, -500))
        return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score``: 0 to 1, higher where the text is likelier toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name not in (text_col, "score")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(scores)], names=[*(f.name for f in kept), "score"])

    return docs.select(*[f"`{f.name}`" for f in kept], text_col).mapInArrow(run, schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text", most: int = LABELLED
) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents of up to LABELLED_CHARS characters."""
    short = docs.where(F.length(text_col) <= LABELLED_CHARS)
    return ToxicityModel(*labelled_sample(short, labels, label, most, id_col, text_col))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """doc_id, held_out, score and predicted of every document.

    Labels of a third of the documents, marked held_out, are not learnt from.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
