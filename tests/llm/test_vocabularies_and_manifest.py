"""Token counts, alignments and manifests against plain versions; all texts are made up for the tests."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from tessera.llm import alignment, manifest, token_counts, vocabularies

FOLDER = os.environ["TOKENIZER_DIR"]
JSON, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, digest string, id long, item string, n_tokens int"


def odd_texts() -> list[str | None]:
    draw = random.Random(3)
    marks = [" ", " ", " ", "  ", "\n", " \n ", "\n\n  ", "\t", " ", " ", "\x1c", "\u0085", "a", "Don't", "they'll", "1234", "é", "日本語", "!?", "<|endoftext|>", "</s>", "🙂", "‍", "é", "ﬁ", "_", "\x7f"]
    mixed = ["".join(draw.choice(marks) for _ in range(draw.randint(1, 30))) for _ in range(150)]
    words = " ".join(draw.choice(["alpha", "beta,", "gamma.", "(delta)", "Ünder", "x=1;"]) for _ in range(30_000))
    return [None, "", " ", "  ", " x", "x ", "x  y", "\n", "▁", "a ▁b", "<s> a", "plain words here", "plain words here", "w" * 5000, words, *mixed]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(odd_texts(), 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns besides the first five have names that the operators use themselves.
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3 if i % 2 else 0}", "en" if i % 4 else None, len(t or ""), "x", 1, "y", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_are_those_of_whole_texts(docs, texts, name):
    path = os.path.join(FOLDER, name)
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokens = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    else:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        tokens = {i: model.encode(t or "") for i, t in texts.items()}
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    assert {i: (r.n_bytes, r.n_tokens) for i, r in found.items()} == {i: (len((t or "").encode()), len(tokens[i])) for i, t in texts.items()}
    assert all(r.over_limit == (r.n_tokens > 512) for r in found.values())


def test_cache_is_filled_once_and_then_read(spark, docs, tmp_path):
    counts = [token_counts.count_tokens(docs, JSON, str(tmp_path)).orderBy("doc_id").collect()]
    (version,) = tmp_path.iterdir()
    table = spark.read.schema(token_counts.COUNTS).parquet(str(version))
    distinct = docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert table.count() == distinct
    # A changed count shows that the second run reads the table and encodes only the new text.
    changed = table.select("digest", (F.col("n_tokens") + 1000).alias("n_tokens")).toPandas()
    spark.createDataFrame(changed, token_counts.COUNTS).write.mode("append").parquet(str(version))
    more = docs.union(docs.limit(1).withColumn("text", F.lit("one more text")))
    counts.append(token_counts.count_tokens(more, JSON, str(tmp_path)).orderBy("doc_id").collect())
    assert sum(r.n_tokens for r in counts[1]) == sum(r.n_tokens + 1000 for r in counts[0]) + 3
    assert spark.read.schema(token_counts.COUNTS).parquet(str(version)).count() == 2 * distinct + 1


@pytest.mark.parametrize(("frequent", "chunks"), [(1_000_000, 300_000), (20, 10)])
def test_alignment_matches_all_token_pairs(docs, texts, monkeypatch, frequent, chunks):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    monkeypatch.setattr(alignment, "KEPT_CHUNKS", chunks)
    a_file, b_file = vocabularies.token_file(JSON), vocabularies.token_file(PIECES)
    a_values, b_values = vocabularies.byte_values(a_file), vocabularies.byte_values(b_file)
    a = tokenizers.Tokenizer.from_file(JSON)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows, counts = {}, Counter()
    for i, text in texts.items():
        sides = [], []
        if text:
            for side, ids, values in ((sides[0], a.encode(" " + text, add_special_tokens=False).ids, a_values), (sides[1], b.encode(text), b_values)):
                at = 0
                for t in ids:
                    side.append((t, at, at := at + len(values[t])))
            if not b"".join(a_values[t] for t, *_ in sides[0]) == b"".join(b_values[t] for t, *_ in sides[1]) == (" " + text).encode():
                sides = [], []
        links, start = [], 0
        for x, s, e in sides[0]:
            while start < len(sides[1]) and sides[1][start][2] <= s:
                start += 1
            k = start
            while k < len(sides[1]) and sides[1][k][1] < e:
                links.append((x, sides[1][k][0]))
                k += 1
        counts.update(links)
        ends = sorted({e for *_, e in sides[0]} & {e for *_, e in sides[1]})
        groups = [[[str(t) for t, _, e in side if low < e <= high] for side in sides] for low, high in zip([0, *ends], ends)] if len(ends) < 500 else None
        rows[i] = *map(len, sides), len(ends), links, groups
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    assert sum(not r[0] for r in rows.values()) == 4
    for r in alignment.align(docs, JSON, PIECES).collect():
        n_a, n_b, n_groups, links, groups = rows[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, n_groups, len(links)), texts[r.doc_id]
        assert (r.n_best, r.count_sum) == (sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links))
        if groups is not None:
            written = ";".join("|".join(",".join(side) for side in group) for group in groups)
            assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")


def plain_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return plain_hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each node's siblings, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for k in range(0, len(nodes), 3):
            run = nodes[k : k + 3]
            for j in range(len(run)):
                for i in members[k + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            above.append(plain_hash(*run))
            joined.append(sum(members[k : k + 3], []))
        nodes, members = above, joined
    return nodes[0], paths


@pytest.mark.parametrize("digits", [6, 2, 1])
def test_manifest_matches_a_plain_tree(spark, docs, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 3**digits)
    rows = docs.select("doc_id", "source", "lang", "n_chars", "text").collect()
    by_source = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.doc_id):
        by_source[r.source].append(r)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(*r) for r in by_source[s]]) for s in sources}
    root, upper = plain_tree([trees[s][0] for s in sources])
    expected = {}
    for s, above in zip(sources, upper):
        for r, path in zip(by_source[s], trees[s][1]):
            lost = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and r.text is not None
            node = plain_leaf(*r[:4], r.text.replace("\n", "") if lost else r.text)
            for left, right in path + above:
                node = plain_hash(left, node, right)
            proof = plain_hash(*[left + right for left, right in path + above])
            expected[r.doc_id] = (plain_leaf(*r), trees[s][0], root, proof, node, node == root)
    text = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest.build_manifest(docs, changed={"text": text}).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_repeated_and_null_ids_and_of_one_row(spark):
    rows = [(None, "s", "a"), (None, "s", "a"), (1, None, None), (1, None, "b"), (1, "s", "b")]
    table = spark.createDataFrame(rows, "id long, source string, text string")
    found = manifest.build_manifest(table, ("id", "source", "text")).collect()
    assert len(found) == 5 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    (one,) = manifest.build_manifest(table.where("id = 1 AND source = 's'"), ("id", "source", "text")).collect()
    assert one.leaf == one.subroot == one.root == plain_leaf(1, "s", "b") and one.proof_sha256 == plain_hash("")


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b", "s", "en", 3)] * 3 + [(None, "a b", None, None, None)], "doc_id long, text string, source string, lang string, n_chars long")
    for made in (lambda d: token_counts.count_tokens(d, JSON), lambda d: alignment.align(d, JSON, PIECES), manifest.build_manifest):
        assert sorted(str(r.doc_id) for r in made(rows).collect()) == ["1", "1", "1", "None"]
        assert made(rows.limit(0)).count() == 0
