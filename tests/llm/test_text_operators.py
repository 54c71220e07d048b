"""Text operators against plain versions on small rows; all texts are made up for the tests."""

import hashlib
import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model, mixing, near_duplicates, packing, quality, repeats, tokens, toxicity

SCHEMA = "doc_id long, text string, source string, id long, label string, n int, score double"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "pe", "ri", "do", "x", "lu")]


def sentence(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = sentence(0, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    shared = sentence(99, 60)
    rows = [None, "", " \t\n ", "one", "Two words", "é   ü", base, base, base.upper(), " ".join(edited), base + " end", sentence(5, 9000)]
    rows += [f"{sentence(k, 20)}\n{shared} {sentence(k + 50, 15)}" for k in range(10, 16)]
    rows += ["la la la " * 80, "ä" * 300, sentence(7, 2), sentence(7, 2)]
    return dict(enumerate(rows, 3))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The columns besides the first three have names that the operators use themselves.
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "x", None, 0.5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    return [w for w in lowered.split(" ") if w]


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        w = words_of(text)
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[b] > group[a]:
                    group[b] = group[a]
                    changed = True
    found = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_families_close_to_the_threshold_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    base = sentence(1, 100).split(" ")
    rows = []
    for k in range(60):
        own = list(base)
        for place in random.Random(k).sample(range(100), 3):
            own[place] = f"own{k}-{place}"
        rows.append((k, " ".join(own)))
    sets = {i: set(zip(t.split(), t.split()[1:], t.split()[2:])) for i, t in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == group


@pytest.mark.parametrize("columns", [3, 2048])
def test_linked_sets_match_set_arithmetic(monkeypatch, columns):
    monkeypatch.setattr(near_duplicates, "COLUMNS", columns)
    draw = random.Random(3)
    for _ in range(50):
        left, right = ([set(draw.choices(range(draw.choice((4, 60))), k=draw.randint(1, 30))) for _ in range(draw.randint(1, 6))] for _ in range(2))
        right += left[:2]
        found = near_duplicates.linked_sets(*[[np.array(sorted(x), np.uint64) for x in side] for side in (left, right)], 60)
        assert found.tolist() == [[100 * len(a & b) >= 60 * len(a | b) for b in right] for a in left]


def test_shingles_of_single_documents_need_no_matrix_product(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", -1)  # so that no product is made
    own = [np.arange(k * 100, k * 100 + 100, dtype=np.uint64) for k in range(5)]
    assert np.array_equal(near_duplicates.linked_sets(own, own, 85), np.eye(5, dtype=bool))


@pytest.mark.parametrize("size", [1, 20, 150, 400, 5000])
def test_an_empty_bin_copies_the_first_filled_bin_of_its_order(size):
    signer = near_duplicates.Signer(0.85)
    hashes = np.unique(np.random.default_rng(size).integers(0, 2**64, size, dtype=np.uint64))
    lowest = {}
    for h in hashes.tolist():
        lowest.setdefault((h >> 32) * signer.bins >> 32, h)
    signature = [lowest[b] if b in lowest else lowest[next(o for o in order if o in lowest)] for b, order in enumerate(signer.orders.tolist())]
    rows = np.array(signature, np.uint64).reshape(signer.bands, -1) * signer.factors
    assert np.array_equal(signer.keys(hashes), tokens.mix(rows.sum(axis=1)).view(np.int64))


def test_rare_shingles_are_found_once_for_all_readers(docs, tmp_path):
    found = near_duplicates._by_rare_shingles(docs.select(F.col("doc_id").alias("id"), "text"), 3, 85, f"{tmp_path}")
    assert "MapInArrow" not in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("largest_group", [500, 2])
def test_repeats_match_all_windows(docs, texts, monkeypatch, largest_group):
    monkeypatch.setattr(repeats, "GROUP", largest_group)
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    for row in repeats.without_repeats(docs).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for k in range(len(own) - 199):
            if seen[own[k : k + 200]] > 1:
                gone[k : k + 200] = True
        rest = bytes(b for b, g in zip(own, gone) if not g)
        runs = sum(1 for k in range(len(own)) if gone[k] and (k == 0 or not gone[k - 1]))
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(own), int(gone.sum()), runs), row.doc_id
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(rest).digest()


def test_lines_repeated_over_and_over_do_not_add_rows_to_compare(spark, tmp_path):
    compared = []
    for times in (40, 400):
        # Made-up texts: one line over and over, between words of their own.
        parts = [(k, f"{sentence(k, 20)} ", "over and over. " * times, sentence(k + 50, 20)) for k in range(20)]
        texts = spark.createDataFrame([(k, a + b + c) for k, a, b, c in parts], "id long, text string").coalesce(1)
        spans = {r.id: r.spans for r in repeats.repeated_spans(texts, f"{tmp_path}/{times}").collect()}
        for k, before, line, after in parts:
            covered = {place for start, end in spans[k] for place in range(start, end)}
            # The bytes around the lines are repeated only as far as they happen to agree with another text's.
            assert covered >= set(range(len(before), len(before) + len(line)))
            assert len(covered) < len(line) + 40
        compared.append(spark.read.parquet(f"{tmp_path}/{times}/shared").count())
    assert compared[1] <= compared[0] + 20


def test_long_columns_are_hashed_in_little_memory():
    column = pa.array([sentence(k, 1000) for k in range(1000)])
    tracemalloc.start()
    try:
        for _, _, data, offsets in tokens.text_runs(column):
            repeats.anchored(data, offsets, repeats.LENGTH, repeats.GRAM)
        assert tracemalloc.get_traced_memory()[1] < 15 * column.nbytes
    finally:
        tracemalloc.stop()


def test_language_model_matches_plain_katz(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_TOKENS", 500)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 700)
    found = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    single, pairs = Counter(), Counter()
    for i, w in tokens.items():
        if i % 4:
            single.update(w)
            pairs.update(zip([0, *w], w))
    total, distinct = sum(single.values()), len(single)
    after = defaultdict(dict)
    for (h, w), n in pairs.items():
        after[h][w] = n
    times = Counter(min(n, 7) for n in pairs.values())
    cuts = language_model.discounts([times[k] for k in range(8)])

    def own(word):
        return (single[word] + 1) / (total + distinct + 1)

    def chance(h, word):
        if h not in after:
            return own(word)
        n = sum(after[h].values())
        if word in after[h]:
            r = after[h][word]
            return (r * cuts[r - 1] if r <= 5 else r - language_model.LARGE) / n
        left = sum(r * (1 - cuts[r - 1]) if r <= 5 else language_model.LARGE for r in after[h].values()) / n
        return left / (1 - sum(map(own, after[h]))) * own(word)

    for h in [0, *WORDS[:5]]:
        assert math.isclose(sum(chance(h, w) for w in single) + chance(h, "never seen"), 1, rel_tol=1e-9)
    for i, w in tokens.items():
        assert math.isclose(found[i].score, sum(math.log10(chance(h, x)) for h, x in zip([0, *w], w)), rel_tol=1e-9)
        assert math.isclose(found[i].base_score, sum(math.log10(own(x)) for x in w), rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(w), sum(single[x] > 0 for x in w), total)


def test_mix_reaches_targets_and_reruns_agree(docs, texts):
    found = mixing.plan_mix(docs).drop("spans").toPandas().set_index("doc_id").sort_index()
    assert found.equals(mixing.plan_mix(docs.repartition(5)).drop("spans").toPandas().set_index("doc_id").sort_index())
    assert (found["size"] == [len(words_of(t)) for t in texts.values()]).all() and (found.taken <= 3 * found["size"]).all()
    source = [None if i % 5 == 0 else f"s{i % 3}" for i in texts]
    sums = found.groupby(np.array([s or "~" for s in source])).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert math.isclose(sums.target.sum(), sums["size"].sum()) and (sums.target <= 3 * sums["size"] + 1e-6).all()
    assert ((sums.taken - sums.target).abs() <= 1).all()
    written = mixing.mixed(docs).groupBy("doc_id").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in written} == {i: n for i, n in found.taken.items() if n}


def test_tiny_sources_reach_their_targets(spark):
    sizes = {"a": 5000, "b": 1, "c": 8, "d": 20, "e": 40, "f": 70}
    rows = [(k, sentence(k, n), s) for k, (s, n) in enumerate(sizes.items())]
    found = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,)).collect()
    assert {r.doc_id: r.taken for r in found if r.doc_id} == {k: 3 * n for k, n in enumerate(sizes.values()) if k}
    assert all(abs(r.taken - r.target) <= 1 for r in found)


def test_packing_places_every_token_once(docs, texts):
    found = packing.pack(docs).toPandas()
    assert found.groupby("doc_id").n_tokens.sum().to_dict() == {i: len(words_of(t)) + 1 for i, t in texts.items()}
    for _, pieces in found.groupby("sequence_id"):
        pieces = pieces.sort_values("position")
        assert (pieces.position == pieces.n_tokens.cumsum() - pieces.n_tokens).all()
        used, length = pieces.n_tokens.sum(), pieces.sequence_length.iloc[0]
        assert length == min(n for n in packing.LENGTHS if n >= used)


def plain_best_fit(sizes, lengths):
    """The same packing, piece by piece over all open sequences."""
    bins, opened = [], []
    for i, size in enumerate(sizes):
        fitting = [(length - used, k) for k, (length, used) in enumerate(opened) if length - used >= size]
        if fitting:
            number = min(fitting)[1]
        else:
            prices = []
            for length in [n for n in lengths if n >= size]:
                filled = size
                for other in sizes[i + 1 :]:
                    filled += other if filled + other <= length else 0
                prices.append((packing.sequence_cost(length) / filled, length))
            number = len(opened)
            opened.append((min(prices)[1], 0))
        bins.append(number)
        opened[number] = (opened[number][0], opened[number][1] + size)
    return bins, [min(n for n in lengths if n >= used) for _, used in opened]


def test_packing_matches_a_plain_version():
    draw = random.Random(1)
    for count, most in ((0, 9), (1, 9), (60, 40), (200, 100), (200, 700), (300, 8192)):
        sizes = sorted((draw.randint(1, most) for _ in range(count)), reverse=True)
        bins, _, lengths = packing.best_fit(sizes, packing.LENGTHS)
        assert (bins, lengths) == plain_best_fit(sizes, packing.LENGTHS)


def test_short_documents_share_the_cheapest_length():
    _, _, lengths = packing.best_fit([60] * 3413, packing.LENGTHS)
    assert sum(map(packing.sequence_cost, lengths)) / (60 * 3413) < 1.04


def labelled(spark, marked):
    rows = [(k, f"{sentence(k, 40)} {marked if k % 3 == 0 else 'fine'} {sentence(k + 900, 30)}", int(k % 3 == 0)) for k in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, mark int")


def test_texts_of_one_letter_have_terms():
    found = quality.term_counts(pa.array(["", "x", " ", None, "y", "two words"])).any(axis=1)
    assert found.tolist() == [False, True, False, False, True, True]


def test_toxicity_on_held_out_texts(spark):
    rows = labelled(spark, "nastyword")
    model = toxicity.fit_toxicity(rows.where("doc_id < 200"), rows, "mark")
    held = toxicity.score_toxicity(rows.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.7) == r.mark for r in held]) > 0.95


def test_toxicity_gradients():
    random_ = np.random.default_rng(0)
    network = toxicity.Network(3, 3, 4)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, mask = random_.standard_normal((5, 4, 3)), np.arange(5)[:, None] < np.array([5, 3, 1, 4])
    found = network.gradients(x, mask, lambda logits: 2 * logits)
    for name, values in network.weights.items():
        for place in list(np.ndindex(values.shape))[:6]:
            kept, sides = values[place], []
            for step in (1e-5, -1e-5):
                values[place] = kept + step
                sides.append((network.logits(x, mask) ** 2).sum())
            values[place] = kept
            assert math.isclose((sides[0] - sides[1]) / 2e-5, found[name][place], rel_tol=1e-4, abs_tol=1e-6)


def test_quality_on_held_out_texts(spark):
    rows = labelled(spark, "$$$ ### $$$ ### $$$ ###")
    model = quality.fit_quality(rows.where("doc_id < 200"), rows, "mark")
    held = quality.score_quality(rows.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.7) == r.mark for r in held]) > 0.95


def test_quality_tells_texts_apart_by_words_alone(spark):
    rows = labelled(spark, "bane")
    model = quality.fit_quality(rows.where("doc_id < 200"), rows, "mark")
    held = quality.score_quality(rows.where("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.7) == r.mark for r in held]) > 0.95


def test_scores_of_odd_texts(docs, texts, spark):
    labels = spark.createDataFrame([(i, i % 2, None) for i in texts], "doc_id long, quality int, toxic int")
    for scored in (
        quality.score_quality(docs, quality.fit_quality(docs, labels)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    ):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == len(texts)


def test_empty_tables(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        near_duplicates.near_duplicates(nothing),
        repeats.without_repeats(nothing),
        language_model.score_texts(nothing, F.lit(True)),
        mixing.plan_mix(nothing),
        mixing.mixed(nothing),
        packing.pack(nothing),
        quality.score_quality(nothing, quality.fit_quality(nothing, labels)),
        toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, labels)),
    ):
        assert result.count() == 0
