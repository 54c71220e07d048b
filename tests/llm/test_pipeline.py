"""The stages of the text pipeline on awkward rows; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _id long, _text string, row_number int, rest string, size long"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("na", "pe", "ri", "do", "x", "lu")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows():
    shared = "� é " + prose(90, 80) + " ü"
    texts = [(1, prose(1, 50)), (1, prose(2, 60)), (1, prose(2, 60)), (None, prose(3, 40)), (None, prose(4, 50)), (2, None), (2, ""), (3, "€€€ $$$ ###")]
    texts += [(5, f"� first {prose(5, 30)} {shared}"), (6, f"{prose(6, 30)} second� {shared} {prose(7, 20)}")]
    return [(i, t, "en", "s" if i else None, len(t or ""), 0.25, k, "own", k, "kept", 7) for k, (i, t) in enumerate(texts)]


def others(row) -> tuple:
    return tuple(v for name, v in row.asDict().items() if name not in ("text", "n_chars"))


def test_filtering_stages_keep_rows_whole(spark, rows, root):
    docs = spark.createDataFrame(rows, SCHEMA)
    before = {r._id: r for r in docs.collect()}
    good = corpus_pipeline.keep_good(spark, docs, root)
    assert good.columns == docs.columns and all(before[r._id] == r for r in good.collect())
    kept = corpus_pipeline.drop_near_copies(spark, docs, root)
    assert kept.columns == docs.columns and all(before[r._id] == r for r in kept.collect())
    # Of the two equal rows one stays, and so does everything else.
    assert len({r._id for r in kept.collect()} & {1, 2}) == 1 and kept.count() == len(rows) - 1


def test_repeats_go_and_other_characters_stay(spark, rows, root):
    docs = spark.createDataFrame([r for r in rows if r[6] != 2], SCHEMA)
    found = corpus_pipeline.drop_repeats(spark, docs, root)
    after = {r._id: r for r in found.collect()}
    assert found.columns == docs.columns and len(after) == docs.count() == found.count()
    for r in docs.collect():
        assert others(after[r._id]) == others(r)
        if r._id < 8:
            assert after[r._id].text == r.text
    assert after[8].text == f"� first {prose(5, 30)}" and after[9].text == f"{prose(6, 30)} second�{' ' + prose(7, 20)}"


def test_mix_of_repeated_ids_has_as_many_words_as_its_input(spark, rows, root):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix_sources(spark, docs, root)
    words = lambda table: sum(len((r.text or "").split()) for r in table.collect())
    # Shares that tie for the last word may all get it.
    assert mixed.columns == docs.columns and abs(words(mixed) - words(docs)) <= 1


def test_all_stages_on_an_empty_table(spark, root):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
