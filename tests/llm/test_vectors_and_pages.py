"""Vector searches against all pairs, and main text of small pages made up for the tests."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import main_text, top_k, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, id long, node string"


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(0)
    rows = random.standard_normal((300, 12)).astype(np.float32)
    rows[100:160] = rows[0] + 0.3 * random.standard_normal((60, 12))
    rows[200:210] = rows[1]
    table = [(i, v.tolist(), i % 2, 1, "x") for i, v in enumerate(rows)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11, []]
    table += [(1000 + 100 * i, v, 0, 1, "x") for i, v in enumerate(odd)] + [(2000, rows[0].tolist(), None, 1, "x")]
    return spark.createDataFrame(table, SCHEMA).cache(), rows.astype(float)


@pytest.mark.parametrize("block", [1024, 16])
def test_vector_groups_match_all_pairs(vectors, monkeypatch, block):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", block)
    table, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    names = np.arange(len(rows))
    linked = (unit @ unit.T >= 0.93) & (names[:, None] % 2 == names % 2)
    np.fill_diagonal(linked, False)
    group = names.copy()
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    found = vector_duplicates.vector_duplicates(table).toPandas().set_index("vec_id").sort_index()
    assert len(found) == 307 and linked.any()
    assert (found.n_links[:300] == linked.sum(axis=1)).all() and (found.component_id[:300] == group).all()
    assert (found.n_links[300:] == 0).all() and found.kept[300:].all()


def test_top_k_matches_sorting_all_scores(vectors):
    table, rows = vectors
    found = top_k.top_k(table, F.col("vec_id") % 100 == 0, 7).toPandas()
    names = np.append(np.arange(300), [1100, 2000])
    whole = np.floor(np.vstack([rows, np.zeros(12), rows[0]]) * 1024).astype(int)
    assert set(found.query_id) == {0, 100, 200, 1100, 2000}
    for query, own in found.groupby("query_id"):
        scores = whole @ whole[names == query][0]
        order = [k for k in np.lexsort((names, -scores)) if names[k] != query][:7]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 8))
        assert own.vec_id.tolist() == names[order].tolist() and own.score.tolist() == scores[order].tolist()


def test_empty_vector_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert vector_duplicates.vector_duplicates(nothing).count() == 0
    assert top_k.top_k(nothing, F.lit(True)).count() == 0


ARTICLE = "The river rose two metres overnight, and the town closed both of its bridges to all traffic."
MORE = "Nobody was hurt, but three families had to leave their homes until the water went down again."
REMARK = "<b>Ann</b><p>I live there and it was far worse than you write, believe me, the cellar was full.</p><a href=#r>Reply</a>"
MENU = "<nav><ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul></nav>"
PAGES = {
    None: "",
    "": "",
    f"<body><nav><a href=/>Home</a></nav><article><h1>Flood &amp; rain</h1><p>{ARTICLE}<p>So\n it <b>goes</b>.</article><footer>Ours</footer>": (
        f"Flood & rain {ARTICLE} So it goes."
    ),
    f'<body><header><h1>Daily</h1></header><div class="cookie-notice">We use cookies on this site to make it better for you.</div>'
    f'<div id="content"><p>{ARTICLE}</p><div class="ad">Buy two pairs of boots and get a third pair for nothing at all.</div><p>{ARTICLE}</p></div>'
    f'<div class="comments"><p>I live there and it was far worse than you write, believe me.</p></div><script>var a = "<p>no</p>";</script>': (
        f"{ARTICLE} {ARTICLE}"
    ),
    "<nav><ul><li><a>Home</a><li><a>News</a></ul></nav>": "",
    f'<article><p>{ARTICLE}</p><svg class="icon" aria-label="a > b" /><p>{ARTICLE}</p></article>': f"{ARTICLE} {ARTICLE}",
    f'<article><svg-icon name="rain"></svg-icon><p>{ARTICLE}</p><template-note/><p>{ARTICLE}</p></article>': f"{ARTICLE} {ARTICLE}",
    f'<article><svg viewBox="0 0 9 9"><text>Rain</text><path d="M0"/></svg><p>{ARTICLE}</p></article>': ARTICLE,
    # Pages without a container for the article.
    ARTICLE: ARTICLE,
    f"<html><body><p>{ARTICLE}</p></body></html>": ARTICLE,
    f"<html><body><p>{ARTICLE}</p><p>{MORE}</p><p>{ARTICLE}</p></body></html>": f"{ARTICLE} {MORE} {ARTICLE}",
    f"<html><body>{MENU}<h1>Flood in town</h1><p>{ARTICLE}</p><p>{MORE}</p><footer>Daily News</footer></body></html>": f"Flood in town {ARTICLE} {MORE}",
    f"<body><table><tr><td><a href=/>Home</a><br><a href=/n>News</a></td><td><p>{ARTICLE}</p><p>{MORE}</p></td></tr></table>": f"{ARTICLE} {MORE}",
    f"<body><table><tr><td>{ARTICLE}</td></tr></table>": ARTICLE,
    # Reader comments in elements whose names say nothing.
    f'<article><p>{ARTICLE}</p><p>{MORE}</p><div class="zq"><h3>2 comments</h3><div>{REMARK}</div><div>{REMARK}</div></div></article>': f"{ARTICLE} {MORE}",
    f'<body><p>{ARTICLE}</p><p>{MORE}</p><div class="xk"><h2>Comments</h2><ul><li>{REMARK}</li><li>{REMARK}</li></ul></div>': f"{ARTICLE} {MORE}",
    f"<article>{'<p>Rain.</p>' * 300}</article>": " ".join(["Rain."] * 300),
}


def test_main_text(spark):
    rows = [(i, page, "x", 5) for i, page in enumerate([*PAGES, *PAGES])]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, html string, text string, node int")).collect()
    assert {(r.page_id, r.text, r.n_chars, r.node) for r in found} == {(i, t, len(t), 5) for i, t in enumerate([*PAGES.values(), *PAGES.values()])}


def test_very_deep_page():
    assert main_text.MainTextModel().extract("<div>" * 50_000 + "<article><p>" + ARTICLE) in ("", ARTICLE)


def test_page_marginals_match_all_assignments():
    model = main_text.MainTextModel()
    for source in (f"<body>{MENU}<p>{ARTICLE}</p>", f"<div class=ad>Buy</div><div><h2>Comments</h2><p>{ARTICLE}<x-y>Reply</x-y></div>"):
        page = main_text.Page(source)
        tables, odds = model.evidence(page)
        sums = np.zeros((len(odds), 2))
        for values in product((0, 1), repeat=len(odds)):
            weight = odds[0] ** values[0]
            for node in range(1, len(odds)):
                weight *= tables[node][2 * values[page.parents[node]] + values[node]] * odds[node] ** values[node]
            sums[np.arange(len(odds)), values] += weight
        assert np.allclose(model.marginals(page), sums[:, 1] / sums[:, 0])


def test_main_text_of_an_empty_table(spark):
    assert main_text.main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
