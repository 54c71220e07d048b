"""Main text of web pages by message passing over the tree of elements.

Every element of a page is a binary variable: main content or not. A table for each tag
says how usual an element of either value is under a parent of either value, and its class
and id words, the amount of its own text and the words of short texts ("3 comments",
"Reply") speak for one value or the other. These tables are counted on labelled pages. Sum-product messages go
from the leaves up to the root and back down, which gives the exact marginal of every
element; the text directly inside elements that are more likely content than not is the
page's main text. A page costs time in proportion to its length.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.labelled_pages import LABELLED_PAGES

#: Hidden elements are skipped up to their end tag; only an svg can end in its own start tag.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*>)(?<=/>)
    |<(script|style|noscript|template|svg|iframe|textarea)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>|([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: A start tag on the left ends an open element on the right, unless one of the fences stands between.
ENDS = {t: ("li",) for t in ("li",)} | {t: ("dt", "dd") for t in ("dt", "dd")} | {"tr": ("tr",), "option": ("option",)}
ENDS |= {t: ("td", "th") for t in ("td", "th")}
FENCES = frozenset("ul ol dl table select button".split())
#: Texts of at most so many words are read for words that speak against main content.
SHORT_WORDS = 5
#: The most that a short text says, as a logarithm of odds: headings of articles hold such words too.
SHORT_WEIGHT = 2.5
#: Elements of a tag that are taken as seen, with the tag's usual share, for each value of parent and element.
PRIOR_ELEMENTS = 20


class Page:
    """Elements of a page in document order, and its pieces of text."""

    __slots__ = ("keys", "parents", "pieces", "short", "text_words")

    def __init__(self, source: str):
        self.parents, self.keys, self.pieces, self.text_words = [0], [("", "")], [], [0]
        self.short: dict[int, str] = {}
        stack, opened = [(0, "")], Counter()

        def close(depth: int) -> None:
            for _, tag in stack[depth:]:
                opened[tag] -= 1
            del stack[depth:]

        for match in TOKEN.finditer(source):
            _, closing, tag, attributes, closing_2, tag_2, attributes_2, text = match.groups()
            if text is not None:
                self.pieces.append((stack[-1][0], text))
                if not text.isspace():
                    words = text.count(" ") + 1
                    self.text_words[stack[-1][0]] += words
                    if words <= SHORT_WORDS:
                        self.short[stack[-1][0]] = text
                continue
            tag = (tag or tag_2 or "").lower()
            if not tag:
                continue
            if tag not in INLINE:
                self.pieces.append((-1, " "))
            if closing or closing_2:
                if opened[tag]:
                    close(next(d for d in range(len(stack) - 1, 0, -1) if stack[d][1] == tag))
                continue
            if tag in VOID:
                continue
            ended = ENDS.get(tag) or (("p",) if tag not in INLINE else ())
            for depth in range(len(stack) - 1, 0, -1) if any(opened[t] for t in ended) else ():
                if stack[depth][1] in ended:
                    close(depth)
                    break
                if stack[depth][1] in FENCES:
                    break
            self.parents.append(stack[-1][0])
            self.keys.append((tag, attributes or attributes_2 or ""))
            self.text_words.append(0)
            stack.append((len(self.parents) - 1, tag))
            opened[tag] += 1


def _named(attributes: str) -> tuple[list[str], str | None]:
    """(words of class, id and role, label mark) of an element."""
    words, label = [], None
    for name, *values in NAMES.findall(attributes):
        value = "".join(values)
        if name.lower() == "data-main":
            label = value
        else:
            words += WORD.findall(value.lower())
    return words, label


def _size(words: int) -> int:
    """Class of an element's amount of own text."""
    return 0 if words == 0 else 1 if words < 4 else 2 if words < 12 else 3


class MainTextModel:
    """Tables between parents and elements, and evidence of names and text, counted on labelled pages."""

    def __init__(self, pages: Iterable[str] = LABELLED_PAGES):
        moves: dict[str, list[list[int]]] = defaultdict(lambda: [[0, 0], [0, 0]])
        names, cues = (Counter(), Counter()), (Counter(), Counter())
        sizes = [[1.0] * 4, [1.0] * 4]
        for source in pages:
            page, labels = Page(source), [0]
            for node in range(1, len(page.parents)):
                tag, attributes = page.keys[node]
                words, mark = _named(attributes)
                before = labels[page.parents[node]]
                label = before if mark is None else int(mark)
                labels.append(label)
                moves[tag][before][label] += 1
                names[label].update(set(words))
                cues[label].update(set(WORD.findall(page.short.get(node, "").lower())))
                sizes[label][_size(page.text_words[node])] += 1
        every = [[sum(m[s][t] for m in moves.values()) + 1 for t in (0, 1)] for s in (0, 1)]
        elements = sum(map(sum, every))
        #: chance of each value given the parent's, for tags never seen: other-other, other-main, main-other, main-main
        self.usual = tuple(every[s][t] / sum(every[s]) for s in (0, 1) for t in (0, 1))
        #: tag -> the same, times how much more usual the tag is there than elsewhere
        self.moves = {}
        for tag, m in moves.items():
            share = sum(map(sum, m)) / elements
            more = [(m[s][t] / share + PRIOR_ELEMENTS) / (every[s][t] + PRIOR_ELEMENTS) for s in (0, 1) for t in (0, 1)]
            self.moves[tag] = tuple(u * x for u, x in zip(self.usual, more, strict=True))
        totals = [sum(s) for s in sizes]

        def log_odds(counts: tuple[Counter, Counter]) -> dict[str, float]:
            return {w: math.log((counts[1][w] + 0.5) / totals[1]) - math.log((counts[0][w] + 0.5) / totals[0]) for w in counts[0] | counts[1]}

        self.names = log_odds(names)
        self.cues = {w: odds for w, odds in log_odds(cues).items() if odds < 0}
        self.sizes = [(b / sum(sizes[1])) / (a / sum(sizes[0])) for a, b in zip(*sizes, strict=True)]
        self.known: dict[tuple[str, str], tuple[tuple[float, ...], float]] = {}

    def _local(self, key: tuple[str, str]) -> tuple[tuple[float, ...], float]:
        """(table between parent and element, odds from names) of an element."""
        if key not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            words, _ = _named(key[1])
            odds = math.exp(max(-8.0, min(8.0, sum(self.names.get(w, 0.0) for w in set(words)))))
            self.known[key] = (self.moves.get(key[0], self.usual), odds)
        return self.known[key]

    def evidence(self, page: Page) -> tuple[list[tuple[float, ...]], list[float]]:
        """Each element's table, and its odds of being main content by its names and text alone."""
        local = [self._local(k) for k in page.keys]
        odds = [named * self.sizes[_size(n)] for (_, named), n in zip(local, page.text_words, strict=True)]
        for node, text in page.short.items():
            said = sum(self.cues.get(w, 0.0) for w in set(WORD.findall(text.lower())))
            odds[node] *= math.exp(max(-SHORT_WEIGHT, said))
        return [table for table, _ in local], odds

    def marginals(self, page: Page) -> list[float]:
        """Odds of each element being main content, given the whole page."""
        parents = page.parents
        tables, below = self.evidence(page)
        up = [1.0] * len(parents)
        for node in range(len(parents) - 1, 0, -1):
            oo, om, mo, mm = tables[node]
            odds = min(1e12, max(1e-12, below[node]))
            up[node] = (mo + mm * odds) / (oo + om * odds)
            below[node] = odds
            below[parents[node]] *= up[node]
            if not 1e-100 < below[parents[node]] < 1e100:
                below[parents[node]] = min(1e100, max(1e-100, below[parents[node]]))
        out = [below[0]]
        for node in range(1, len(parents)):
            oo, om, mo, mm = tables[node]
            around = min(1e12, max(1e-12, out[parents[node]] / up[node]))
            out.append(below[node] * (om + mm * around) / (oo + mo * around))
        return out

    def extract(self, source: str | None) -> str:
        """Main text with single spaces; empty for null and for pages without any."""
        if not source:
            return ""
        page = Page(source)
        odds = self.marginals(page)
        text = "".join([text for node, text in page.pieces if node < 0 or odds[node] > 1])
        return " ".join((html.unescape(text) if "&" in text else text).split())


def main_text(pages: DataFrame, labelled: Iterable[str] = LABELLED_PAGES, html_col: str = "html") -> DataFrame:
    """The other columns of ``pages`` with ``text``, the main text, and ``n_chars``, its code points.

    Null and empty pages give empty text. Columns of the input named text or n_chars
    are replaced.
    """
    model = MainTextModel(labelled)
    kept = [f for f in pages.schema.fields if f.name not in (html_col, "text", "n_chars")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string", "n_chars long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [model.extract(source) for source in part.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(kept)], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=[*(f.name for f in kept), "text", "n_chars"],
                )

    return pages.select(*[f"`{f.name}`" for f in kept], html_col).mapInArrow(run, schema)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """page_id, url, text and n_chars of every row of the pages table."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
