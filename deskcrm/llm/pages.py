"""Main text of web pages, by boosted trees over the elements of a page.

Every element is described by its name, the words of its class, id and role, its depth and
place among its siblings, and the density of text and links below it. The trees say how
likely it holds text of the article. An element can only hold some if those around it do, so
the likeliest choice without such contradictions is worked out from the leaves up.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from deskcrm.llm.page_samples import pages as sample_pages
from deskcrm.llm.tables import map_texts
from deskcrm.llm.trees import BoostedTrees

SAMPLE_PAGES = 600
# What is dropped whole, and tags. A self-closed svg is empty; a title without an end stops at the next tag.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*+(?<=/)>"""
                    r"""|<title(?=[\s/>])[^>]*>(?:(?:(?!</?(?:head|body)[\s/>]|<title[\s/>]).)*?</title\s*>|[^<]*)"""
                    r"""|<(script|style|noscript|template|textarea|select|svg|iframe|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
                    r"""|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.I | re.S)
NO_TAG = re.compile(r"<(?!!--|(?:script|style|noscript|template|textarea|select|svg|iframe|object)[\s/])", re.I)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile(r"[a-z]+")
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that end when another of their kind, or of those named, begins.
ENDS_OPEN = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
KEEPS_OPEN = frozenset("article aside body div dl footer form header main nav ol section table ul html".split())


@dataclass
class Page:
    """Elements in page order, and pieces of text with the element and the block they are in."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])  # one past the last element inside
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """The elements of a page, in time linear in its length, however broken its markup is."""
    page, open_, block, at = Page(), [0], 0, 0
    depths: defaultdict[str, list[int]] = defaultdict(list)  # of open elements, by name
    holding: list[int] = []  # of those in KEEPS_OPEN
    # Nothing after the last ">" is a tag; there, only comments and the like are more than text.
    last = source.rfind(">") + 1
    source = source[:last] + NO_TAG.sub("&lt;", source[last:])

    def close(depth: int) -> None:
        for e in reversed(open_[depth:]):
            page.ends[e] = len(page.tags)
            depths[page.tags[e]].pop()
            if page.tags[e] in KEEPS_OPEN:
                holding.pop()
        del open_[depth:]

    def last_open(tags: set[str] | frozenset[str], limited: bool) -> int:
        """Depth of the innermost open element of these names, if ``limited`` not beyond one of KEEPS_OPEN; else 0."""
        depth = max((depths[t][-1] for t in tags if depths[t]), default=0)
        return 0 if limited and holding and holding[-1] > depth else depth

    for m in MARKUP.finditer(source):
        if m.start() > at:
            page.texts.append((open_[-1], block, source[at:m.start()]))
        at = m.end()
        if not (tag := m[3]):
            continue
        tag = tag.lower()
        if tag == "head":  # its end may be left out, and what it may hold has no text: not an element here
            continue
        block += tag not in INLINE
        if tag == "br":
            page.texts.append((open_[-1], block, " "))
        elif m[2]:
            if depth := last_open({tag}, tag not in KEEPS_OPEN):
                close(depth)
        elif tag not in EMPTY:
            ended = ENDS_OPEN.get(tag, set() if tag in INLINE else {"p"})
            if depth := last_open(ended, True):
                close(depth)
            page.parents.append(open_[-1])
            depths[tag].append(len(open_))
            if tag in KEEPS_OPEN:
                holding.append(len(open_))
            open_.append(len(page.tags))
            page.tags.append(tag)
            page.names.append(m[4])
            page.ends.append(0)
    if at < len(source):
        page.texts.append((open_[-1], block, source[at:]))
    close(1)
    page.ends[0] = len(page.tags)
    return page


def _tokens(tag: str, attributes: str) -> list[str]:
    return [f"<{tag}>", *(w for value in NAMES.findall(attributes) for w in WORDS.findall(value.lower()))] if attributes else [f"<{tag}>"]


def describe(page: Page, odds: dict[str, float]) -> np.ndarray:
    """Features of each element; ``odds`` says how often a name goes with article text."""
    n = len(page.tags)
    parents, ends, here = np.array(page.parents), np.array(page.ends), np.arange(n)
    own, marks = np.zeros(n), np.zeros(n)
    for e, _, text in page.texts:
        own[e] += len(text.strip())
        marks[e] += text.count(".") + text.count(",")
    linked = np.array([t == "a" for t in page.tags]) * own

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[ends] - total[here]

    named = [[odds.get(t, 0.0) for t in _tokens(*x)] for x in zip(page.tags, page.names, strict=True)]
    tag = np.array([x[0] for x in named])
    low, high = (np.array([f(x[1:], default=0.0) for x in named]) for f in (min, max))
    around_low, around_high, depth = np.minimum(tag, low), np.maximum(tag, high), np.zeros(n)
    for e in range(1, n):
        p = page.parents[e]
        depth[e] = depth[p] + 1
        around_low[e], around_high[e] = min(around_low[e], around_low[p]), max(around_high[e], around_high[p])
    text, elements = below(own), ends - here
    siblings = np.bincount(parents[1:], minlength=n)
    first = np.concatenate([[0], np.cumsum(own)])[:-1] / max(own.sum(), 1)
    return np.column_stack([
        tag, low, high, around_low, around_high, depth, np.log1p(text), below(linked) / np.maximum(text, 1), text / elements,
        below(marks) / np.maximum(text, 1), first, text / max(own.sum(), 1), siblings[parents], text / np.maximum(text[parents], 1), np.log1p(own), np.log1p(text[parents]),
    ])


class PageModel:
    """Fitted on the sample pages, where the words say what belongs to the article."""

    def __init__(self, count: int = SAMPLE_PAGES):
        parsed = [parse(p) for p in sample_pages(count)]
        labels = []
        seen, good = defaultdict(int), defaultdict(int)
        for page in parsed:
            inside = np.zeros(len(page.tags) + 1)
            for e, _, text in page.texts:
                inside[e + 1] += "yes" in text
            total = np.cumsum(inside)
            holds = total[page.ends] > total[:-1]
            labels.append(holds)
            for tag, names, y in zip(page.tags, page.names, holds.tolist(), strict=True):
                for token in set(_tokens(tag, names)):
                    seen[token] += 1
                    good[token] += y
        self.odds = {t: float(np.log((good[t] + 1) / (n - good[t] + 1))) for t, n in seen.items()}
        self.trees = BoostedTrees(np.concatenate([describe(p, self.odds) for p in parsed]), np.concatenate(labels).astype(float))

    def texts(self, sources: list[str]) -> list[str]:
        """Main text of each page, one line for each block."""
        parsed = [parse(s) for s in sources]
        odds = self.trees.score(np.concatenate([describe(p, self.odds) for p in parsed])).tolist()
        out, first = [], 0
        for page in parsed:
            out.append(_join(page, _without_contradiction(page.parents, odds[first:first + len(page.tags)])))
            first += len(page.tags)
        return out


def _without_contradiction(parents: list[int], odds: list[float]) -> list[bool]:
    """The likeliest choice of elements in which none is chosen without the one around it."""
    worth = list(odds)
    for e in range(len(parents) - 1, 0, -1):
        if worth[e] > 0:
            worth[parents[e]] += worth[e]
    chosen = [worth[0] > 0]
    for e in range(1, len(parents)):
        chosen.append(chosen[parents[e]] and worth[e] > 0)
    return chosen


def _join(page: Page, chosen: list[bool]) -> str:
    blocks: dict[int, list[str]] = {}
    for element, block, text in page.texts:
        if chosen[element]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def main_text(web: DataFrame, model: PageModel, keep: Sequence[str] = ("page_id", "url"), source: str = "html") -> DataFrame:
    """``keep`` columns and ``text``, the article's, of every row of ``web``.

    A null or empty page, and one without an article, has an empty text. Repeated rows stay.
    """
    shared = web.sparkSession.sparkContext.broadcast(model)
    return map_texts(web, lambda texts: [shared.value.texts(texts)], [StructField("text", StringType())], keep, source)
