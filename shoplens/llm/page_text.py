"""Main text of web pages by maximum-scoring subsequence.

A page is read as one sequence of words and tags. Each gets a score: words speak
for main text and tags against it, more or less so by the elements they stand in.
The contiguous stretch with the highest sum is the content region, found in one
pass. The scores are log-odds learned from pages that name their own content
with an ``article`` or ``main`` element: how much likelier such a token is inside
that element than outside.

The region grows to the edges of the smallest element around it, so that short
paragraphs at its ends stay. Inside it, elements that say they are something else
(menus, forms, adverts, notices, comments) are left out, unless they hold the
page's main element or most of its words: then the name is only that of a frame.

Defined cases: null and empty pages, and pages without a positive word, give an
empty text; unclosed elements end with the element around them; repeated pages
are read each; extra columns are kept, but for one named like the result.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers

#: Learning reads about so many pages, whatever their length, and fewer if they exceed LEARN_CHARS together.
MAX_PAGES = 1_000
LEARN_CHARS = 30_000_000

#: Elements that never hold main text.
NEVER_MAIN = frozenset("nav footer aside form menu dialog button select option label fieldset".split())
#: Words in class, id and role attributes of parts that are not main text.
NEVER_MAIN_NAMES = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion banner sidebar side-bar rail widget comment comments "
    "disqus replies respond cookie cookies consent notice notices gdpr popup modal overlay newsletter subscribe signup menu nav navbar "
    "navigation breadcrumb breadcrumbs footer header masthead share sharing social related recommended toolbar search login".split()
)
MAIN = frozenset(("article", "main"))
#: Names of articles beside the main one.
ASIDE_ARTICLES = frozenset("ad ads advert sponsored comment comments replies related recommended".split())
#: Elements that hold other parts of a page; in their names the part before a hyphen counts too (``ad-slot``).
CONTAINERS = frozenset("div section ul ol table article".split())
#: Elements whose content is no text.
RAW = frozenset("script style noscript template textarea iframe svg title object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; every other one begins a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that the same or another element of a set ends.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Scores:
    """Log-odds of a word and of a tag, and of the elements that they stand in."""

    word: float = 1.0
    tag: float = -3.0
    within: dict[str, float] = field(default_factory=dict)


@dataclass
class _Element:
    name: str
    names: tuple[str, ...]
    parent: _Element | None
    against: bool
    in_main: bool
    begins: int
    barred: bool = False


@dataclass
class _Token:
    """A piece of text (``words`` > 0) or a tag, with the element it stands in and its block."""

    element: _Element
    words: int
    text: str
    block: int


def _features(name: str, attributes: str) -> tuple[str, ...]:
    found = [name]
    for groups in _NAMES.findall(attributes) if "=" in attributes else ():
        found += [f".{x}" for x in re.split(r"[\s_]+", "".join(groups).lower()) if x]
    return tuple(found)


def _speaks_against(names: tuple[str, ...], parent: _Element) -> bool:
    """Whether an element's own name or class says that it is no main text."""
    name = names[0]
    if name in NEVER_MAIN or (name == "header" and not parent.in_main):
        return True
    if name in ("html", "body", "main"):
        return False
    barred = {x for n in names[1:] for x in (n[1:], n[1:].split("-")[0] if name in CONTAINERS else "")} & NEVER_MAIN_NAMES
    if name == "article" and not parent.in_main:
        return bool(barred & ASIDE_ARTICLES)
    return bool(barred - {"header"} if parent.in_main else barred)  # an article may have a heading part


def _bar(tokens: list[_Token], elements: list[_Element], extent: dict[int, tuple[int, int]]) -> None:
    """Bar what speaks against main text, with all that it holds.

    An element that holds a main element, or most of the page's words, is the page's
    frame, whatever it is called.
    """
    words = [0, *accumulate(t.words for t in tokens)]
    mains = [e.begins for e in elements if e.name in MAIN and not e.against]
    for element in elements:  # in page order, so parents come first
        begin, end = extent[id(element)]
        if element.against and not element.parent.barred:
            at = bisect_right(mains, begin)
            frame = (at < len(mains) and mains[at] < end and not element.in_main) or 2 * (words[end] - words[begin]) > words[-1]
            element.against = not frame
        element.barred = element.parent.barred or element.against


def read_page(page: str) -> tuple[list[_Token], dict[int, tuple[int, int]]]:
    """The page's words and tags in order, and each element's first and last token."""
    root = _Element("", (), None, False, False, 0)
    stack, tokens, extent, elements = [root], [], {}, []
    at, block = 0, 0

    def close(depth: int) -> None:
        for gone in stack[depth:]:
            extent[id(gone)] = (gone.begins, len(tokens))
        del stack[depth:]

    def say(text: str) -> None:
        text = html.unescape(text)
        if text:
            tokens.append(_Token(stack[-1], len(text.split()), text, block))

    while match := _TAG.search(page, at):
        say(page[at : match.start()])
        at = match.end()
        closing, name, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "svg" and attributes.endswith("/"):
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            block += 1
            continue
        if name not in INLINE:
            block += 1
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            tokens.append(_Token(stack[-1], 0, "", block))
            if depth:
                close(depth)
            continue
        if name in VOID:
            tokens.append(_Token(stack[-1], 0, " " if name == "br" else "", block))
            continue
        if name not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                ended = ENDED_BY.get(stack[i].name, ())
                if ended is None or name in ended:
                    close(i)
                    break
                if stack[i].name not in INLINE:
                    break
        names = _features(name, attributes)
        parent = stack[-1]
        stack.append(_Element(name, names, parent, _speaks_against(names, parent), parent.in_main or name in MAIN, len(tokens)))
        elements.append(stack[-1])
        tokens.append(_Token(stack[-1], 0, "", block))
    say(page[at:])
    close(1)
    _bar(tokens, elements, extent)
    return tokens, extent


def _context(element: _Element, scores: Scores) -> float:
    """Score of standing in an element: its most telling name's."""
    if element.barred:
        return -6.0
    if element.in_main:
        return scores.within.get("article", 4.0)
    return max((scores.within.get(x, 0.0) for x in element.names), key=abs, default=0.0)


def best_region(tokens: list[_Token], scores: Scores) -> tuple[int, int]:
    """First and past-last token of the contiguous stretch with the highest sum."""
    best = total = 0.0
    begin, region = 0, (0, 0)
    contexts: dict[int, float] = {}
    for i, token in enumerate(tokens):
        context = contexts.get(id(token.element))
        if context is None:
            context = contexts[id(token.element)] = _context(token.element, scores)
        total += token.words * (scores.word + context) if token.words else 0.0 if token.text else min(scores.tag + context, -0.01)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, region = total, (begin, i + 1)
    return region


def main_text(page: str | None, scores: Scores) -> str:
    """The page's main text: one line per block."""
    tokens, extent = read_page(page or "")
    begin, end = best_region(tokens, scores)
    if begin == end:
        return ""
    around = [(b, e) for b, e in extent.values() if b <= begin and e >= end and e - b < len(tokens)]
    around = [x for x in around if tokens[x[0]].element.name not in ("html", "body", "")]
    begin, end = min(around, key=lambda x: x[1] - x[0], default=(begin, end))
    blocks: dict[int, list[str]] = {}
    for token in tokens[begin:end]:
        if token.text and not token.element.barred:
            blocks.setdefault(token.block, []).append(token.text)
    lines = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n".join(x for x in lines if x)


def learn(pages: list[str]) -> Scores:
    """Scores from pages that name their content; the defaults where none does."""
    inside, outside = Counter(), Counter()
    for page in pages:
        tokens, _ = read_page(page)
        if not any(t.element.in_main for t in tokens):
            continue
        for token in tokens:
            if not token.words and token.text:
                continue
            counts = inside if token.element.in_main and not token.element.barred else outside
            n = max(token.words, 1)
            counts["word" if token.words else "tag"] += n
            for name in token.element.names:
                counts[f"in {name}"] += n
    all_in, all_out = inside["word"] + inside["tag"], outside["word"] + outside["tag"]
    if not all_in or not all_out:
        return Scores()

    def odds(key: str) -> float:
        return math.log((inside[key] + 1) / (all_in + 2)) - math.log((outside[key] + 1) / (all_out + 2))

    within = {key[3:]: max(-6.0, min(6.0, odds(key))) for key in (inside | outside) if key.startswith("in ")}
    return Scores(max(0.1, odds("word")), min(-0.1, odds("tag")), within)


def fit_scores(pages: DataFrame, max_pages: int = MAX_PAGES) -> Scores:
    """Learn from about ``max_pages`` pages, chosen by a hash of their text."""
    n, chars = pages.agg(F.count("html"), F.coalesce(F.sum(F.length("html")), F.lit(0))).first()
    share = min(1.0, max_pages / max(n, 1), LEARN_CHARS / max(chars, 1))
    rows = pages.filter(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < int(share * 1_000_000))
    return learn([row.html for row in rows.select("html").distinct().limit(2 * max_pages).collect()])


def extract_text(pages: DataFrame, scores: Scores) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every page."""
    ensure_library_on_workers(pages.sparkSession)
    columns = [c for c in pages.columns if c != "text"]
    source = pages.select(*columns)

    def run(batches):
        for batch in batches:
            html_at = columns.index("html")
            found = pa.array([main_text(x.as_py(), scores) for x in batch.column(html_at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*columns, "text"])

    schema = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in columns)
    return source.mapInArrow(run, f"{schema}, text string")
