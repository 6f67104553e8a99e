"""Main text of web pages, as the best-scoring contiguous region of a page.

A page is a sequence of words and tags. Words score positive and tags negative, by weights
learned from labelled pages; words inside containers named for what is no article text, such as
menus, score negative too. One linear scan finds the region of the highest total, and what it
holds of such containers is left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionary.llm.columns import sampled

#: Pages that weights are learned from.
SAMPLE_PAGES = 500
#: Comments, raw-text elements as a whole, tags, declarations; text is what lies between.
ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|title|textarea|select)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({ATTRIBUTES}|[^<>]*)>|<[!?/][^<>]*>", re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Elements that run on within a block of text; all other tags end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that say where a text stands.
CONTAINERS = frozenset("html body head article main nav header footer aside section div form ul ol table figure dialog button fieldset menu details".split())
#: Names of containers that hold no article text, as tags, classes or ids.
BOILERPLATE = frozenset("""
nav menu navbar navigation breadcrumb breadcrumbs toc header masthead topbar footer colophon aside sidebar related recommended
widget share social ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent
gdpr notice alert warning popup modal overlay dialog newsletter subscribe subscription signup login form search button fieldset
comment comments respond reply replies disqus discussion copyright legal pagination pager skip hidden head
""".split())
ARTICLE = frozenset("article main".split())
#: Elements whose classes speak of the page's layout, and classes that only mention another container.
LAYOUT = frozenset("html body main".split())
LAYOUT_WORD = re.compile(r"\b(?:no|with|has|is|without)-[\w-]+")
#: Elements that no form for input has inside, but a form around a whole page.
PAGE_PART = re.compile(r"<(?:article|main|nav|header|footer|h1)\b|</?form\b", re.I)


@dataclass
class Weights:
    """Scores of words by where they stand, and of tags by their name.

    Only names of boilerplate count against a container. That others, such as a plain ``div``,
    stand outside the articles of some pages says nothing about what they hold on another.
    """

    word: float = 1.0
    elsewhere: float = -0.2
    boilerplate: float = -0.5
    tags: dict[str, float] = field(default_factory=dict)

    def tag(self, name: str) -> float:
        return self.tags.get(name, -0.5)


class Place(NamedTuple):
    """Where a text stands: within an article, and within a container that holds no article text."""

    inside: bool = False
    barred: bool = False


def _names(tag: str, attributes: str, inside: bool) -> list[str]:
    """What a container is called: its tag and the words of its classes, roles and id.

    The id of a section inside an article is made from its headline if it has several words, as in
    ``related-work``, and says nothing about the layout.
    """
    names = [tag]
    for kind, value in () if tag in LAYOUT else NAMES.findall(attributes):
        found = re.findall(r"[a-z]+", LAYOUT_WORD.sub("", value.strip("\"'").lower()))
        if not (inside and tag == "section" and kind.lower() == "id" and len(found) > 1):
            names += found
    return names


def _enter(around: Place, names: list[str]) -> Place:
    """The place inside a container; a header inside an article is the article's own headline."""
    inside, barred = around
    for name in names:
        if name in ARTICLE:
            inside = True
        elif name in BOILERPLATE and not (inside and name == "header"):
            barred = True
    return Place(inside, barred)


def _events(html: str) -> Iterator[tuple[str, object]]:
    """Tags and texts of a page in order: ``("tag", name)`` and ``("text", (text, place))``.

    An end tag closes what was left open inside its element; without a start tag it does nothing.
    """
    open_tags: list[tuple[str, Place]] = []
    n_open: Counter[str] = Counter()
    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            yield "text", (html[at:found.start()], open_tags[-1][1] if open_tags else Place())
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            if found[1]:
                yield "tag", found[1].lower()
            continue
        yield "tag", name
        if name not in CONTAINERS:
            continue
        if found[2]:
            while n_open[name]:
                closed = open_tags.pop()[0]
                n_open[closed] -= 1
                if closed == name:
                    break
        else:
            around = open_tags[-1][1] if open_tags else Place()
            part = PAGE_PART.search(html, at) if name == "form" else None
            if part is None or part[0].lower().endswith("form"):
                around = _enter(around, _names(name, found[4] or "", around.inside))
            open_tags.append((name, around))
            n_open[name] += 1
    if at < len(html):
        yield "text", (html[at:], open_tags[-1][1] if open_tags else Place())


def _within(place: Place, weights: Weights, marked: bool) -> float:
    """Score of a word: negative in a container that holds no article text.

    On a ``marked`` page, one that has an article element, words outside of it count against the region.
    """
    least = min(weights.boilerplate if place.barred else 0.0, weights.elsewhere if marked and not place.inside else 0.0)
    return least if least < 0 else weights.word


def blocks(html: str, weights: Weights) -> list[tuple[str, float, float]]:
    """Texts of a page by block: ``(text, score of its words, score of the tags before it)``."""
    out, parts, score, tags = [], [], 0.0, 0.0
    pending = 0.0

    def close() -> None:
        nonlocal parts, score, tags, pending
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((text, score, tags))
            tags = 0.0
        tags += pending
        parts, score, pending = [], 0.0, 0.0

    marked = re.search(r"<(?:article|main)\b", html, re.I) is not None
    for kind, what in _events(html):
        if kind == "text":
            text, place = what
            score += _within(place, weights, marked) * len(text.split())
            parts.append(text)
        elif what in INLINE:
            pending += weights.tag(what)
            if what == "br":
                parts.append(" ")
        else:
            close()
            tags += weights.tag(what)
    close()
    return out


def extract(html: str | None, weights: Weights) -> str:
    """The main text of a page: white space in a block is one space, blocks are joined by two line breaks.

    A null or blank page, or one without any word that scores, has an empty text.
    """
    found = blocks(html or "", weights)
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    for k, (_, score, tags) in enumerate(found):
        if total + tags <= 0:
            total, start = 0.0, k
        else:
            total += tags
        total += score
        if total > best:
            best, span = total, (start, k + 1)
    return "\n\n".join(text for text, score, _ in found[slice(*span)] if score > 0)


def _tag_places(html: str) -> Counter[tuple[str, bool]]:
    """How often each tag stands inside and outside the article of a page; nothing if no element marks it."""
    marked, within, found = False, False, Counter()
    for kind, what in _events(html):
        if kind == "tag":
            marked = marked or what in ARTICLE
            found[what, within] += 1
        else:
            within = what[1].inside and not what[1].barred
    return found if marked else Counter()


def _weigh(places: Counter[tuple[str, bool]]) -> Weights:
    tags = {}
    for name in {name for name, _ in places}:
        weight = log((places[name, True] + 1) / (places[name, False] + 1))
        tags[name] = -0.1 if weight > 0 else max(-1.0, weight / 4 - 0.1)
    return Weights(tags=tags)


def learn(pages: Iterable[str | None]) -> Weights:
    """Weights from pages that mark their article with an ``article`` or ``main`` element.

    A tag's weight is the log of how much likelier it is inside an article than outside; it stays
    negative and weighs little against a word. Pages without the mark teach nothing.
    """
    places = Counter()
    for html in pages:
        places.update(_tag_places(html or ""))
    return _weigh(places)


def learn_weights(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample: int = SAMPLE_PAGES) -> Weights:
    """Weights from about ``sample`` whole pages, chosen by a hash of their id; only counts of tags leave the tasks."""
    chosen = sampled(pages, id_col, sample, 5)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column(0):
                places = _tag_places(html.as_py() or "")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name for name, _ in places], pa.string()), pa.array([within for _, within in places], pa.bool_()),
                     pa.array(places.values(), pa.int64())], ["tag", "within", "n"])

    places = chosen.select(F.col(html_col).cast("string")).mapInArrow(run, "tag string, within boolean, n long")
    return _weigh(Counter({(tag, within): n for tag, within, n in places.groupBy("tag", "within").agg(F.sum("n")).collect()}))


def main_text(pages: DataFrame, weights: Weights, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep``, ``text`` and ``n_chars`` of every page."""
    chosen = pages.select(*keep, F.col(html_col).cast("string").alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [extract(html.as_py(), weights) for html in part.column(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    [*keep, "text", "n_chars"])

    fields = ", ".join(f"`{c}` {chosen.schema[c].dataType.simpleString()}" for c in keep)
    return chosen.mapInArrow(run, f"{fields}, text string, n_chars long")
