"""Extracts the main text of web pages.

Text is gathered in blocks (headings, paragraphs, list items, ...), each with the
path of block elements leading to it. Elements whose tag never holds an article
are left out. Words in a class, id or role only lower the weight of a block: such
an element is left out unless it holds most of the page or its only title. The remaining
paths are scored by text length per block and by punctuation per block, each
smoothed over neighbouring paths in page order; their product decides which paths
carry the content. The innermost element around those is the article, and all of it
is kept, however short a block. Of the rest only a main heading stays. Where the
article has no element of its own, bare text at the page's edges is left out.

White space inside a block becomes one space, blocks are joined by newlines. A
null or empty page has an empty text. Unclosed elements end with their parent.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acoflow.llm.storage import read_table, text_udf

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset "
                   "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
                   "summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER = frozenset("aside button dialog footer head iframe menu nav noscript object script select style svg "
                  "template textarea title".split())
# Words in a class, id or role that mark what surrounds an article.
AROUND = frozenset("ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
                   "complementary consent contentinfo cookie cookies disclaimer discussion footer form header masthead menu "
                   "modal nav navbar navigation newsletter notice notices popup promo promoted promotion related "
                   "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset(("article", "main"))
PHRASE = frozenset("a abbr b cite em i label small span strong sub sup time u".split())
LOWERED = 0.1  # weight of a character, for each element around it that is marked
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}}
SHARE = 0.25  # of the best path's score that a path needs


class Element(NamedTuple):
    tag: str
    number: int  # in page order
    hidden: bool  # whether its text is left out
    marked: bool  # whether it looks like surroundings


Block = tuple[tuple[Element, ...], str]


class _Blocks(HTMLParser):
    """Collects each block's text, with the elements it stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.count = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []

    def end_block(self):
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((tuple(x for x in self.open if x.tag not in PHRASE), text))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
            if self.open and tag in CLOSED_BY.get(last := next((x.tag for x in reversed(self.open) if x.tag in BLOCKS), ""), ()):
                self.close_tag(last)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        marks = set(re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()))
        marks |= {tag} & {"form", "header"}
        if any(x.tag in ARTICLE for x in self.open):
            marks.discard("header")
        marked = tag not in ("html", "body") and not AROUND.isdisjoint(marks)
        hidden = tag in NEVER or marked and tag in PHRASE or bool(self.open) and self.open[-1].hidden
        self.count += 1
        self.open.append(Element(tag, self.count, hidden, marked))

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        if any(x.tag == tag for x in self.open):
            self.close_tag(tag)

    def close_tag(self, tag):
        while self.open.pop().tag != tag:
            pass

    def handle_data(self, data):
        if not (self.open and self.open[-1].hidden):
            self.text.append(data)


def without_surroundings(blocks: list[Block]) -> list[Block]:
    """The blocks outside marked elements, except those that hold most of the page or its only title."""
    held, titles, total = {}, set(), 0.0
    for elements, text in blocks:
        marked = [x.number for x in elements if x.marked]
        weight = len(text) * LOWERED ** len(marked)
        total += weight
        for number in marked:
            held[number] = held.get(number, 0) + weight
        if any(x.tag == "h1" for x in elements):
            titles.add(tuple(marked))
    title = set() if () in titles else {number for marked in titles for number in marked}
    gone = {number for number, weight in held.items() if 2 * weight < total and number not in title}
    return [x for x in blocks if gone.isdisjoint(e.number for e in x[0])]


def block_path(elements: tuple[Element, ...]) -> tuple[str, ...]:
    return tuple(x.tag for x in elements if x.tag in BLOCKS)


def smoothed(values: list[float]) -> list[float]:
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def content_paths(blocks: list[Block]) -> set[tuple[str, ...]]:
    """Paths whose blocks are long and punctuated enough, measured against the page's best path."""
    paths: dict[tuple[str, ...], list[int]] = {}
    for elements, text in blocks:
        path = block_path(elements)
        sums = paths.setdefault(path, [0, 0, 0])
        for i, n in enumerate((1, len(text), sum(map(text.count, ".,;:!?")))):
            sums[i] += n
    if not paths:
        return set()
    length = smoothed([chars / n for n, chars, _ in paths.values()])
    points = smoothed([1 + marks / n for n, _, marks in paths.values()])
    scores = [a * b for a, b in zip(length, points)]
    return {path for path, score in zip(paths, scores) if score >= SHARE * max(scores)}


def content(blocks: list[Block]) -> list[str]:
    """The texts in the innermost element around the chosen paths, and main headings outside it."""
    paths = content_paths(blocks)
    # A block's own element is no common one: a single paragraph may be all that was chosen.
    around = commonprefix([elements[:-1] for elements, _ in blocks if block_path(elements) in paths])
    inside = [x for x in blocks if x[0][:len(around)] == around or x[0] and x[0][-1].tag == "h1"]
    if not around or around[-1].tag in ("html", "body"):
        proper = [i for i, (elements, _) in enumerate(inside) if block_path(elements) in paths or block_path(elements)[-1:] != ("div",)]
        inside = inside[proper[0]:proper[-1] + 1] if proper else inside
    return [text for _, text in inside]


def main_text(html: str | None) -> str:
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    return "\n".join(content(without_surroundings(page.blocks)))


def extracted(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(x) for x in pages], dtype=object)


def extract_pages(spark: SparkSession, location: str) -> DataFrame:
    """One row per page: its main text and the text's length in code points."""
    pages = read_table(spark, location, "pages")
    return pages.select("page_id", "url", text_udf("string")(extracted)("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
