"""The main text of web pages as the best-scoring run of words and tags.

A page is read as a sequence of words and tags. A word scores by the place it
stands in (its block element, links, and containers such as menus or sidebars),
with weights learned from pages whose authors marked their article; every tag
scores below zero. One linear scan finds the contiguous run with the highest
sum. Blocks inside it that score below zero, such as an advert amid the
article, are left out.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000
TAG_SCORE = -0.2
MOST = 3.0
#: The least that one block adds, so that an advert of any length cannot cut an article in two.
LEAST_BLOCK = -6.0

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|iframe|textarea|select|button|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|[^<]+|<", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?(?:false|until))|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
#: Elements that hold text on lines of its own.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table
tbody td tfoot th thead tr ul""".split())
#: Block elements whose end is always written, so that they can hold others.
CONTAINERS = frozenset("""article aside blockquote body details dialog div dl fieldset figure footer form header main
menu nav ol section table ul""".split())
#: Containers that never hold the article's own text.
SIDE_ELEMENTS = frozenset("aside dialog footer form header menu nav".split())
#: Words in class, id or role names that mark such containers.
SIDE_NAMES = frozenset("""ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs byline
comment comments complementary consent contentinfo cookie cookies disqus feedback footer gdpr header masthead menu
modal nav navbar navigation newsletter notice notices overlay pagination pager popup promo promotion recommended
related reply replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription
tags toolbar topbar widget""".split())
#: First words of names that tell how a page is laid out, such as "no-sidebar", and not what the element is.
LAYOUT_NAMES = frozenset("has hide no show with without".split())


def _marks_side(attributes: str, article: bool) -> bool:
    """Whether a container's class, id or role names say that it is not the article; within one, a header is part of it."""
    words: set[str] = set()
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = [part for part in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()) if part]
            if parts and parts[0] not in LAYOUT_NAMES:
                words.update(parts)
    return not words.isdisjoint(SIDE_NAMES - {"header"} if article else SIDE_NAMES)


def page_tokens(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """(kind, place, text, inside article) of each tag ("tag", or "br") and run of text ("text")."""
    open_elements: list[tuple[str, bool, bool]] = [("body", False, False)]
    open_names: Counter = Counter()
    block, links = "body", 0
    for match in _TOKEN.finditer(page):
        closing, name = match[2], match[3]
        if name is None:
            text = match[0]
            if match[1] is None and (text[0] != "<" or text == "<"):
                _, side, article = open_elements[-1]
                yield "text", f"{'side' if side else 'open'} {block}{' link' if links > 0 else ''}", text, article
            continue
        name = name.lower()
        if name == "a":
            links = max(0, links + (-1 if closing else 1))
        if name not in BLOCKS:
            yield "br" if name == "br" else "inline", name, "", False
            continue
        links = 0
        if name in CONTAINERS:
            if not closing:
                _, side, article = open_elements[-1]
                own = name in SIDE_ELEMENTS and not (name == "header" and article)
                if match[4]:
                    own = own or bool(_HIDDEN.search(match[4])) or (name != "body" and _marks_side(match[4], article))
                open_elements.append((name, side or own, article or name in ("article", "main")))
                open_names[name] += 1
            elif open_names[name]:  # it also closes what was left open inside
                closed = ""
                while closed != name:
                    closed = open_elements.pop()[0]
                    open_names[closed] -= 1
        block = open_elements[-1][0] if closing else name
        yield "tag", name, "", open_elements[-1][2]


def _prior(place: str) -> tuple[float, float]:
    """Words assumed seen inside and outside of articles before any page is read."""
    if place.startswith("side"):
        return 0.05, 200.0
    return (1.0, 2.0) if place.endswith("link") else (3.0, 1.0)


def word_weight(place: str, counts: dict[str, tuple[float, float]]) -> float:
    """Log-odds that a word in this place belongs to the article, between -MOST and MOST."""
    inside, outside = (a + b for a, b in zip(_prior(place), counts.get(place, (0.0, 0.0))))
    return max(-MOST, min(MOST, math.log(inside / outside)))


def learn_places(pages: DataFrame, labelled_pages: int = LABELLED_PAGES, id_column: str = "page_id",
                 html_column: str = "html") -> dict[str, tuple[float, float]]:
    """Words inside and outside the marked article by place, over at most ``labelled_pages`` pages.

    A page is labelled if it has an article or main element. The pages with the
    smallest hashes are taken, so the result does not depend on partitions.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch.html:
                for kind, place, text, article in page_tokens(page):
                    if kind == "text":
                        found[place, article] += len(text.split())
        yield pd.DataFrame([(place, article, n) for (place, article), n in found.items()],
                           columns=["place", "article", "n"])

    key = F.xxhash64(F.col(id_column), F.lit(0))
    labelled = F.col(html_column).rlike("(?i)<(article|main)[ >]")
    chosen = pages.where(labelled).select(key.alias("key")).orderBy("key").limit(labelled_pages)
    sample = pages.where(labelled).select(key.alias("key"), F.col(html_column).alias("html")).join(
        F.broadcast(chosen.distinct()), "key").select("html")
    rows = sample.mapInPandas(count, "place string, article boolean, n bigint").groupBy("place").agg(
        F.sum(F.when(F.col("article"), F.col("n")).otherwise(0)), F.sum(F.when(~F.col("article"), F.col("n")).otherwise(0)))
    return {place: (float(inside), float(outside)) for place, inside, outside in rows.collect()}


def main_text(page: str | None, counts: dict[str, tuple[float, float]]) -> str:
    """The blocks of the best-scoring run, one to a line; "" if nothing scores above zero."""
    blocks: list[tuple[float, list[str]]] = [(0.0, [])]
    weights: dict[str, float] = {}
    for kind, place, text, _ in page_tokens(page or ""):
        if kind == "tag":
            if blocks[-1][1]:
                blocks.append((0.0, []))
            blocks[-1] = (blocks[-1][0] + TAG_SCORE, blocks[-1][1])
        elif kind == "br":
            blocks[-1][1].append(" ")
        elif kind == "text":
            words = len(text.split())
            if words and place not in weights:
                weights[place] = word_weight(place, counts)
            blocks[-1][1].append(text)
            if words:
                blocks[-1] = (blocks[-1][0] + words * weights[place], blocks[-1][1])
    best = total = 0.0
    start = chosen = end = 0
    for i, (score, _) in enumerate(blocks):
        if total <= 0:
            total, start = 0.0, i
        total += max(score, LEAST_BLOCK)
        if total > best:
            best, chosen, end = total, start, i + 1
    lines = (" ".join(entities.unescape("".join(parts)).split()) for score, parts in blocks[chosen:end] if score > 0)
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, counts: dict[str, tuple[float, float]] | None = None,
                      id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Id, url and ``text`` of every page; a null or empty page has the text "".

    ``counts`` are the learned places; by default they are learned from
    ``pages``. The whole page is read. Null and repeated ids are kept.
    """
    counts = learn_places(pages, id_column=id_column, html_column=html_column) if counts is None else counts
    rows = pages.select(F.col(id_column), F.col(url_column).alias("url"), F.col(html_column).alias("html"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({id_column: batch[id_column], "url": batch.url,
                                "text": [main_text(page, counts) for page in batch.html]})

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInPandas(extract, f"`{id_column}` {kind}, url string, text string")
