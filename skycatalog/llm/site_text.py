"""Main text of web pages by site style trees.

The pages of a host share templates.  Merging their element trees gives the site's style tree: a node is
a path of elements with their classes, and it holds what each page puts there.  The importance of a node
is the entropy of that content: 1 when every page says something else there, 0 when all say the same.
Presentation is weighed in: a declared article counts like a few more pages that say something new, and
elements made for menus, headers, footers or forms have no importance.  A branch that is only named like
a notice, an advert or comments has none either, unless it holds nearly all the text of its pages.  A
heading is as important as what it stands over, and the headings in the header of an article are its
titles.  What is left of a page without its unimportant branches is its text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skycatalog.llm.common import broadcast_if_below
from skycatalog.session import checkpointed

MIN_IMPORTANCE = 0.3
MIN_PAGES = 5  # different pages a node needs before its entropy counts
ARTICLE_PAGES = 2  # pages with content of their own that a declared article counts for
MOST = 0.9  # share of the text from which on a branch is no notice or advert, whatever its name

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
NOISE_TAGS = frozenset("""aside button dialog footer form head header iframe menu nav noscript object script select style
    svg template textarea""".split())
NOISE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices popup promo
    promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# A name means its last word, "site-footer" a footer, unless words like these follow: "ad-slot" is an advert.
NAME_FILLERS = frozenset("""area bar block body box container content holder inner item items links list panel placeholder
    section slot space unit wrap wrapper""".split())
# A name that starts like this tells of a state: "has-sidebar" is no sidebar.
STATES = frozenset("has have hide is no not show with without".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
HEADERS = frozenset(("header", "masthead"))
NEVER_NAMED = frozenset(("html", "body", "main"))  # they hold the text, whatever their name
ARTICLE_TAGS = frozenset(("article", "main"))
# Elements whose start ends an open element of the same group.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

NOISE, NAMED, OPEN, ARTICLE = "noise", "named", "open", "article"


def _meaning(words: list[str]) -> str:
    """The word that says what a name like "left-sidebar" or "ad-slot" means; empty for a state."""
    if not words or words[0] in STATES:
        return ""
    return next((w for w in reversed(words) if w not in NAME_FILLERS), "")


@lru_cache(1 << 16)
def _names(value: str) -> tuple[tuple[str, ...], frozenset[str]]:
    """The words of a class, id or role, and those of its names' meanings that are a notice, an advert or the like."""
    names = [[w.lower() for w in NAME.findall(name)] for name in value.split()]
    return tuple(w for words in names for w in words), NOISE_NAMES.intersection(map(_meaning, names))


class _Element(NamedTuple):
    tag: str
    path: str
    part: str  # NOISE, OPEN or ARTICLE
    named: tuple[tuple[int, str], ...]  # number and path of the elements around it, and itself, with a noise name
    titles: bool = False  # it lies in the header of an article


class _Page(HTMLParser):
    """Collects the blocks of a page as (element, text)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "", OPEN, ())]
        self.blocks: list[tuple[_Element, str]] = []
        self.words: list[str] = []
        self.at = self.open[0]
        self.n_named = 0
        self.declared = False  # an article stands outside all elements with a noise name
        self.around: set[tuple[int, str]] = set()  # elements with a noise name around an article

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.at, text))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.flush()
            self._end_siblings(tag)
        elif tag == "br":
            self.words.append(" ")
        if tag in VOID:
            return
        _, path, part, named, titles = self.open[-1]
        found = [_names(value) for key, value in attrs if key in ("class", "id", "role") and value]
        meanings = frozenset().union(*[noise for _, noise in found]) if tag not in NEVER_NAMED else frozenset()
        if part == ARTICLE and (tag == "header" or (meanings and meanings <= HEADERS)):
            part, titles = NOISE, True
        elif titles and tag in HEADINGS:
            part = ARTICLE
        elif tag in NOISE_TAGS or (titles and meanings):
            part, titles = NOISE, False
        if tag in BLOCKS or part == NOISE or meanings:
            path = f"{path}/{'.'.join([tag, *(w for words, _ in found for w in words)])}"
        if part != NOISE:
            if meanings and not titles:
                self.n_named += 1
                named = (*named, (self.n_named, path))
            elif tag in ARTICLE_TAGS:
                part = ARTICLE
                self.declared |= not named
                self.around.update(named)
        self.open.append(_Element(tag, path, part, named, titles))
        if tag in BLOCKS:
            self.at = self.open[-1]

    def _end_siblings(self, tag: str) -> None:
        """Ends open paragraphs, and open elements that this one can't stand in."""
        cut = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == "p" or self.open[i].tag in SIBLINGS.get(tag, ()):
                cut = i
            elif self.open[i].tag in BLOCKS:
                break
        if cut:
            del self.open[cut:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if tag not in BLOCKS and self.open[i].tag in BLOCKS:
                break
        if tag in BLOCKS:
            self.at = next(e for e in reversed(self.open) if e.tag in BLOCKS or not e.tag)

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        if self.at.part == NOISE or (inner.part != NOISE and len(inner.named) <= len(self.at.named)):
            self.words.append(data)


def page_blocks(html: str | None) -> list[tuple[str, str, str]]:
    """The blocks of a page in order: path, part (NOISE, NAMED, OPEN or ARTICLE) and text with single spaces.

    All blocks below an element with a noise name have its path.  Such names don't count around the
    article: where all articles stand in elements with such names, these are no noise.  A heading has the
    path of the text below it, so subheadings that many pages share stay with their sections; only a main
    heading outside all articles, which may be the name of the site, has its own.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    freed = set() if page.declared else page.around
    blocks = []
    for at, text in page.blocks:
        named = next((path for number, path in at.named if (number, path) not in freed), None) if at.part != NOISE else None
        blocks.append((at.path, at.part, text) if named is None else (named, NAMED, text))
    below = None
    for i in range(len(blocks) - 1, -1, -1):
        path, part, text = blocks[i]
        tag = page.blocks[i][0].tag
        if tag not in HEADINGS or part not in (OPEN, ARTICLE):
            below = path, part
        elif below and below[1] == part and (part == ARTICLE or tag != "h1"):
            blocks[i] = (*below, text)
    return blocks


def main_text(html: str | None, unimportant: frozenset[str] = frozenset(), important: frozenset[str] = frozenset()) -> str:
    """All blocks of a page but noise, unimportant paths and noise names that are not among the important paths."""
    return "\n".join(text for path, part, text in page_blocks(html)
                     if (path in important if part == NAMED else part != NOISE and path not in unimportant))


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.withColumn("_host", host)


def style_tree(pages: DataFrame) -> DataFrame:
    """The style tree of every host: host, path, part, pages and importance.

    `pages` counts different pages, so copies of one page do not make its text look like a template.
    """
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signed = lambda text: xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)
        for batch in batches:
            rows = []
            for host, html in zip(batch["_host"], batch["html"]):
                said = defaultdict(list)
                for path, part, text in page_blocks(html):
                    said[path, part].append(text)
                said = {node: "\n".join(texts) for node, texts in said.items()}
                whole = sum(len(text) for (_, part), text in said.items() if part != NOISE)
                rows += [(host, path, part, signed(text), signed(html), len(text), whole) for (path, part), text in said.items()]
            yield pd.DataFrame(rows, columns=["host", "path", "part", "content", "page", "chars", "whole"])

    content = (_with_host(pages).select("_host", "html")
               .mapInPandas(nodes, "host string, path string, part string, content long, page long, chars long, whole long"))
    counts = (content.distinct().groupBy("host", "path", "part", "content")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("chars").alias("chars"), F.sum("whole").alias("whole")))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    measured = F.when(total > 1, entropy / F.log(total)).otherwise(1.0)
    nodes_measured = counts.groupBy("host", "path", "part").agg(
        total.alias("pages"), measured.alias("measured"), (F.sum("chars") / F.sum("whole")).alias("share"))
    importance = (F.when((F.col("part") == NOISE) | ((F.col("part") == NAMED) & (F.col("share") < MOST)), 0.0)
                  .when(F.col("part") == ARTICLE, (F.col("measured") * F.col("pages") + ARTICLE_PAGES) / (F.col("pages") + ARTICLE_PAGES))
                  .otherwise(F.col("measured")))
    return nodes_measured.select("host", "path", "part", "pages", importance.alias("importance"))


def extract_text(pages: DataFrame, min_importance: float = MIN_IMPORTANCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line breaks.  A NULL or empty page has an empty text, a page without a URL belongs to the
    host without a name, repeated rows get equal texts, and an empty table gives an empty result.
    Other columns are ignored.
    """
    # Only where the measured importance says something else than the presentation alone.
    named, important = F.col("part") == NAMED, F.col("importance") >= min_importance
    judged = (style_tree(pages).where((F.col("part") != NOISE) & (named == important) & (F.col("pages") >= min_pages))
              .groupBy(F.col("host").alias("_host"))
              .agg(F.collect_set(F.when(~named, F.col("path"))).alias("_drop"), F.collect_set(F.when(named, F.col("path"))).alias("_keep")))
    judged = checkpointed(judged)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, *(frozenset(paths if paths is not None else ()) for paths in judged_paths))
                     for html, *judged_paths in zip(batch["html"], batch["_drop"], batch["_keep"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    joined = _with_host(pages).join(broadcast_if_below(judged), "_host", "left")
    kind = dict(pages.dtypes)["page_id"]
    return joined.select("page_id", "url", "html", "_drop", "_keep").mapInPandas(
        read, f"page_id {kind}, url string, text string, n_chars long")
